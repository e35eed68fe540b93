import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from speechprep.functions.signal import log_mel, full_log_mel
from speechprep.operators import skew
from speechprep.plans import recognize
from speechprep.queries import models as queries
from speechprep.queries.audio_sql import VALID_AUDIO_FILES
from speechprep.queries.cache_sql import LOCATE_PAIRS
from speechprep.queries.samples_sql import (
    SPLIT_COUNTS,
    TRAINING_MANIFEST,
    TRANSCRIPT_ALL_SEGMENTS,
)
from speechprep.recognizer import model as decoding
from speechprep.recognizer.adapters import TuningConfig
from speechprep.recognizer.model import N_INPUTS, Recognizer, quantize_features
from speechprep.recognizer.training import train
from speechprep.runtime.folder import Folder
from speechprep.sources.snapshot import Snapshot
from tests import brute_force
from tests.helpers import collect_by_key, make_df, record_plans, collect_rows, run_sql
from tests.speech import examples, heard, spoken, texts


@pytest.fixture(scope="module")
def stored_run(spark, data_dir):
    return queries._pretrain_and_tune(Snapshot(spark, data_dir))


@pytest.fixture
def with_stored_run(stored_run, monkeypatch):
    """Patch the queries to reuse a single training run on the stored corpus."""
    monkeypatch.setattr(queries, "_pretrain_and_tune", lambda corpus: stored_run)


@pytest.mark.parametrize(("size", "limit"), [("sf0.01", 0.35), ("sf0.1", 0.1)])
def test_held_out_character_error_rate(spark, data_root, size, limit):
    folder = str(data_root / size)
    rows = collect_by_key(queries.recognizer_train(spark, folder), "utterance_id")
    references = run_sql(
        """SELECT utterance_id, raw_transcription AS text FROM eval_utterances WHERE lang = 'hi_in' AND split = 'test'
           AND text IS NOT NULL AND audio.sampling_rate = 16000 AND len(audio.samples) > 0""",
        folder,
    )
    ref_lengths = {ref["utterance_id"]: len(ref["text"]) for ref in references}
    assert {key: row["ref_chars"] for key, row in rows.items()} == ref_lengths
    for ref in references[:10]:
        row = rows[ref["utterance_id"]]
        assert row["char_edits"] == brute_force.edits(ref["text"], row["hypothesis"])
    assert sum(row["char_edits"] for row in rows.values()) <= limit * sum(
        row["ref_chars"] for row in rows.values()
    )


def test_training_is_independent_of_test_transcripts_and_partitioning(
    spark, data_dir, tmp_path
):
    utterances_df = Snapshot(spark, data_dir)["eval_utterances"]
    masked_text = when(col("split") == "train", col("raw_transcription")).otherwise(
        "xyz"
    )
    first = recognize.pretrain(utterances_df, str(tmp_path))
    second = recognize.pretrain(
        utterances_df.withColumn("raw_transcription", masked_text).repartition(5),
        str(tmp_path),
    )
    assert first.alphabet == second.alphabet
    assert np.array_equal(first.weights, second.weights)


def test_empty_training_set_yields_empty_transcript(spark):
    assert (
        train(examples(spark, 0)).transcribe(quantize_features(log_mel(spoken("ac"))))
        == ""
    )


def test_saved_model_transcribes_unseen_utterances(spark, model, tmp_path):
    model.save(Folder.at(spark, str(tmp_path)))
    loaded = Recognizer.load(Folder.at(spark, str(tmp_path)))
    assert [heard(loaded, text) for text in texts(5, seed=1)] == texts(5, seed=1)
    assert loaded.transcribe(quantize_features(log_mel(np.ones(1)))) == ""


def test_alignment_masks_unmatched_frames(model):
    features = quantize_features(log_mel(spoken("ac cb")))
    assert {
        model.alphabet[index] for index in model.align(features, "a?") if index >= 0
    } == {" ", "a"}
    assert set(model.align(features, "ac" * 100)) == {-100}


def test_alignment_allows_one_frame_per_character(model):
    targets = model.align(quantize_features(log_mel(spoken("ac"))), "ac" * 10)
    assert "".join(model.alphabet[index] for index in targets) == "ac" * 10


def test_chunking_does_not_affect_alignment_or_decoding(model, monkeypatch):
    text = " ".join(texts(70, seed=4))
    features = quantize_features(full_log_mel(spoken(text))[0])
    chunked_alignment = model.align(features, text)
    assert decoding.decode_batch(
        [model], [features, quantize_features(log_mel(spoken("ac")))]
    ) == [[text], ["ac"]]
    monkeypatch.setattr(decoding, "STRETCH_FRAMES", len(features))
    assert np.array_equal(chunked_alignment, model.align(features, text))
    assert len(chunked_alignment) > 3000 and chunked_alignment.min() >= 0


def test_decoding_stops_early_when_stop_condition_is_met(model):
    text = " ".join(texts(70, seed=4))
    ((prefix,),) = decoding.decode_batch(
        [model],
        [quantize_features(log_mel(spoken(text)))],
        lambda decoded: len(decoded) > 150,
    )
    assert text.startswith(f"{prefix} ")
    assert 150 < len(prefix) < 250


def test_utterance_too_short_to_align_is_reported_and_skipped(spark, model, tmp_path):
    utterances = [
        *((text, spoken(text)) for text in texts(20, seed=0)),
        ("ba" * 50, spoken("c")),
    ]
    rows = [
        (key, "hi_in", "train", None, text, (waveform, 16_000))
        for key, (text, waveform) in enumerate(utterances)
    ]
    trained = recognize.pretrain(make_df(spark, rows, "eval_utterances"), str(tmp_path))
    assert np.allclose(trained.weights, model.weights, rtol=1e-3, atol=1e-3)
    assert spark.read.parquet(f"{tmp_path}/unalignable").collect() == [(20,)]


def test_features_are_shuffled_once_into_partitions_sized_by_bytes(
    spark, model, tokenizer, tmp_path, monkeypatch
):
    rows = [
        (key, "hi_in", "test", None, None, (np.zeros(16_000), 16_000))
        for key in range(26)
    ]
    plans = record_plans(monkeypatch, recognize, "write_table")
    monkeypatch.setattr(skew, "BYTES_PER_TASK", 200 * N_INPUTS)
    utterances_df = make_df(spark, rows, "eval_utterances")
    predictions_df = recognize.transcribe_benchmark(
        {"m": model}, utterances_df, tokenizer, str(tmp_path)
    )
    assert dict(predictions_df["utterance_id", "batch_no"].collect()) == {
        key: key // 4 for key in range(26)
    }
    (plan,) = plans
    assert re.findall(r"Exchange (\w+)\((\w+)#\d+L, (\d+)\)", plan) == [
        ("hashpartitioning", "batch_no", "13")
    ]
    assert (
        plan.count("Exchange"),
        plan.count("FileScan"),
        plan.count("ExistingRDD"),
    ) == (1, 1, 0)


def test_generation_stops_at_token_limit(spark, model, tokenizer, tmp_path):
    references = {1: "ac cb", 2: " ".join(["cb"] * 100)}
    rows = [
        (key, "hi_in", "test", None, text, (spoken(text), 16_000))
        for key, text in references.items()
    ]
    utterances_df = make_df(spark, rows, "eval_utterances")
    predictions_df = recognize.transcribe_benchmark(
        {"m": model}, utterances_df, tokenizer, str(tmp_path)
    )
    short_row, long_row = collect_rows(predictions_df.orderBy("utterance_id"))
    assert short_row["hypothesis"] == references[1]
    assert (len(long_row["pred_ids"]), long_row["hypothesis"]) == (
        225,
        references[2][:222],
    )


def test_transcribes_audio_of_any_sample_rate_and_length(
    spark, model, tokenizer, tmp_path
):
    long_waveform = np.concatenate([spoken("ac"), np.zeros(31 * 16_000), spoken("cb")])
    cases = [
        (spoken("ac cb", rate=8000), 8000),
        (long_waveform, 16_000),
        ([], 16_000),
        ([0.5], 0),
        ([0.5], None),
        None,
    ]
    rows = [
        (key, "hi_in", "test", None, None, audio) for key, audio in enumerate(cases)
    ]
    utterances_df = make_df(spark, rows, "eval_utterances")
    predictions_df = recognize.transcribe_benchmark(
        {"m": model}, utterances_df, tokenizer, str(tmp_path)
    )
    assert dict(predictions_df["utterance_id", "hypothesis"].collect()) == {
        0: "ac cb",
        1: "ac cb",
    }
    reasons = dict(spark.read.parquet(f"{tmp_path}/unheard").collect())
    assert reasons == {2: "no_audio", 3: "no_rate", 4: "no_rate", 5: "no_audio"}


def test_stored_run_evaluation_log_and_benchmark_scores(
    spark, data_dir, with_stored_run
):
    (counts,) = run_sql(SPLIT_COUNTS, data_dir)
    evaluations_df = queries.adapter_finetune(spark, data_dir).orderBy("step")
    assert (
        evaluations_df.columns
        == "step samples_seen loss n_validation edits ref_words wer saved is_best".split()
    )
    assert evaluations_df["samples_seen", "n_validation"].collect() == [
        (TuningConfig().samples_seen(step, counts["n_train"]), counts["n_validation"])
        for step in range(100, 2001, 100)
    ]

    test_set = run_sql(
        """SELECT utterance_id AS id, raw_transcription AS text,
                  audio.sampling_rate > 0 AND len(audio.samples) > 0 AS ok
           FROM eval_utterances WHERE lang = 'hi_in' AND split = 'test' ORDER BY id""",
        data_dir,
    )
    predictions_df = queries.transcribe_benchmark(spark, data_dir)
    scores = collect_by_key(queries.evaluate_saved_adapter(spark, data_dir), "model")
    for model_name, display_name in [("baseline", "Baseline"), ("tuned", "Fine-tuned")]:
        model_rows = collect_by_key(
            predictions_df.filter(col("model") == model_name), "utterance_id"
        )
        assert [model_rows[row["id"]]["batch_no"] for row in test_set if row["ok"]] == [
            n // 4 for n in range(len(model_rows))
        ]
        totals = Counter()
        for row in (row for row in test_set if row["text"] is not None):
            ref_words = brute_force.words(row["text"])
            edits = brute_force.edits(
                ref_words,
                brute_force.words(
                    model_rows[row["id"]]["hypothesis"] if row["ok"] else ""
                ),
            )
            totals.update(
                n_utterances=1,
                n_unheard=not row["ok"],
                ref_words=len(ref_words),
                edits=edits,
            )
        assert scores[display_name].items() >= totals.items()
    assert scores["Fine-tuned"]["improvement"] == pytest.approx(
        scores["Baseline"]["wer"] - scores["Fine-tuned"]["wer"]
    )


def test_all_stored_recordings_are_transcribed_and_compared(
    spark, data_dir, with_stored_run
):
    transcripts = collect_by_key(
        queries.transcribe_recordings(spark, data_dir), "file_name"
    )
    references = run_sql(
        f"""WITH {VALID_AUDIO_FILES},
        said AS (
            SELECT audio_file AS file_name, arg_min(coalesce(full_text, transcription), row_no) AS text
            FROM ({TRAINING_MANIFEST}) JOIN (SELECT row_no, transcript_file FROM ({LOCATE_PAIRS})) USING (row_no)
            LEFT JOIN ({TRANSCRIPT_ALL_SEGMENTS}) whole ON whole.file_name = transcript_file GROUP BY audio_file)
        SELECT file_name, seconds, text FROM sound_files LEFT JOIN said USING (file_name)""",
        data_dir,
    )
    assert {
        name: (row["seconds"], row["ref_chars"]) for name, row in transcripts.items()
    } == {
        ref["file_name"]: (ref["seconds"], ref["text"] and len(ref["text"]))
        for ref in references
    }
    scored_rows = [
        transcripts[ref["file_name"]] | ref for ref in references if ref["text"]
    ]
    assert all(
        row["char_edits"] == brute_force.edits(row["text"], row["hypothesis"])
        for row in scored_rows[:10]
    )
    assert sum(row["char_edits"] for row in scored_rows) <= 0.3 * sum(
        row["ref_chars"] for row in scored_rows
    )


def test_fine_tuning_on_stored_corpus_reduces_benchmark_wer(spark, data_dir):
    wer_by_model = {
        row.model: row.wer_percent
        for row in queries.finetune_and_evaluate(spark, data_dir).collect()
    }
    assert wer_by_model["tuned"] < wer_by_model["baseline"] < 60
