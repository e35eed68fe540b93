"""Tests that decoding and alignment run in batches and match per-utterance results. All speech is synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from speechprep.functions.signal import full_log_mel
from speechprep.plans import tune
from speechprep.recognizer import model as search
from speechprep.recognizer import recordings, training
from speechprep.recognizer.adapters import TuningConfig
from speechprep.recognizer.model import (
    N_INPUTS,
    STRETCH_FRAMES,
    align_batch,
    decode_batch,
    quantize_features,
)
from speechprep.recognizer.runs import TrainingRun
from speechprep.recognizer.updates import align_samples
from speechprep.runtime.folder import Folder
from speechprep.sources.files import read_formats
from speechprep.sources.listing import list_files
from tests.helpers import populate_folder, collect_rows, wav
from tests.speech import examples, make_accent_samples, spoken, texts


@pytest.fixture(scope="module")
def utterances():
    """Return noisy (quantized features, text) pairs of varied lengths, including chunk-boundary and zero-frame cases."""
    rng = np.random.default_rng(0)
    transcripts = [" ".join(texts(n, seed=n)) for n in (1, 30, 2, 0, 12, 1, 3, 14, 2)]
    waveforms = [
        waveform + rng.normal(0, 0.05, len(waveform))
        for waveform in map(spoken, transcripts)
    ]
    full_utterances = [
        (quantize_features(full_log_mel(waveform)[0]), text)
        for waveform, text in zip(waveforms, transcripts)
    ]
    frame_counts = [
        0,
        1,
        2,
        STRETCH_FRAMES - 1,
        STRETCH_FRAMES,
        STRETCH_FRAMES + 1,
        2 * STRETCH_FRAMES,
    ]
    return full_utterances + [
        (full_utterances[1][0][: n_frames * N_INPUTS], "ac? cb")
        for n_frames in frame_counts
    ]


def count_calls(spark, monkeypatch, module, func_name: str):
    """Patch a function and return an accumulator that counts its calls across Spark tasks."""
    n_calls = spark.sparkContext.accumulator(0)
    original_func = getattr(module, func_name)
    monkeypatch.setattr(
        module, func_name, lambda *args: n_calls.add(1) or original_func(*args)
    )
    return n_calls


@pytest.mark.parametrize("limit", [50, 150, 10_000])
def test_batched_decoding_matches_unbatched(model, utterances, limit):
    def decode(batch):
        return decode_batch([model, model], batch, lambda text: len(text) > limit)

    feature_batch = [features for features, _ in utterances]
    assert decode(feature_batch) == [
        decode([features])[0] for features in feature_batch
    ]


def test_recordings_are_decoded_in_batches(
    spark, model, tokenizer, tmp_path, monkeypatch
):
    transcripts = {f"{n}.wav": text for n, text in enumerate(["", *texts(40, seed=3)])}
    folder = Folder.at(
        spark,
        populate_folder(
            tmp_path, {name: wav(spoken(text)) for name, text in transcripts.items()}
        ),
    )
    n_decode_calls = count_calls(spark, monkeypatch, recordings, "decode_batch")
    segments_df = recordings.transcribe_segments(
        read_formats(list_files(spark, folder), folder), folder, model, tokenizer
    )
    assert dict(segments_df["file_name", "text"].collect()) == transcripts
    assert 0 < n_decode_calls.value <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("n_characters", [50, 2048])
def test_batched_alignment_matches_unbatched(
    model, utterances, monkeypatch, n_characters
):
    monkeypatch.setattr(search, "CHARACTERS_AT_ONCE", n_characters)
    batch = [*utterances, (utterances[0][0], "ac" * 100)]
    assert [targets.tolist() for targets in align_batch(model, batch)] == [
        model.align(*sample).tolist() for sample in batch
    ]


def test_chunks_are_recomputed_only_when_backpointers_exceed_limit(
    model, utterances, monkeypatch
):
    (features, text), scored_offsets, original_scores = (
        utterances[1],
        [],
        search.Recognizer.scores,
    )
    monkeypatch.setattr(
        search.Recognizer,
        "scores",
        lambda *args: scored_offsets.append(args[2]) or original_scores(*args),
    )
    targets = model.align(features, text)
    chunk_offsets = list(range(0, len(features) // N_INPUTS, STRETCH_FRAMES))
    assert scored_offsets == chunk_offsets and len(chunk_offsets) > 2
    monkeypatch.setattr(search, "MAX_KEPT_CHOICES", 0)
    assert np.array_equal(model.align(features, text), targets)
    assert scored_offsets == [
        *chunk_offsets,
        *chunk_offsets,
        *reversed(chunk_offsets[:-1]),
    ]


def test_samples_are_aligned_in_batches(spark, model, monkeypatch):
    samples_df = examples(spark, 60).coalesce(1)
    unbatched = {
        row["row_no"]: model.align(row["levels"], row["text"])
        for row in collect_rows(samples_df)
    }
    n_align_calls = count_calls(spark, monkeypatch, search, "_align_together")
    batched = {
        row["row_no"]: row["targets"]
        for row in collect_rows(align_samples(model, samples_df))
    }
    assert batched == {
        key: targets[targets >= 0].astype(np.int32).tobytes()
        for key, targets in unbatched.items()
    }
    assert 0 < n_align_calls.value <= 3


def test_evaluation_decodes_multiple_batches_per_call(
    spark, model, tokenizer, tmp_path, monkeypatch
):
    samples_df = make_accent_samples(spark)
    copies_df = samples_df.filter("split = 'validation'").crossJoin(spark.range(1, 20))
    prepared_df = samples_df.union(
        copies_df.withColumn("row_no", col("row_no") + 100 * col("id")).drop("id")
    )
    run = TrainingRun.at(spark, str(tmp_path))
    config = TuningConfig(
        warmup_steps=1, max_steps=2, log_every=2, eval_every=2, save_every=2
    )
    tune.initialize_run(run, model, prepared_df, tokenizer, config)
    n_decode_calls = count_calls(spark, monkeypatch, training, "decode_batch")
    assert tune.finish_run(run, model, tokenizer, config).select(
        "n_validation"
    ).collect() == [(160,)]
    assert 0 < n_decode_calls.value <= spark.sparkContext.defaultParallelism


def test_pretraining_aligns_utterances_in_batches(spark, model, monkeypatch):
    n_align_calls = count_calls(spark, monkeypatch, search, "_align_together")
    assert np.array_equal(
        training.train(examples(spark, 20).coalesce(1)).weights, model.weights
    )
    assert 0 < n_align_calls.value <= 3
