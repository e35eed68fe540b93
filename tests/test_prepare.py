import math
from dataclasses import replace

import numpy as np
import pytest

from speechprep.errors import InputError
from speechprep.operators import skew
from speechprep.operators.augment import NOISE_ONLY, OFF
from speechprep.operators.benchmark import BenchmarkSlice
from speechprep.operators.tokenizer import Tokenizer
from speechprep.plans import prepare
from speechprep.plans.prepare import (
    DOCUMENTED_CONFIG,
    STANDARD_CONFIG,
    prepare_benchmark_set,
    prepare_training_set,
)
from speechprep.queries import datasets as queries
from speechprep.queries.common_sql import normalized
from speechprep.queries.samples_sql import VALID_SAMPLES
from speechprep.runtime.folder import Folder
from speechprep.sources import sidecars
from speechprep.sources.caches import FolderCache, TableCache
from speechprep.sources.tables import write_table
from tests import brute_force
from tests.helpers import (
    SMALL_VOCAB,
    assert_stratified_split,
    assert_same_rows,
    collect_by_key,
    make_files_df,
    populate_folder,
    make_df,
    jobs_started,
    record_plans,
    collect_rows,
    run_sql,
    read_table_rows,
    tone,
    wav,
)

# Twelve valid recordings plus three synthetic defects: an error page, a truncated transcript and a blank transcript.
FILES = {
    **{f"{n}.wav": wav(tone(100 * n, 0.1)) for n in range(1, 16)},
    **{f"{n}_trans.json": b'[" AB  ab", "c"]' for n in range(1, 16)},
    "13.wav": b"<error/>",
    "14_trans.json": b'["cut',
    "15_trans.json": b'[" "]',
}


@pytest.fixture
def tokenizer(spark):
    return Tokenizer.load(make_df(spark, SMALL_VOCAB, "vocab"))


@pytest.fixture(params=["folder", "table"])
def corpus(spark, tokenizer, tmp_path, request):
    """Return a manifest, cache and tokenizer. The first recording appears in twelve manifest rows."""
    rows = [(n, str(n if n <= 16 else 1), n % 2) for n in range(1, 28)]
    if request.param == "table":
        return (
            make_df(spark, rows, "manifest"),
            TableCache(make_files_df(spark, FILES)),
            tokenizer,
        )
    return (
        make_df(spark, rows, "manifest"),
        FolderCache(Folder.at(spark, populate_folder(tmp_path / "cache", FILES))),
        tokenizer,
    )


@pytest.fixture(scope="module")
def decodable(data_dir):
    """Return the stored valid samples that have non-empty audio, with their normalized text and decoded waveform."""
    files = {
        row["file_name"]: row["content"]
        for row in read_table_rows(data_dir, "cache_files")
    }
    rows = run_sql(
        f"SELECT *, {normalized('transcription')} AS normalized FROM ({VALID_SAMPLES})",
        data_dir,
    )
    decoded = ((row, brute_force.decode_wav(files[row["audio_file"]])) for row in rows)
    non_empty = (
        row | {"rate": audio[0], "samples": audio[2]}
        for row, audio in decoded
        if audio and len(audio[2])
    )
    return {row["row_no"]: row for row in non_empty}


def test_writes_feature_tables_and_reports_skipped_rows(spark, corpus, tmp_path):
    prepare_training_set(
        *corpus, f"{tmp_path}/out", replace(STANDARD_CONFIG, augmentation=OFF)
    )
    train, validation, rejected, undecodable = (
        collect_by_key(spark.read.parquet(f"{tmp_path}/out/{name}"), "row_no")
        for name in ("train", "validation", "rejected_transcripts", "undecodable_audio")
    )
    assert (len(train), len(validation), list(rejected), list(undecodable)) == (
        21,
        3,
        [14],
        [13],
    )
    for row in validation.values():
        samples = brute_force.decode_wav(FILES[f"{row['recording_id']}.wav"])[2]
        np.testing.assert_allclose(
            row["features"], brute_force.log_mel(samples), atol=1e-6
        )
    assert not any(row["augmented"] for row in train.values())


def test_rerun_overwrites_tables_with_identical_rows(corpus, tmp_path):
    manifest_df, cache, tokenizer = corpus
    first, second = (
        collect_by_key(
            prepare_training_set(
                df, cache, tokenizer, f"{tmp_path}/out", DOCUMENTED_CONFIG
            ),
            "row_no",
        )
        for df in (manifest_df, manifest_df.repartition(5))
    )
    assert first == second
    assert 15 not in first
    assert first[1]["labels"] == brute_force.make_encoder(SMALL_VOCAB)("ab ab")


def test_joins_segments_and_skips_validation_augmentation(corpus, tmp_path):
    config = replace(
        STANDARD_CONFIG,
        augmentation=NOISE_ONLY,
        augment_validation=False,
        join_segments=True,
    )
    rows = collect_by_key(
        prepare_training_set(*corpus, f"{tmp_path}/out", config), "row_no"
    )
    assert all(row["augmented"] == (row["split"] == "train") for row in rows.values())
    assert rows[1]["labels"] == brute_force.make_encoder(SMALL_VOCAB)(" AB  ab c")


def test_missing_columns_or_no_samples_raise_input_error(corpus, tmp_path):
    manifest_df, cache, tokenizer = corpus
    with pytest.raises(
        InputError, match=r"lacks the columns \['duration'\]; it has \['row_no'"
    ):
        prepare_training_set(
            manifest_df.drop("duration"), cache, tokenizer, f"{tmp_path}/out"
        )
    with pytest.raises(InputError, match="no valid pair"):
        prepare_training_set(
            manifest_df.filter("row_no IN (13, 14, 16)"),
            cache,
            tokenizer,
            f"{tmp_path}/out",
        )


def test_standard_config_on_stored_corpus(spark, data_dir, decodable):
    rows = collect_by_key(queries.prepare_training_set(spark, data_dir), "row_no")
    encode = brute_force.make_encoder(read_table_rows(data_dir, "vocab"))
    assert set(rows) == set(decodable)
    assert_stratified_split(rows.values(), 10)
    for row_no, sample in decodable.items():
        row = rows[row_no]
        assert (row["recording_id"], row["duration"]) == (
            sample["recording_id"],
            sample["duration"],
        )
        assert row["labels"] == encode(sample["transcription"])
        assert row["n_source"] == math.ceil(
            len(sample["samples"]) * 16_000 / sample["rate"]
        )
        assert row["n_frames"] == min(3000, math.ceil(row["n_samples"] / 160))
        assert row["augmented"] or row["n_samples"] == row["n_source"]
        if sample["rate"] == 16_000 and sample["samples"].any():
            unaugmented_rms = brute_force.rms(brute_force.log_mel(sample["samples"]))
            assert (
                math.isclose(row["feature_rms"], unaugmented_rms, rel_tol=1e-6)
                != row["augmented"]
            )


def test_documented_config_on_stored_corpus(spark, data_dir, decodable):
    rows = collect_by_key(queries.prepare_documented_recipe(spark, data_dir), "row_no")
    encode = brute_force.make_encoder(read_table_rows(data_dir, "vocab"))
    assert set(rows) == {
        row_no for row_no, sample in decodable.items() if sample["normalized"]
    }
    assert_stratified_split(rows.values(), 15, "speaker_id")
    assert np.mean([row["gain"] is not None for row in rows.values()]) == pytest.approx(
        0.7, abs=0.15
    )
    for row_no, row in rows.items():
        assert row["labels"] == encode(decodable[row_no]["normalized"])
        assert (
            (row["speed_factor"] is None)
            == (row["noise_amp"] is None)
            == (row["gain"] is None)
        )
        assert row["n_samples"] == pytest.approx(
            row["n_source"] / (row["speed_factor"] or 1), abs=1
        )


@pytest.mark.parametrize("corpus_dir", ["data_dir", "odd_dir"])
def test_benchmark_batches(spark, request, corpus_dir):
    folder = request.getfixturevalue(corpus_dir)
    usable_rows = run_sql(
        """SELECT utterance_id, raw_transcription, audio.samples AS samples FROM eval_utterances
           WHERE lang = 'hi_in' AND split = 'test' AND raw_transcription IS NOT NULL
             AND audio.sampling_rate = 16000 AND len(audio.samples) > 0 ORDER BY utterance_id""",
        folder,
    )
    encode = brute_force.make_encoder(read_table_rows(folder, "vocab"))
    label_lists = [encode(row["raw_transcription"])[1:] for row in usable_rows]
    rows = collect_rows(
        queries.prepare_benchmark_set(spark, folder).orderBy("utterance_id")
    )
    for index, (row, source, labels) in enumerate(
        zip(rows, usable_rows, label_lists, strict=True)
    ):
        frames = brute_force.log_mel(source["samples"])
        max_length = max(map(len, label_lists[index // 4 * 4 :][:4]))
        padded = labels + [-100] * (max_length - len(labels))
        expected_rms = pytest.approx(brute_force.rms(frames))
        assert list(row.values()) == [
            source["utterance_id"],
            index // 4,
            padded,
            len(frames),
            expected_rms,
        ]


def test_custom_benchmark_slice_reports_unusable_utterances(spark, tokenizer, tmp_path):
    cases = [
        ("a", ([0.5], 16_000)),
        (None, ([0.5], 16_000)),
        ("a", None),
        ("a", ([], 16_000)),
        ("a", ([0.5], None)),
    ]
    rows = [(key, "mr_in", "train", None, *case) for key, case in enumerate(cases)]
    utterances_df = make_df(spark, rows, "eval_utterances")
    batches_df = prepare_benchmark_set(
        utterances_df, tokenizer, str(tmp_path), BenchmarkSlice("mr_in", "train")
    )
    assert list(collect_by_key(batches_df, "utterance_id")) == [0]
    assert not {"audio", "samples", "raw_transcription"} & set(batches_df.columns)
    reasons = dict(spark.read.parquet(f"{tmp_path}/unusable").collect())
    assert reasons == {1: "no_text", 2: "no_audio", 3: "no_audio", 4: "wrong_rate"}


@pytest.fixture
def written_plans(monkeypatch):
    """Record the query plans of the large table writes, with broadcasts and sidecars capped at three rows."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(sidecars, "ROWS_PER_SIDECAR", 3)
    return record_plans(monkeypatch, prepare, "write_table", "write_tables")


def test_benchmark_audio_is_never_shuffled(spark, tokenizer, tmp_path, written_plans):
    rows = [
        (-key, "hi_in", "test", None, "c" * key, ([0.5], 16_000)) for key in range(22)
    ]
    batches = collect_rows(
        prepare_benchmark_set(
            make_df(spark, rows, "eval_utterances"), tokenizer, str(tmp_path)
        )
    )
    assert sorted(
        (row["utterance_id"], row["batch_no"], len(row["labels"])) for row in batches
    ) == [(index - 21, index // 4, 24 - index // 4 * 4) for index in range(22)]
    (plan,) = written_plans
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_job_count_does_not_grow_with_unsorted_input_size(
    spark, tokenizer, tmp_path, written_plans
):
    job_counts = []
    for n_rows in (12, 120):
        rows = [
            (key * 7 % n_rows, "hi_in", "test", None, "c", ([0.5], 16_000))
            for key in range(n_rows)
        ]
        utterances_df = write_table(
            make_df(spark, rows, "eval_utterances").repartition(3), f"{tmp_path}/in"
        )
        with jobs_started(spark) as jobs:
            batches_df = prepare_benchmark_set(
                utterances_df, tokenizer, f"{tmp_path}/out"
            )
        job_counts.append(len(jobs))
        assert sorted(batches_df["utterance_id", "batch_no"].collect()) == [
            (key, key // 4) for key in range(n_rows)
        ]
    assert 0 < job_counts[1] <= job_counts[0]


def test_audio_is_read_once_for_both_splits_and_never_shuffled(
    spark, tokenizer, tmp_path, written_plans
):
    cache = TableCache(write_table(make_files_df(spark, FILES), f"{tmp_path}/files"))
    manifest_df = make_df(spark, [(n, str(n), n % 2) for n in range(1, 13)], "manifest")
    prepared_df = prepare_training_set(
        manifest_df, cache, tokenizer, f"{tmp_path}/out", DOCUMENTED_CONFIG
    )
    assert dict(prepared_df.groupBy("split").count().collect()) == {
        "train": 10,
        "validation": 2,
    }
    (plan,) = written_plans
    assert plan.count("MapInArrow") == 1
    assert "content#" not in plan


def test_feature_batches_are_padded_with_silence_without_shuffle(
    spark, tokenizer, tmp_path, written_plans
):
    wavs = {n: wav(tone(100 * n, 0.01 * n) / n**3) for n in range(1, 16)}
    files = {f"{n}.wav": wavs[n] for n in wavs} | {
        f"{n}_trans.json": b'["%b"]' % (b"c" * n) for n in wavs
    }
    manifest_df = make_df(spark, [(n, str(n)) for n in wavs], "manifest")
    config = replace(STANDARD_CONFIG, augmentation=OFF, validation_share=0.3)
    prepare_training_set(
        manifest_df,
        TableCache(make_files_df(spark, files)),
        tokenizer,
        f"{tmp_path}/in",
        config,
    )

    rows = collect_rows(
        prepare.write_feature_batches(
            spark, f"{tmp_path}/in", tokenizer, f"{tmp_path}/out"
        )
    )
    rows.sort(key=lambda row: (row["split"], row["sample_no"]))
    assert [(row["sample_no"], row["batch_no"]) for row in rows] == [
        (n, n // 4) for n in [*range(10), *range(5)]
    ]
    order = [row["row_no"] for row in rows]
    assert order[:10] != sorted(order[:10]) and order[10:] == sorted(order[10:])
    for row in rows:
        n = row["row_no"]
        batch = [
            other
            for other in rows
            if (other["split"], other["batch_no"]) == (row["split"], row["batch_no"])
        ]
        max_length = max(other["row_no"] for other in batch)
        assert (row["n_frames"], row["batch_frames"], row["n_tokens"]) == (
            n,
            max_length,
            n + 3,
        )
        assert row["labels"] == brute_force.make_encoder(SMALL_VOCAB)("c" * n)[1:] + [
            -100
        ] * (max_length - n)
        padded_mel = brute_force.log_mel(
            np.pad(brute_force.decode_wav(wavs[n])[2], (0, 8000))
        )
        np.testing.assert_allclose(
            row["features"],
            [*padded_mel[:n], *[padded_mel[-1]] * (max_length - n)],
            atol=1e-6,
        )
    _, plan = written_plans
    assert plan.count("FileScan") == 2
    assert "Exchange" not in plan
    with pytest.raises(InputError, match="cannot read the train table"):
        prepare.write_feature_batches(
            spark, f"{tmp_path}/out", tokenizer, f"{tmp_path}/out"
        )


def test_feature_batches_match_training_set_on_stored_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    batches_df = queries.feature_batches(spark, folder)
    prepared_df = queries.prepare_training_set(spark, folder)
    shared_columns = ["row_no", "split", "augmented", "n_frames", "feature_rms"]
    assert_same_rows(
        batches_df.select(shared_columns),
        collect_rows(prepared_df.select(shared_columns)),
    )
