"""Tests that audio and features are processed in small batches, even with Spark's defaults. All audio is synthetic."""

import hashlib
import io

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from speechprep.operators.audio import resample_files
from speechprep.plans import prepare, recognize, tune
from speechprep.queries import downloads
from speechprep.queries.audio import wav_decode
from speechprep.queries.datasets import prepare_documented_recipe
from speechprep.queries.streams import stream_download
from speechprep.recognizer.adapters import TuningConfig
from speechprep.recognizer.runs import TrainingRun
from speechprep.runtime import batches
from speechprep.runtime.folder import Folder
from speechprep.sources import caches
from speechprep.sources.files import with_checksum
from speechprep.sources.sheets import read_manifest
from speechprep.sources.snapshot import Snapshot
from tests.helpers import (
    SMALL_VOCAB,
    make_arrow_table,
    collect_by_key,
    make_files_df,
    populate_folder,
    make_df,
    tone,
    wav,
)
from tests.odd_corpus import write_corpus

N_FILES = 64
RECORDING = wav(tone(500, 7, 48_000), 48_000)


def write_large_corpus(folder, cached_audio: bytes | None) -> str:
    """Write a corpus with 43 MB of recordings in the object store and 15 MB of audio per split.

    Each recording is cached with `cached_audio` as its content, or left uncached if that is None.
    """
    audio = [
        (f"{n}.wav", None, cached_audio)
        for n in range(N_FILES)
        if cached_audio is not None
    ]
    splits = enumerate(["train", "test"] * 24)
    tables = {
        "vocab": SMALL_VOCAB,
        "manifest": [
            (n, str(n), 1, f"gs://b/{n}", f"gs://b/{n}.json", 7.0)
            for n in range(N_FILES + 1)
        ],
        "bucket_objects": [("b", str(n), RECORDING) for n in range(N_FILES)],
        "cache_files": [
            *audio,
            *((f"{n}_trans.json", None, b'["a"]') for n in range(N_FILES)),
        ],
        "eval_utterances": [
            (n, "hi_in", split, None, "a", (tone(500, 10), 16_000))
            for n, split in splits
        ],
    }
    return write_corpus(folder, tables)


def fail_on_large_batches(monkeypatch) -> None:
    """Fail any task whose Python function receives a column batch larger than 6 MB."""
    original_cells = batches._cells

    def checked_cells(column):
        if column.nbytes > 6e6:
            raise MemoryError(f"a batch of {column.nbytes} bytes")
        return original_cells(column)

    monkeypatch.setattr(batches, "_cells", checked_cells)


def fail_on_bytes_from_python(monkeypatch) -> None:
    """Fail any task whose Python function returns binary data, which Spark would pass on to a second worker."""
    original_to_arrow = batches._to_arrow

    def checked_to_arrow(values, arrow_type):
        if pa.types.is_binary(arrow_type):
            raise MemoryError(f"a batch of {len(values)} contents")
        return original_to_arrow(values, arrow_type)

    monkeypatch.setattr(batches, "_to_arrow", checked_to_arrow)


@pytest.fixture
def plain(spark, monkeypatch):
    """Yield a session without the `build_session` settings and assert that its config is unchanged afterwards."""
    fail_on_large_batches(monkeypatch)
    session = spark.newSession()
    original_conf = session.conf.getAll
    yield session
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(("n_rows", "n_frames"), [(600, 1), (40, 3000)])
def test_feature_batches_are_written_in_small_row_groups(
    plain, tokenizer, tmp_path, n_rows, n_frames
):
    schema = "row_no bigint, labels array<int>, n_frames int, features array<array<float>>, silence_level float"
    noise = np.random.default_rng(0).random((n_rows, n_frames, 80), np.float32)
    rows = [
        (key, [7], n_frames, list(features), 0.0) for key, features in enumerate(noise)
    ]
    for split, split_rows in [("train", rows[1:]), ("validation", rows[:1])]:
        pq.write_table(make_arrow_table(split_rows, schema), tmp_path / split)
    prepare.write_feature_batches(plain, str(tmp_path), tokenizer, str(tmp_path))

    footers = map(pq.read_metadata, tmp_path.glob("*_batches/*.parquet"))
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert sum(group.num_rows for group in row_groups) == n_rows
    assert max(group.num_rows for group in row_groups) <= 256
    assert max(group.total_byte_size for group in row_groups) < 16e6


def test_pretraining_reads_waveforms_in_small_batches(plain, tmp_path):
    utterances_df = Snapshot(plain, write_large_corpus(tmp_path, None))[
        "eval_utterances"
    ].coalesce(1)
    assert recognize.pretrain(utterances_df, f"{tmp_path}/model").alphabet == " a"


def test_initialize_run_reads_features_in_small_batches(
    plain, model, tokenizer, tmp_path
):
    schema = "row_no bigint, split string, labels array<int>, n_frames int, features array<array<float>>"
    features = list(np.zeros((3000, 80), np.float32))
    splits = enumerate(["train", "validation"] * 10)
    pq.write_table(
        make_arrow_table([(*row, [7], 3000, features) for row in splits], schema),
        tmp_path / "prepared",
    )
    run = TrainingRun.at(plain, f"{tmp_path}/run")
    tune.initialize_run(
        run,
        model,
        plain.read.parquet(f"{tmp_path}/prepared"),
        tokenizer,
        TuningConfig(),
    )
    assert plain.read.parquet(f"{tmp_path}/run/{tune.SAMPLES_TABLE}").count() == 10
    assert plain.read.parquet(f"{tmp_path}/run/{tune.VALIDATION_TABLE}").count() == 3


def test_benchmark_is_transcribed_in_small_batches(plain, model, tokenizer, tmp_path):
    rows = [(n, "hi_in", "test", None, "a", (tone(500, 10), 16_000)) for n in range(24)]
    pq.write_table(make_arrow_table(rows, "eval_utterances"), tmp_path / "utterances")
    utterances_df = plain.read.parquet(f"{tmp_path}/utterances")
    predictions_df = recognize.transcribe_benchmark(
        {"m": model}, utterances_df, tokenizer, f"{tmp_path}/out"
    )
    assert dict(
        predictions_df["utterance_id", "hypothesis"].collect()
    ) == dict.fromkeys(range(24), "a")


def test_files_are_unpacked_and_decoded_in_small_batches(plain, tmp_path):
    decoded_df = wav_decode(plain, write_large_corpus(tmp_path, RECORDING))
    assert decoded_df["status", "n_samples"].collect() == [("ok", 7 * 48_000)] * N_FILES


def test_samples_are_downloaded_in_small_batches(plain, tmp_path):
    samples_df = downloads.download_and_assemble(
        plain, write_large_corpus(tmp_path, None)
    )
    assert dict(samples_df["row_no", "is_new"].collect()) == dict.fromkeys(
        range(N_FILES), True
    )


def test_download_failures_are_reported_with_large_objects(plain, tmp_path):
    failures_df = downloads.download_retry(plain, write_large_corpus(tmp_path, None))
    assert failures_df["row_no", "cause"].collect() == [(N_FILES, "no_object")] * 2


def test_object_is_read_and_written_by_same_worker(plain, tmp_path, monkeypatch):
    fail_on_bytes_from_python(monkeypatch)
    outcomes_df, failures_df = downloads._download(
        plain, write_large_corpus(tmp_path, None)
    )
    assert (
        outcomes_df.filter("status = 'fetched'").select("n_bytes").collect()
        == [(len(RECORDING),)] * N_FILES
    )
    assert failures_df["row_no", "cause"].collect() == [(N_FILES, "no_object")] * 2


def test_csv_chunk_is_read_and_written_by_same_worker(spark, tmp_path, monkeypatch):
    fail_on_bytes_from_python(monkeypatch)
    header = "row_no,recording_id,rec_url_gcp,transcription_url_gcp,duration"
    lines = [header, *(f'{n},"a\n{n}",x,y,1' for n in range(50))]
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    manifest_df = read_manifest(spark, f"{tmp_path}/sheet.csv", block_bytes=200)
    assert sorted(manifest_df["row_no", "recording_id"].collect()) == [
        (n, f"a\n{n}") for n in range(50)
    ]


@pytest.mark.parametrize("query", [downloads.download_corpus, downloads.object_fetch])
def test_objects_are_copied_in_small_batches(plain, tmp_path, query):
    fetched_df = query(plain, write_large_corpus(tmp_path, None)).filter(
        "status = 'fetched'"
    )
    assert fetched_df.select("n_bytes").collect() == [(len(RECORDING),)] * N_FILES


def test_corrupt_files_are_replaced_in_small_batches(plain, tmp_path):
    # The cached files are deliberately truncated.
    repairs_df = downloads.cache_repair(
        plain, write_large_corpus(tmp_path, RECORDING[:100])
    )
    assert (
        repairs_df["outcome", "n_bytes"].collect()
        == [("replaced", len(RECORDING))] * N_FILES
    )


def test_cache_table_is_inspected_in_small_batches(plain, tmp_path, monkeypatch):
    def with_format_via_python(files_df, source):
        return original_with_format(
            batches.map_rows(files_df, lambda _: {}, [source], "unset int").drop(
                "unset"
            ),
            source,
        )

    # Route every file through Python, as happens when the JVM cannot parse a header.
    original_with_format = caches.with_format
    monkeypatch.setattr(caches, "with_format", with_format_via_python)
    samples_df = prepare_documented_recipe(
        plain, write_large_corpus(tmp_path, RECORDING)
    )
    assert samples_df.select("n_source").collect() == [(7 * 16_000,)] * N_FILES


def test_waveforms_are_stored_compactly_and_losslessly(plain, tmp_path):
    noise = np.random.default_rng(0).normal(0, 0.1, (8, 80_000))
    files_df = make_files_df(
        plain, {f"{n}.wav": wav(samples) for n, samples in enumerate(noise)}
    )
    assert collect_by_key(
        prepare.store_waveforms(files_df, str(tmp_path)), "file_name"
    ) == collect_by_key(resample_files(files_df), "file_name")
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("waveforms/*.parquet"))
        < 2.75 * noise.size
    )


def test_stream_copies_objects_in_small_batches(plain, tmp_path):
    folder = write_large_corpus(tmp_path, None)
    objects = [("b", str(n), RECORDING * 2) for n in range(N_FILES)]
    pq.write_table(
        make_arrow_table(objects, "bucket_objects"), f"{folder}/bucket_objects.parquet"
    )
    assert (
        stream_download(plain, folder).select("n_bytes").collect()
        == [(2 * len(RECORDING),)] * N_FILES
    )


def test_stream_does_not_pass_object_content_through_spark(
    plain, tmp_path, monkeypatch
):
    fail_on_bytes_from_python(monkeypatch)
    downloaded_df = stream_download(plain, write_large_corpus(tmp_path, None))
    assert (
        downloaded_df["n_bytes", "sha256"].collect()
        == [(len(RECORDING), hashlib.sha256(RECORDING).hexdigest())] * N_FILES
    )


def test_long_recording_is_hashed_in_blocks(spark, tmp_path):
    class ReadLimitedFile(io.FileIO):
        def read(self, n_bytes=-1):
            if len(block := super().read(n_bytes)) > 6e6:
                raise MemoryError(f"a read of {len(block)} bytes")
            return block

    class ReadLimitedFolder(Folder):
        def open(self, name):
            return pa.PythonFile(ReadLimitedFile(f"{self.root}/{name}"), "r")

    contents = {
        "empty": b"",
        "short": RECORDING,
        "two blocks": bytes(8 * 2**20),
        "long": RECORDING * 20,
    }
    names_df = make_df(spark, [(name,) for name in contents], "file_name string")
    assert sorted(
        with_checksum(
            names_df, ReadLimitedFolder.at(spark, populate_folder(tmp_path, contents))
        ).collect()
    ) == sorted(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    )
