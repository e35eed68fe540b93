from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from speechprep.operators import skew
from speechprep.operators.audio import extract_file_features
from speechprep.operators.tokenizer import Tokenizer
from speechprep.queries import streams, streams_sql
from speechprep.queries.downloads_sql import DOWNLOAD_RETRY
from speechprep.queries.samples_sql import TRANSCRIPT_EXTRACT
from speechprep.runtime.folder import Folder
from speechprep.sources.snapshot import Snapshot
from speechprep.sources.tables import SCHEMAS
from speechprep.sources.versioned import AppendTable, KeyedTable
from speechprep.streaming.backfill import backfill
from speechprep.streaming.downloads import Downloader, WorkList
from speechprep.streaming.landings import (
    AudioFeatures,
    CacheProgress,
    PairsReady,
    TranscriptLabels,
)
from speechprep.streaming.training import RunProgress, ValidationScores
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    make_df,
    get_executed_plan,
    collect_rows,
    run_sql,
    read_table_rows,
)


def ingest_rows(job, df, table_name, crash=False):
    """Append rows to the job's source and process them; with `crash`, fail after the table writes and restart."""
    source_dir = f"{job.folder}/inbox"
    original_commit = job.commit
    df.write.parquet(source_dir, mode="append")
    stream_df = job.spark.readStream.schema(SCHEMAS[table_name]).parquet(source_dir)

    def commit_then_fail(batch_df, batch_id):
        original_commit(batch_df, batch_id)
        raise RuntimeError("killed")

    if crash:
        job.commit = commit_then_fail
        with pytest.raises(StreamingQueryException, match="killed"):
            job.start(stream_df).awaitTermination()
        job.commit = original_commit
    job.start(stream_df).awaitTermination()


def ingest_with_crash(job, corpus, table_name, first_batch_filter):
    ingest_rows(job, corpus[table_name].filter(first_batch_filter), table_name)
    ingest_rows(
        job,
        corpus[table_name].filter(f"NOT ({first_batch_filter})"),
        table_name,
        crash=True,
    )
    return job.result()


@pytest.fixture
def corpus(spark, odd_dir):
    return Snapshot(spark, odd_dir)


def test_work_list_recovers_from_crash(spark, corpus, tmp_path):
    result_df = ingest_with_crash(
        WorkList(spark, str(tmp_path)), corpus, "manifest", "row_no < 0"
    )
    assert_same_rows(result_df, run_sql(streams_sql.STREAM_TASKS, corpus.folder))


def test_downloader_recovers_from_crash(spark, corpus, tmp_path):
    cache = corpus.unpack_files("cache_files", f"{tmp_path}/cache")
    job = Downloader(spark, str(tmp_path), corpus.store(), cache)
    result_df = ingest_with_crash(job, corpus, "manifest", "row_no < 0")
    assert_same_rows(
        result_df,
        run_sql(
            f"SELECT * EXCLUDE (sha256) FROM ({streams_sql.STREAM_DOWNLOAD})",
            corpus.folder,
        ),
    )
    failed_sql = (
        f"SELECT row_no, file_name, url, cause, message FROM ({DOWNLOAD_RETRY})"
    )
    assert_same_rows(job.failed.read(), run_sql(failed_sql, corpus.folder))


def test_cache_progress_handles_late_files_after_crash(spark, corpus, tmp_path):
    result_df = ingest_with_crash(
        CacheProgress(spark, str(tmp_path)),
        corpus,
        "cache_files",
        "hash(file_name) > 0",
    )
    assert_same_rows(
        result_df, run_sql(streams_sql.STREAM_CACHE_PROGRESS, corpus.folder)
    )


def test_pairs_ready_handles_late_files_after_crash(spark, corpus, tmp_path):
    job = PairsReady(spark, str(tmp_path), corpus["manifest"])
    result_df = ingest_with_crash(job, corpus, "cache_files", "hour(modified_at) > 0")
    assert_same_rows(result_df, run_sql(streams_sql.STREAM_PAIRS_READY, corpus.folder))


def test_transcripts_are_labelled_or_quarantined_exactly_once_after_crash(
    spark, corpus, tmp_path
):
    job = TranscriptLabels(spark, str(tmp_path), corpus.tokenizer())
    labelled_df = ingest_with_crash(
        job, corpus, "cache_files", "hash(file_name) > 0"
    ).selectExpr("file_name", "'ok'")
    expected = run_sql(
        f"SELECT file_name, status FROM ({TRANSCRIPT_EXTRACT})", corpus.folder
    )
    assert_same_rows(job.quarantine.read().union(labelled_df), expected)


def test_audio_files_are_processed_or_quarantined_exactly_once_after_crash(
    spark, corpus, tmp_path
):
    job = AudioFeatures(spark, str(tmp_path))
    result_df = ingest_with_crash(job, corpus, "cache_files", "hash(file_name) > 0")
    expected_df = extract_file_features(corpus["cache_files"]).select(result_df.columns)
    assert collect_by_key(result_df, "file_name") == collect_by_key(
        expected_df, "file_name"
    )
    file_names_df = (
        job.quarantine.read().select("file_name").union(result_df.select("file_name"))
    )
    assert_same_rows(
        file_names_df,
        run_sql(
            "SELECT file_name FROM cache_files WHERE file_name LIKE '%.wav'",
            corpus.folder,
        ),
    )


@pytest.mark.parametrize("limits", [(1000, 1), (1, 1000)])
def test_validation_scores_handle_late_duplicates_crash_and_tokenizer_change(
    spark, corpus, tmp_path, limits
):
    initial_job, restarted_job = (
        ValidationScores(spark, str(tmp_path), Tokenizer.load(corpus["vocab"], n))
        for n in limits
    )
    ingest_rows(
        initial_job,
        corpus["val_predictions"].filter("hour(logged_at) > 0"),
        "val_predictions",
    )
    ingest_rows(restarted_job, corpus["val_predictions"], "val_predictions", crash=True)
    assert_same_rows(
        restarted_job.result(),
        run_sql(streams_sql.STREAM_VALIDATION_WER, corpus.folder),
    )


def test_only_newer_log_entries_supersede_best_step(spark, tmp_path):
    job = RunProgress(spark, str(tmp_path))
    now = datetime(2025, 3, 1, tzinfo=UTC)
    batches = [
        ([(2, 200, 0.5), (3, 400, 0.2), (4, 450, 0.1)], (1, 450, 400, 0.2)),
        ([(5, 400, float("nan"))], (1, 400, 200, 0.5)),
        ([(1, 200, 0.1), (3, 400, 0.2)], (1, 400, 200, 0.5)),
    ]
    for entries, expected in batches:
        log_df = make_df(
            spark,
            [(entry_id, 1, step, None, wer, now) for entry_id, step, wer in entries],
            "trainer_log",
        )
        ingest_rows(job, log_df, "trainer_log", crash=len(entries) == 1)
        assert list(map(tuple, job.result().collect())) == [expected]


def test_backfill_runs_in_multiple_batches(spark, corpus, tmp_path):
    job = WorkList(spark, str(tmp_path))
    backfill(job, corpus["manifest"], "row_no")
    assert job.tasks.n_versions() == 3


def test_stream_transcripts_matches_reference_encoding(spark, data_dir):
    encode = brute_force.make_encoder(read_table_rows(data_dir, "vocab"))
    valid_sql = f"""SELECT file_name, modified_at, transcription
                 FROM ({TRANSCRIPT_EXTRACT}) JOIN cache_files USING (file_name) WHERE status = 'ok'"""
    expected = [
        row | {"labels": encode(row["transcription"])}
        for row in run_sql(valid_sql, data_dir)
    ]
    assert_same_rows(streams.stream_transcripts(spark, data_dir), expected)


def test_stream_features_matches_batch_extraction(spark, data_dir):
    result_df = streams.stream_features(spark, data_dir)
    assert_same_rows(
        result_df,
        collect_rows(
            extract_file_features(Snapshot(spark, data_dir)["cache_files"]).select(
                result_df.columns
            )
        ),
    )


def test_append_is_idempotent_and_uncommitted_data_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    spark.range(5).write.parquet(f"{tmp_path}/version=0")
    assert table.read().isEmpty()
    table.append(spark.range(2), 0)
    table.append(spark.range(3), 0)
    assert table.read().count() == 2


@pytest.mark.parametrize(
    ("max_bytes", "folders"),
    [
        (2**30, {"merged-0-3", "merged-4-5", "version=6"}),
        (0, {f"version={version}" for version in range(7)}),
    ],
)
def test_only_small_appends_are_compacted(
    spark, tmp_path, monkeypatch, max_bytes, folders
):
    monkeypatch.setattr("speechprep.sources.versioned.MAX_MERGE_BYTES", max_bytes)
    table = AppendTable(spark, str(tmp_path), "id bigint", fanout=2)
    for version in range(7):
        table.append(spark.range(version, version + 2), version)
    assert sorted(row.id for row in table.read().collect()) == sorted(
        [*range(7), *range(1, 8)]
    )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == folders
    assert table.read().columns == ["id"]


def test_incomplete_compaction_is_ignored_and_completed_on_batch_replay(
    spark, tmp_path
):
    uncompacted_table, table = (
        AppendTable(spark, str(tmp_path), "id bigint", fanout=fanout)
        for fanout in (16, 2)
    )
    for version in range(2):
        uncompacted_table.append(spark.range(2), version)
    spark.range(1).write.parquet(f"{tmp_path}/merged-0-1")
    assert table.read().count() == 4
    for _ in range(2):
        table.append(spark.range(2), 1)
        assert table.read().count() == 4
        assert len(table.read().inputFiles()) == 1


def test_compaction_keeps_latest_rows_and_limits_files_read(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_after=2
    )
    for change in [(1, 1), (2, 2), (1, None), (3, 3), (2, 5)]:
        table.upsert(make_df(spark, [change], table.schema))
    assert dict(table.read().collect()) == {1: None, 2: 5, 3: 3}
    assert dict(table.read(before=2).collect()) == {1: 1, 2: 2}
    assert all("version=4" in path for path in table.read().inputFiles())


@pytest.mark.parametrize(
    ("max_listed", "max_broadcast"), [(200, 1000), (0, 1000), (0, 0)]
)
def test_key_filter_is_applied_before_merging_versions(
    spark, tmp_path, monkeypatch, max_listed, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    table = KeyedTable(
        spark, str(tmp_path), "run int, step int, value int", ["run", "step"]
    )
    table.upsert(
        make_df(
            spark,
            [(run, step, 0) for run in range(5) for step in range(2)],
            table.schema,
        )
    )
    table.upsert(make_df(spark, [(3, 1, 9), (4, 1, 9)], table.schema))
    filtered_df = table.read(only=make_df(spark, [(3,), (3,)], "run int"))
    plan = get_executed_plan(filtered_df)
    assert plan.rindex("Aggregate") < plan.index("LeftSemi")
    assert ("EqualTo(run,3)" in plan) == bool(max_listed)
    assert sorted(filtered_df.collect()) == [(3, 0, 0), (3, 1, 9)]


def test_commit_lookup_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    size_calls = []
    original_size = Folder.size
    for version in range(1000):
        assert table.n_versions() == version
        (tmp_path / "_commits" / f"{version}.partial").touch()
    monkeypatch.delattr(Folder, "names")
    monkeypatch.setattr(
        Folder,
        "size",
        lambda folder, name: size_calls.append(name) or original_size(folder, name),
    )
    assert table.append(spark.range(2), 1000).count() == 2
    assert len(size_calls) < 10
