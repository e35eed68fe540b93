"""Tests that a table-backed store reads only the files and row groups containing the requested objects."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, substring

from speechprep.operators import skew
from speechprep.runtime.folder import Folder
from speechprep.sources.addresses import ColumnCursor, repartition_by_address
from speechprep.sources.stores import TableStore
from speechprep.streaming.downloads import Downloader
from tests.helpers import (
    make_arrow_table,
    read_folder_contents,
    make_df,
    get_executed_plan,
)

REQUESTS_SCHEMA = "file_name string, row_no bigint, url string"


@pytest.fixture
def data_files(tmp_path):
    """Write objects 0 to 399 to four Parquet files with three row groups each."""
    (folder := tmp_path / "a store é%20").mkdir()
    for part in range(4):
        rows = [
            ("b", str(n), b"object %d" % n) for n in range(100 * part, 100 * part + 100)
        ]
        pq.write_table(
            make_arrow_table(rows, "bucket_objects"),
            folder / f"{part}.parquet",
            row_group_size=40,
        )
    return sorted(folder.iterdir())


@pytest.fixture
def store(spark, data_files):
    return TableStore(spark.read.parquet(str(data_files[0].parent)))


def test_micro_batch_reads_only_files_with_requested_objects(
    spark, store, data_files, tmp_path
):
    assert store.index.count() == 400
    for unused_file in (data_files[0], data_files[2]):
        unused_file.write_bytes(b"made-up damage, which any reader would fail on")

    job = Downloader(
        spark, f"{tmp_path}/job", store, Folder.at(spark, f"{tmp_path}/cache")
    )
    job.commit(
        make_df(
            spark,
            [(n, str(n), None, f"gs://b/{n}") for n in (100, 199, 345, 400)],
            "manifest",
        ),
        0,
    )
    assert read_folder_contents(tmp_path / "cache") == {
        f"{n}.wav": b"object %d" % n for n in (100, 199, 345)
    }


def test_cursor_decodes_only_needed_row_groups_once(data_files, monkeypatch):
    opened_groups = []
    enter_group = ColumnCursor._enter_group
    monkeypatch.setattr(
        ColumnCursor,
        "_enter_group",
        lambda self, group: opened_groups.append(group) or enter_group(self, group),
    )
    cursor = ColumnCursor("content")
    row_indices = [0, 0, 15, 16, 39, 80, 99]
    assert [cursor.value(data_files[0].as_uri(), i) for i in row_indices] == [
        b"object %d" % i for i in row_indices
    ]
    assert opened_groups == [0, 2]
    assert cursor.value(data_files[0].as_uri(), 81) == b"object 81"
    assert cursor.value(data_files[1].as_uri(), 81) == b"object 181"


def test_cursor_releases_unused_memory_incrementally(spark, tmp_path, monkeypatch):
    rows = [("b", str(n), b"%04d" % n * 25_000) for n in range(640)]
    path = tmp_path / "objects.parquet"
    pq.write_table(make_arrow_table(rows, "bucket_objects"), path, row_group_size=320)
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    cursor = ColumnCursor("content")
    pool = SimpleNamespace(
        release_unused=lambda: allocated_bytes.append(
            pa.total_allocated_bytes() - baseline_bytes
        )
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)

    # Seeking to the last row of a row group decodes and discards 32 MB.
    assert cursor.value(path.as_uri(), 319) == rows[319][2]
    assert len(allocated_bytes) >= 6

    # That row group's pages are released before the next row group is read.
    allocated_bytes.clear()
    assert cursor.value(path.as_uri(), 320) == rows[320][2]
    assert allocated_bytes[0] < 1e6


def test_hot_key_is_spread_across_tasks_without_shuffling_content(spark, store):
    object_ids = {f"{n}.wav": 7 if n % 4 else n // 4 for n in range(1200)}
    fetched_df = store.fetch(
        make_df(
            spark,
            [(name, 0, f"gs://b/{n}") for name, n in object_ids.items()],
            REQUESTS_SCHEMA,
        )
    )
    plan = get_executed_plan(fetched_df)
    assert "Exchange" not in plan[: plan.index("MapInArrow")]
    fetched_pdf = fetched_df.withColumn("task", spark_partition_id()).toPandas()
    assert dict(zip(fetched_pdf.file_name, fetched_pdf.content)) == {
        name: b"object %d" % n for name, n in object_ids.items()
    }
    assert fetched_pdf.task.value_counts().max() < 450


def test_partition_count_does_not_grow_with_rows_per_file(store, monkeypatch):
    monkeypatch.setattr(skew, "FILES_PER_TASK", 2)
    for index_df in (store.index.where("data_row < 25"), store.index):
        assert repartition_by_address(index_df, "url").rdd.getNumPartitions() == 16


def test_fetch_returns_transformed_content(spark, store):
    transformed_store = TableStore(
        store.objects.withColumn("content", substring("content", 8, 3))
    )
    assert (
        transformed_store.fetch(
            make_df(spark, [("a", 0, "gs://b/123")], REQUESTS_SCHEMA)
        )
        .first()
        .content
        == b"123"
    )
