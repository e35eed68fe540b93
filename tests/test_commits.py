"""Tests that table commits are atomic and sidecar values are attached to the correct rows."""

import contextlib
import itertools
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from speechprep.errors import InputError
from speechprep.sources import commits, sidecars
from speechprep.sources.sidecars import (
    POSITION_COLUMNS,
    attach_sidecar,
    with_row_positions,
)
from speechprep.sources.tables import read_validated_table, write_table, write_tables
from tests.helpers import get_executed_plan

NAMES = {"even": "evens", "odd": "odds"}


def numbers(spark, n_rows):
    return spark.range(n_rows).withColumn(
        "side", when(col("id") % 2 == 0, "even").otherwise("odd")
    )


def get_readable_table_sizes(spark, folder) -> list[int]:
    row_counts = []
    for name in NAMES.values():
        with contextlib.suppress(InputError):
            row_counts.append(
                read_validated_table(spark, f"{folder}/{name}", ["id"], name).count()
            )
    return row_counts


def test_failed_write_keeps_previous_table_and_cleans_up_staging(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stop")).name("id")
    )
    with pytest.raises(Exception, match="stop"):
        write_table(failing_df, f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3
    assert sorted(os.listdir(tmp_path)) == [commits.HISTORY_DIR, "table"]


@pytest.mark.parametrize("n_renames", range(4))
def test_interrupted_commit_leaves_no_partial_or_mixed_version_tables(
    spark, tmp_path, monkeypatch, n_renames
):
    write_tables(numbers(spark, 6), str(tmp_path), "side", NAMES)
    original_rename = commits._rename
    counter = itertools.count()

    def failing_rename(*args):
        if next(counter) == n_renames:
            raise RuntimeError("stop")
        original_rename(*args)

    monkeypatch.setattr(commits, "_rename", failing_rename)
    with pytest.raises(RuntimeError, match="stop"):
        write_tables(numbers(spark, 20), str(tmp_path), "side", NAMES)
    remaining_paths = [
        tmp_path / name for name in NAMES.values() if (tmp_path / name).exists()
    ]
    assert {spark.read.parquet(str(path)).count() for path in remaining_paths} in (
        {3},
        {10},
        set(),
    )
    assert get_readable_table_sizes(spark, tmp_path) == []

    write_tables(numbers(spark, 20), str(tmp_path), "side", NAMES)
    assert get_readable_table_sizes(spark, tmp_path) == [10, 10]


def test_overwriting_source_table_succeeds_and_archives_previous_version(
    spark, tmp_path
):
    previous_df = write_table(spark.range(3), f"{tmp_path}/table")
    assert write_table(previous_df.union(previous_df), f"{tmp_path}/table").count() == 6
    (archived_path,) = (tmp_path / commits.HISTORY_DIR).glob("table-*")
    assert spark.read.parquet(str(archived_path)).count() == 3


@pytest.mark.parametrize("n_rows", [0, 1])
def test_writes_empty_tables(spark, tmp_path, n_rows):
    assert (
        write_tables(numbers(spark, n_rows), str(tmp_path), "side", NAMES).count()
        == n_rows
    )
    assert get_readable_table_sizes(spark, tmp_path) == [n_rows, 0]


def test_row_without_target_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="names no table"):
        write_tables(numbers(spark, 2), str(tmp_path), "side", {"even": "evens"})


@pytest.mark.parametrize("rows_per_sidecar", [7, 1000])
def test_duplicate_rows_get_their_own_sidecar_values(
    spark, tmp_path, monkeypatch, rows_per_sidecar
):
    monkeypatch.setattr(sidecars, "ROWS_PER_SIDECAR", rows_per_sidecar)
    table_df = write_table(
        numbers(spark, 60).withColumn("id", col("id") % 5),
        f"{tmp_path}/a b%20",
        ["side"],
    )
    indexed_df = with_row_positions(table_df.filter("id > 0"))
    assert set(indexed_df.inputFiles()) == set(table_df.inputFiles())
    sidecar_df = indexed_df.select(
        *POSITION_COLUMNS,
        (col("id") * 10).alias("tenfold"),
        monotonically_increasing_id().alias("serial"),
    )
    result_df = attach_sidecar(indexed_df, sidecar_df)
    assert "Exchange" not in get_executed_plan(result_df)
    rows = result_df.collect()
    assert all(row.tenfold == 10 * row.id for row in rows)
    assert len({row.serial for row in rows}) == len(rows) == 48


def test_rows_without_unique_file_positions_are_materialized(spark, tmp_path):
    table_df = write_table(spark.range(4), f"{tmp_path}/table")
    for transformed_df in (
        table_df.repartition(2),
        table_df.withColumn("copy", explode(lit([1, 2]))),
        table_df.union(table_df),
    ):
        indexed_df = with_row_positions(transformed_df)
        assert not set(indexed_df.inputFiles()) & set(table_df.inputFiles())
        assert (
            indexed_df.select(*POSITION_COLUMNS).distinct().count()
            == transformed_df.count()
        )


def test_row_missing_from_sidecar_raises(spark):
    indexed_df = with_row_positions(spark.range(4, numPartitions=1))
    with pytest.raises(PySparkException, match="changed while the job ran"):
        attach_sidecar(
            indexed_df, indexed_df.filter("id > 0").withColumnRenamed("id", "value")
        ).collect()
