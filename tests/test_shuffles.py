"""Tests for handling data skew and large rows: row numbering, salted joins and batch size limits."""

import functools

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    least,
    lit,
    row_number,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from speechprep.operators import skew
from speechprep.operators.numbering import number_rows
from speechprep.runtime import batches
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, a sixth have a null key, and other keys are rare."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(6000, numPartitions=5).withColumns(
        {"key": key, "order": xxhash64("id")}
    )


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(
        col("id").alias("key"), sha2(col("id").cast("string"), 256).alias("value")
    )


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_number_rows_matches_window_row_number(skewed, within):
    df = skewed.dropna()
    position = row_number().over(Window.partitionBy(*within).orderBy(desc("order"))) - 1
    assert_same_rows(
        number_rows(df, [desc("order")], within),
        collect_rows(df.withColumn("position", position)),
    )


def test_number_rows_spreads_hot_key_across_partitions(skewed):
    numbered_df = number_rows(
        skewed.withColumn("key", least("id", lit(0))), ["order"], ["key"]
    )
    assert max_partition_size(numbered_df.filter(col("position") >= 0)) < 3000


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_hot_keys", [1, 1000])
def test_salted_join_matches_unsalted_join(
    skewed, lookup, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_hot_keys)
    joined_df = skew.salted_join(skewed, lookup, ["key"], ["id"], how, rows_per_salt=5)
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup, "key", how)))


def test_repartition_by_hash_applies_after_grouping_by_same_key(spark, skewed):
    repartitioned_df = skew.repartition_by_hash(skewed.select("key").distinct(), "key")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_map_rows_keeps_results_aligned_across_batch_boundaries(spark, monkeypatch):
    monkeypatch.setattr(batches, "MAX_BATCH_BYTES", 100)

    def make_grid(n):
        return {"grid": np.full((n, 3), n, np.float32)} if n % 3 else None

    input_df = spark.range(20, numPartitions=1)
    mapped_df = batches.map_rows(
        input_df, make_grid, ["id"], "grid array<array<float>>, unset int"
    )
    assert collect_rows(mapped_df) == [
        {"id": n, "grid": [[n] * 3] * n, "unset": None} for n in range(20) if n % 3
    ]


@pytest.mark.parametrize(("limit", "is_salted"), [(400, False), (399, True)])
def test_size_aware_join_respects_broadcast_row_limit(
    skewed, lookup, monkeypatch, limit, is_salted
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(
        skew, "salted_join", functools.partial(skew.salted_join, rows_per_salt=500)
    )
    joined_df = skew.size_aware_join(skewed, lookup, ["key"], ["id"])
    assert ("_salt" in get_executed_plan(joined_df)) == is_salted
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup, "key")))


@pytest.mark.parametrize("value", ["value", "array(value)"])
def test_size_aware_join_respects_broadcast_byte_limit(
    skewed, lookup, monkeypatch, value
):
    monkeypatch.setattr(skew, "salted_join", lambda *_: None)
    for limit, is_broadcast in [(400 * 90, True), (400 * 64, False)]:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
        joined_df = skew.size_aware_join(
            skewed, lookup.withColumn("value", expr(value)), ["key"], ["id"]
        )
        assert (joined_df is not None) == is_broadcast


def test_salted_join_computes_left_side_once(spark, skewed, lookup):
    n_computed = spark.sparkContext.accumulator(0)
    left_df = batches.map_rows(
        skewed, lambda _: n_computed.add(1) or {}, ["id"], "unset int"
    )
    joined_df = skew.salted_join(
        left_df, lookup, ["key"], ["id"], "left", rows_per_salt=500
    )
    assert "_salt" in get_executed_plan(joined_df)
    assert len(collect_rows(joined_df)) == n_computed.value == 6000


def test_find_hot_keys_detects_skew_from_sample(spark):
    df = spark.range(3_000_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    (hot_key,) = skew.find_hot_keys(df, ["key"], skew.ROWS_PER_SALT, 8).to_pylist()
    assert hot_key["_key"] == df.select(xxhash64("key")).first()[0]
    assert 9 <= hot_key["_salts"] <= 12


def test_salting_is_skipped_without_hot_keys(skewed, lookup):
    assert "_salt" not in get_executed_plan(
        skew.salted_join(skewed, lookup, ["key"], ["id"])
    )
