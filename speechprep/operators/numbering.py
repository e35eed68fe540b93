"""Assign row numbers across a whole table or very large groups without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import checkpoint

# `monotonically_increasing_id` stores a row's index within its partition in the lowest 33 bits.
PARTITION_ROW_INDEX_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `position`, ordered by `order_by` within each group. `group_cols` must not contain nulls.

    Rows are range-partitioned and sorted, and a row's position is its index in its partition plus the sizes of the
    preceding partitions. Range boundaries are sampled, so the data is checkpointed to keep indices and sizes
    consistent.
    """
    sort_cols = [*group_cols, *order_by]
    partitioned = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        .withColumn("_place", col("_place").bitwiseAND(PARTITION_ROW_INDEX_MASK))
    )
    with_offsets = (
        _add_group_offsets(partitioned, group_cols)
        if group_cols
        else _add_global_offsets(partitioned)
    )
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias("position")
    )


def _add_global_offsets(partitioned: DataFrame) -> DataFrame:
    # Only one count per partition is collected to the driver, regardless of the number of rows.
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    offsets_array = from_json(lit(str(list(offsets))), "array<bigint>")
    return partitioned.withColumn("_shift", get(offsets_array, col("_range")))


def _add_group_offsets(partitioned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # A group aggregates to at most one row per partition, so a hot key skews neither the window nor the join.
    join_keys = [*group_cols, "_range"]
    running_total = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(join_keys)
        .agg(count("*").alias("size"), F.min("_place").alias("first_place"))
        .select(
            *join_keys,
            (running_total - col("size") - col("first_place")).alias("_shift")
        )
    )
    return size_aware_join(partitioned, offsets, join_keys, ["_place"])
