"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing (Panigrahy et al., 2011).

A group's load is its fraction of one shard's capacity in each dimension. Groups are assigned largest first: among the
shards with enough byte capacity, each goes to the one whose residual capacity has the highest dot product with its
load. Bytes are therefore balanced as far as the groups allow, with tokens and rows as secondary goals. The heuristic is
sequential, so it runs in two phases: first on the few heavy groups, then on the rest in parallel partitions (lanes),
each with a proportional share of the residual capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    sha1,
    unhex,
    xxhash64,
)

from speechprep.errors import InputError
from speechprep.functions.numbers import total
from speechprep.llm.arrays import map_groups
from speechprep.llm.documents import unwrap_rows, word_count, wrap_rows
from speechprep.operators.numbering import number_rows
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import stage

DIMENSIONS = ("size", "n_tokens", "n_rows")
GROUPS_PER_LANE = 50_000

# Load weights per dimension. Byte balance takes priority when there are too few groups to balance all three.
DIMENSION_WEIGHTS = (4.0, 1.0, 1.0)

# A group is heavy if it fills at least this fraction of a shard, so there are at most 1 / HEAVY_SHARE per shard.
HEAVY_SHARE = 1 / 256


def measure_loads(docs: DataFrame, group: Column | None = None) -> DataFrame:
    """Add `size` (UTF-8 bytes, plus 1 for a separator), `n_tokens` (words) and `group` (default: the text's digest).

    A null text has size 1 and no tokens, and all null texts form one group.
    """
    return docs.withColumns(
        {
            "size": coalesce(octet_length("text"), lit(0)).cast("bigint") + 1,
            "n_tokens": word_count("text"),
            "group": unhex(sha1("text")) if group is None else group,
        }
    )


def assign_shards(
    loads: DataFrame, n_shards: int, groups_per_lane: int = GROUPS_PER_LANE
) -> DataFrame:
    """Add `shard` and `slot` (0-based position within the shard, by `doc_id`) to the output of `measure_loads`.

    Groups are never split; if one overflows its shard, the remaining load is balanced across the others. With fewer
    groups than shards, some shards stay empty. Empty input gives empty output. Long texts are never split. Duplicate
    rows each get a slot, and null ids sort first. Other columns pass through unless they collide with an output column.
    The result is independent of input order and partitioning.
    """
    if n_shards < 1:
        raise InputError("there must be at least one shard")
    # A hash collision only puts two groups in the same shard.
    rows = wrap_rows(loads, group=xxhash64("group"), spread=xxhash64("doc_id"))
    groups = rows.groupBy("group").agg(
        total("row.size").alias("size"),
        total("row.n_tokens").alias("n_tokens"),
        count("*").alias("n_rows"),
    )
    shards = _assign_groups_to_shards(
        stage(groups, "shard-groups"), n_shards, groups_per_lane
    )
    numbered = number_rows(
        size_aware_join(rows, shards, ["group"], ["spread"]),
        ["row.doc_id", "group"],
        ["shard"],
    )
    return unwrap_rows(numbered.withColumnRenamed("position", "slot"), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet to the new directory `path`, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def place(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each load to a shard, updating `residual` (one row per shard) in place.

    The first dimension must fit. If it fits in no shard, the load goes to the one with the most capacity left in it.
    """
    shards = np.empty(len(loads), np.int32)
    free_space = residual[:, 0]
    for index, load in enumerate(loads):
        fits = free_space >= min(load[0], free_space.max())
        shards[index] = shard = np.where(
            fits, np.maximum(residual, 0) @ load, -1
        ).argmax()
        residual[shard] -= load
    return shards


def target_shard_load(
    loads: np.ndarray, totals: np.ndarray, n_shards: int
) -> np.ndarray:
    """Return a shard's target share of `totals` per dimension, after giving `loads` above it a shard each."""
    largest = np.sort(loads, axis=0)[::-1][: n_shards - 1]
    remaining = totals - np.vstack([np.zeros_like(totals), largest.cumsum(axis=0)])
    return (remaining / (n_shards - np.arange(len(remaining)))[:, None]).min(axis=0)


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, groups_per_lane: int
) -> DataFrame:
    n_groups, *totals = groups.select(count("*"), *map(total, DIMENSIONS)).first()
    capacity = np.maximum(totals, 1) / n_shards
    scale = DIMENSION_WEIGHTS / capacity
    share = sum(
        col(name) * float(factor) for name, factor in zip(DIMENSIONS, scale)
    ) / sum(DIMENSION_WEIGHTS)
    largest_first = [share.desc(), col("group")]

    def scale_loads(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in DIMENSIONS]) * scale

    heavy = groups.filter(share >= HEAVY_SHARE).orderBy(*largest_first).toArrow()
    target_load = target_shard_load(scale_loads(heavy), totals * scale, n_shards)
    remaining = np.tile(target_load, (n_shards, 1))
    heavy_shards = pa.table(
        {"group": heavy["group"], "shard": place(scale_loads(heavy), remaining)}
    )
    used = target_load - remaining
    residual = np.maximum(target_shard_load(used, totals * scale, n_shards) - used, 0)
    total_residual = np.maximum(residual.sum(axis=0), scale)

    def assign_lane(lane: pa.Table):
        loads = scale_loads(lane)
        # Rotate the tie-breaking order per lane so that small overflows do not accumulate on the same shards.
        order = np.roll(np.arange(n_shards, dtype=np.int32), lane["lane"][0].as_py())
        yield {
            "group": lane["group"],
            "shard": order[
                place(loads, residual[order] * loads.sum(axis=0) / total_residual)
            ],
        }

    n_lanes = math.ceil(max(n_groups, 1) / groups_per_lane)
    light = groups.filter(share < HEAVY_SHARE).withColumn(
        "lane", pmod("group", lit(n_lanes))
    )
    light_shards = map_groups(
        light, "lane", assign_lane, "group bigint, shard int", largest_first
    )
    return light_shards.unionByName(groups.sparkSession.createDataFrame(heavy_shards))
