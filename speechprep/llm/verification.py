"""Compute the token overlap of candidate set pairs, once per distinct pair."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from speechprep.llm.arrays import as_bytes, map_groups
from speechprep.runtime.scratch import stage

OVERLAP_SCHEMA = "a bigint, b bigint, n_shared bigint, n_united bigint"
ROWS_PER_BATCH = 64


def verify_pairs(
    candidates: DataFrame, sets: DataFrame, previous_overlaps: DataFrame | None = None
) -> DataFrame:
    """Return `previous_overlaps` plus `n_shared` and `n_united` for each new distinct (`a`, `b`) pair in `candidates`.

    `sets` has `node`, `n_shingles` and sorted `tokens`. Each candidate `tile` has a bounded number of nodes. A pair is
    verified in its lowest tile, and a set is shuffled once per tile, regardless of how many pairs there reference it.
    """
    pairs = candidates.groupBy("a", "b").agg(F.min("tile").alias("tile"))
    pairs = stage(
        (
            pairs
            if previous_overlaps is None
            else pairs.join(previous_overlaps, ["a", "b"], "left_anti")
        ),
        "candidates",
    )
    if previous_overlaps is not None and pairs.isEmpty():
        return previous_overlaps
    tile_nodes = pairs.select("tile", explode(array("a", "b")).alias("node")).distinct()
    tile_sets = tile_nodes.hint("shuffle_hash").join(
        sets.filter(col("tokens").isNotNull()), "node"
    )
    tiles = pairs.unionByName(tile_sets, allowMissingColumns=True)
    overlaps = stage(
        map_groups(
            tiles, "tile", _compute_overlaps, OVERLAP_SCHEMA, min_rows=ROWS_PER_BATCH
        ),
        "overlaps",
    )
    return overlaps if previous_overlaps is None else previous_overlaps.union(overlaps)


def meets_jaccard_threshold(min_percent: int) -> Column:
    return 100 * col("n_shared") >= min_percent * col("n_united")


def _compute_overlaps(tiles: pa.Table) -> Iterator[dict]:
    sets = tiles.filter(tiles["node"].is_valid())
    pairs = tiles.filter(tiles["node"].is_null())
    nodes = sets["node"].to_numpy().tolist()
    sizes = dict(zip(nodes, sets["n_shingles"].to_numpy().tolist()))
    tokens = {
        node: np.frombuffer(packed, np.uint64)
        for node, packed in zip(nodes, as_bytes(sets["tokens"]))
    }
    intersection_sizes, union_sizes = [], []
    for a, b in zip(pairs["a"].to_numpy().tolist(), pairs["b"].to_numpy().tolist()):
        merged = np.concatenate([tokens[a], tokens[b]])
        merged.sort(kind="stable")
        intersection_sizes.append(np.count_nonzero(merged[1:] == merged[:-1]))
        union_sizes.append(sizes[a] + sizes[b] - intersection_sizes[-1])
    yield {
        "a": pairs["a"],
        "b": pairs["b"],
        "n_shared": intersection_sizes,
        "n_united": union_sizes,
    }
