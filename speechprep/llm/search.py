"""Exact top-k inner product search, pruned with multi-resolution segment statistics.

Over a segment of n components, the squared distance between two vectors is at least n times the sum of the squared
differences of their means and standard deviations. Since 2 x.y = |x|^2 + |y|^2 - |x - y|^2, this is equivalent to
the upper bound x.y <= n (mean_x mean_y + std_x std_y). Shorter segments give tighter bounds, so pairs are tested from
coarse to fine against the current k-th best score, and only unpruned pairs are scored exactly.

Queries and candidates are partitioned into blocks, and a task processes one block of each (a tile), so either side can
be arbitrarily large. A first pass over a small candidate sample seeds each query's score threshold for all other tiles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from speechprep.errors import InputError
from speechprep.llm.arrays import map_groups
from speechprep.runtime.scratch import stage
from speechprep.runtime.session import parallelism

BLOCK_BYTES = 32 * 2**20
SEED_ONE_IN = 8
QUERIES_PER_BATCH = 32
SLAB_SIZES = (128, 8192)

# Bounds are widened by this fraction of the product of the norms, which far exceeds their rounding error.
BOUND_SLACK = 1e-9

MATCH_SCHEMA = "query_id bigint, query_key bigint, query_copies bigint, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top `k` candidates, or all if fewer.

    Both inputs need `vec_id` and an integer `vector` without nulls, as produced by `quantize`. Rows where either is
    null are dropped, and other columns are ignored. A query never matches a row with its own id. Ties go to the
    smaller id. Duplicate rows count separately on both sides. If either input is empty, so is the result. Shorter
    vectors are zero-padded, and a score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    vectors = stage(
        _distinct(queries, is_query=True).union(_distinct(candidates, is_query=False)),
        "vectors",
    )
    is_query = col("is_query")
    max_length = F.max(array_size("vector"))
    n_queries, n_candidates, n_components = vectors.select(
        count_if(is_query), count_if(~is_query), max_length
    ).first()
    rows_per_block = max(
        block_bytes // (8 * (len(vectors.columns) + (n_components or 0))), 1
    )
    height, width = (
        math.ceil(max(n_rows, 1) / rows_per_block)
        for n_rows in (n_queries, n_candidates)
    )

    def keep_top_k(matches: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
        )
        return matches.withColumn("rank", rank).filter(col("rank") <= k)

    def search(query_df: DataFrame, candidate_df: DataFrame, width: int) -> DataFrame:
        row = pmod("key", lit(height))
        column = pmod("key", lit(width))
        query_tiles = query_df.withColumn(
            "tile", explode(sequence(row * width, (row + 1) * width - 1))
        )
        candidate_tiles = candidate_df.withColumn(
            "tile", explode(sequence(column, lit(height * width - 1), lit(width)))
        )
        tiles = query_tiles.unionByName(candidate_tiles, allowMissingColumns=True)
        return map_groups(
            tiles, "tile", lambda tile: search_tile(tile, k), MATCH_SCHEMA
        )

    is_seed = pmod(xxhash64("key"), lit(max(width, SEED_ONE_IN))) == 0
    unseeded = vectors.filter(is_query).withColumn("to_beat", lit(None).cast("bigint"))
    seed_matches = stage(
        keep_top_k(search(unseeded, vectors.filter(~is_query & is_seed), 1)),
        "first-neighbours",
    )
    thresholds = seed_matches.filter(col("rank") == k)[
        "query_id", "query_key", "score"
    ].toDF("vec_id", "key", "to_beat")
    seeded = vectors.filter(is_query).join(thresholds, ["vec_id", "key"], "left")
    other_matches = search(
        seeded,
        vectors.filter(~is_query & ~is_seed),
        max(width, parallelism(vectors.sparkSession) // height),
    )
    return (
        keep_top_k(other_matches.union(seed_matches.drop("rank")))
        .withColumn("query_copy", explode(sequence(lit(1), "query_copies")))
        .select("query_id", "rank", "vec_id", "score")
    )


def _distinct(df: DataFrame, is_query: bool) -> DataFrame:
    counts = df.groupBy(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).count()
    metadata = {"key": xxhash64("vec_id", "vector"), "is_query": lit(is_query)}
    return counts.toDF("vec_id", "vector", "copies").dropna().withColumns(metadata)


def segment_widths(n_components: int) -> list[int]:
    """Return segment widths from coarse (a few segments per vector) to fine (two components per segment)."""
    return [
        4**power for power in range(int(math.log(max(n_components / 2, 1), 4)), 0, -1)
    ] + [2]


def segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Return scaled segment means and standard deviations whose inner products upper-bound those of the vectors."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % width)))
    segments = padded.reshape(len(vectors), padded.shape[1] // width, width)
    slack = np.linalg.norm(padded, axis=1) * math.sqrt(BOUND_SLACK)
    return np.column_stack(
        [
            segments.mean(axis=2) * math.sqrt(width),
            segments.std(axis=2) * math.sqrt(width),
            slack,
        ]
    )


def search_tile(tile: pa.Table, k: int) -> Iterator[dict]:
    """Yield `MATCH_SCHEMA` rows for each query's top `k` candidates in the tile that score at least its `to_beat`."""
    ids, keys, copies, is_query = (
        tile[name].to_numpy() for name in ("vec_id", "key", "copies", "is_query")
    )
    seed_thresholds = (
        tile["to_beat"].cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
    )
    vectors = _as_matrix(tile["vector"].combine_chunks())
    levels = [
        segment_statistics(vectors, width) for width in segment_widths(vectors.shape[1])
    ]
    # Batch queries with similar coarse statistics together, since they prune the same candidates.
    all_queries = np.flatnonzero(is_query)[np.lexsort(levels[0][is_query].T > 0)]
    candidates = np.repeat(np.flatnonzero(~is_query), np.minimum(copies[~is_query], k))
    # Chunks start small and double up to a cap, so thresholds have already risen before the larger ones are scanned.
    min_size, max_size = SLAB_SIZES
    splits = [
        *min_size << np.arange((max_size // min_size).bit_length() - 1),
        *range(max_size, len(candidates), max_size),
    ]
    chunks = [chunk for chunk in np.split(candidates, splits) if len(chunk)]

    for start in range(0, len(all_queries), QUERIES_PER_BATCH):
        queries = all_queries[start : start + QUERIES_PER_BATCH]
        thresholds = seed_thresholds[queries]
        best = np.empty((3, 0), np.int64)
        for chunk in chunks:
            for statistics in levels:
                chunk = chunk[
                    (
                        statistics[queries] @ statistics[chunk].T >= thresholds[:, None]
                    ).any(axis=0)
                ]
            scores = inner_products(vectors[queries], vectors[chunk])
            query_idx, candidate_idx = np.nonzero(
                (scores >= thresholds[:, None]) & (ids[queries, None] != ids[chunk])
            )
            best = np.hstack(
                [
                    best,
                    np.stack(
                        [
                            query_idx,
                            ids[chunk[candidate_idx]],
                            scores[query_idx, candidate_idx],
                        ]
                    ),
                ]
            )
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0]) + 1
            thresholds[best[0, rank == k]] = best[2, rank == k]
            best = best[:, rank <= k]
        rows = queries[best[0]]
        query_columns = {
            "query_id": ids[rows],
            "query_key": keys[rows],
            "query_copies": copies[rows],
        }
        yield {**query_columns, "vec_id": best[1], "score": best[2]}


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products. Doubles are much faster than integers, and exact for sums below 2^53."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    if (np.abs(left_float) @ np.abs(right_float).T).max() * (1 + BOUND_SLACK) >= 2**63:
        raise InputError(
            "a score does not fit into 64 bits; quantize the vectors with a smaller scale"
        )
    return left @ right.T


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
