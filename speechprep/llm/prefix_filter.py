"""Generate exact Jaccard join candidates with prefix, length, positional and suffix filters (Xiao et al., 2008).

Sets of m and n tokens reach similarity t if and only if their symmetric difference has at most
(1 - t) / (1 + t) * (m + n) tokens. Their first shared token then lies in both prefixes, so prefix tokens are the join
key. The length filter uses |m - n| as a lower bound on the difference. The positional filter uses the number of tokens
before the shared token plus the difference in suffix lengths. The suffix filter splits the suffixes into fixed
partitions and counts those whose sizes differ in parity. None of the filters produces false negatives.

The entries for a token form its *posting list*. Long lists are split into a grid of bounded tiles to avoid task skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    col,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from speechprep.errors import InputError
from speechprep.functions.numbers import total
from speechprep.llm.arrays import map_groups, pack_rows, ranges, runs, unpack_rows
from speechprep.llm.components import spanning_forest, union_find
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import stage

SUFFIX_WORDS = 8
SUFFIX_PARTS = 64 * SUFFIX_WORDS

# Fixed per-set overhead, in tokens, added when sizing tiles. This also bounds the number of sets per tile.
SET_WEIGHT = 1024
ENTRIES_PER_BATCH = 256
TOKENS_PER_BATCH = 2**17

# Entries that match on either of these columns do not need to be paired within a posting list.
CLASS_KINDS = ("component", "previous")


@dataclass(frozen=True)
class JaccardThreshold:
    """Sets match at a Jaccard similarity of at least `min_percent`. `block_weight` is the token count per tile side."""

    min_percent: int
    block_weight: int = 1_500_000

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise InputError("the similarity must be above 0 and at most 100 percent")

    def prefix_length(self, size):
        return size * (100 - self.min_percent) // 100 + 1

    def slack(self, size, n_different):
        """Return the maximum symmetric difference for a combined `size` minus `n_different`, scaled to an integer."""
        return (100 - self.min_percent) * size - (100 + self.min_percent) * n_different


class CandidatePass(Enum):
    """Which candidates a pass over the posting lists emits. The first two passes only reduce work for the last."""

    STRIP = "a spanning forest of one tile in each column of a grid"
    GRID = "a spanning forest of each tile, in the grids that have several rows"
    ALL = "every candidate"


def prefix_entries(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per prefix token of `frequency_ordered_sets` that could be a pair's first shared token.

    Entries with the same `previous` token share an earlier token, and every pair needs an entry with `slack` >= 0.
    """

    def build_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in runs(
                np.cumsum(batch["n_shingles"].to_numpy()) // TOKENS_PER_BATCH
            ):
                yield _build_entry_batch(batch[start:end], threshold)

    schema = "token bigint, previous bigint, node bigint, size bigint, position bigint, parities binary"
    entries = stage(
        sets.filter(col("tokens").isNotNull()).mapInArrow(build_entries, schema),
        "prefixes",
    )
    entries = entries.withColumn("slack", threshold.slack(col("size"), col("position")))
    has_candidates = (F.min("previous") != F.max("previous")) & (F.max("slack") >= 0)
    candidate_tokens = (
        entries.groupBy("token")
        .agg(has_candidates.alias("is_open"))
        .filter("is_open")
        .drop("is_open")
    )
    return stage(
        size_aware_join(entries, candidate_tokens, ["token"], ["node"]), "prefix-lists"
    )


def _build_entry_batch(
    sets: pa.RecordBatch, threshold: JaccardThreshold
) -> pa.RecordBatch:
    nodes = sets["node"].to_numpy()
    sizes = sets["n_shingles"].to_numpy()
    tokens, offsets = unpack_rows(sets["tokens"], np.int64)
    n_unique = sizes - np.diff(offsets)
    set_idx, token_idx = ranges(offsets[:-1], threshold.prefix_length(sizes) - n_unique)
    word, bit = np.divmod(tokens % SUFFIX_PARTS, 64)
    bitmasks = np.zeros((len(tokens), SUFFIX_WORDS), np.int64)
    bitmasks[np.arange(len(tokens)), word] = 1 << bit
    cumulative_xor = np.bitwise_xor.accumulate(bitmasks, out=bitmasks)
    parities = cumulative_xor[token_idx] ^ cumulative_xor[offsets[set_idx + 1] - 1]
    return pa.record_batch(
        {
            "token": tokens[token_idx],
            "previous": np.where(
                token_idx > offsets[set_idx], tokens[token_idx - 1], ~nodes[set_idx]
            ),
            "node": nodes[set_idx],
            "size": sizes[set_idx],
            "position": n_unique[set_idx] + token_idx - offsets[set_idx],
            "parities": pack_rows(
                parities.ravel(), np.arange(len(token_idx) + 1) * SUFFIX_WORDS
            ),
        }
    )


def candidate_pairs(
    entries: DataFrame, threshold: JaccardThreshold, pass_type: CandidatePass
) -> DataFrame:
    """Return node pairs `a` < `b` from different components that pass all filters, with the `tile` they came from."""

    def generate_pairs(tiles: pa.Table) -> Iterator[dict]:
        left, right, slack = filter_pairs(tiles, threshold)
        if pass_type is not CandidatePass.ALL:
            # The first pass assumes entries with the same previous token were merged in that token's posting list.
            classes = _equivalence_classes(
                tiles,
                CLASS_KINDS if pass_type is CandidatePass.STRIP else ["component"],
            )
            by_slack_desc = np.argsort(-slack)
            left = left[by_slack_desc]
            right = right[by_slack_desc]
            is_forest_edge = spanning_forest(len(tiles), classes[left], classes[right])
            left = left[is_forest_edge]
            right = right[is_forest_edge]
        a, b = np.sort(tiles["node"].to_numpy()[[left, right]], axis=0)
        yield {"a": a, "b": b, "tile": tiles["tile"].to_numpy()[left]}

    tiles = _assign_tiles(entries, threshold, pass_type)
    return map_groups(
        tiles,
        "tile",
        generate_pairs,
        "a bigint, b bigint, tile bigint",
        min_rows=ENTRIES_PER_BATCH,
    )


def _equivalence_classes(tiles: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Map each row to the first row transitively connected to it by equal values in any of `columns`."""
    grouped = (
        np.unique(tiles[column].to_numpy(), return_index=True, return_inverse=True)
        for column in columns
    )
    representatives = np.concatenate(
        [first_rows[groups] for _, first_rows, groups in grouped]
    )
    return union_find(
        len(tiles), np.arange(len(representatives)) % len(tiles), representatives
    )


def filter_pairs(
    tiles: pa.Table, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter the pairs in a batch of complete tiles, returning left and right row indices and remaining slack."""
    is_left = tiles["is_left"].to_numpy()
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(~is_left)

    def compare(values: np.ndarray, predicate: np.ufunc) -> np.ndarray:
        ranks = np.unique(values, return_inverse=True)[1].astype(
            np.min_scalar_type(len(values))
        )
        return predicate.outer(ranks[left_rows], ranks[right_rows])

    tile, previous, component, node, slack, size, position = (
        tiles[name].to_numpy()
        for name in (
            "tile",
            "previous",
            "component",
            "node",
            "slack",
            "size",
            "position",
        )
    )
    is_candidate = (
        compare(tile, np.equal)
        & compare(previous, np.not_equal)
        & compare(component, np.not_equal)
    )
    # Deduplicate symmetric pairs when both entries can appear on the left.
    is_candidate &= compare(node, np.less) | (slack[right_rows] < 0)
    left, right = np.divmod(np.flatnonzero(is_candidate), len(right_rows))
    left, right = left_rows[left], right_rows[right]

    passes_filter = (
        threshold.slack(size[left] + size[right], abs(size[left] - size[right])) >= 0
    )
    left = left[passes_filter]
    right = right[passes_filter]
    suffix_len = size - position
    passes_filter = (
        slack[left]
        + slack[right]
        + threshold.slack(0, abs(suffix_len[left] - suffix_len[right]))
        >= 0
    )
    left = left[passes_filter]
    right = right[passes_filter]
    hamming_distance = np.zeros(len(left), np.int64)
    for parities in (
        unpack_rows(tiles["parities"], np.uint64)[0].reshape(-1, SUFFIX_WORDS).T.copy()
    ):
        hamming_distance += np.bitwise_count(parities[left] ^ parities[right])
    pair_slack = slack[left] + slack[right] + threshold.slack(0, hamming_distance)
    return left[pair_slack >= 0], right[pair_slack >= 0], pair_slack[pair_slack >= 0]


def _assign_tiles(
    entries: DataFrame, threshold: JaccardThreshold, pass_type: CandidatePass
) -> DataFrame:
    """Replicate each entry to every `tile` and side it belongs to. Only entries with `slack` >= 0 go on the left.

    A posting list's *main class* is its highest-weight group of entries with the same component or previous token. It
    needs no internal pairs, so each list has two grids: non-main against all entries, and main against non-main.
    """
    classes = array(
        *(
            struct(lit(kind).alias("kind"), col(kind).alias("id"))
            for kind in CLASS_KINDS
        )
    )
    weight = col("size") + SET_WEIGHT
    has_slack = col("slack") >= 0
    class_weights = (
        entries.withColumn("class", explode(classes))
        .groupBy("token", "class")
        .agg(F.sum(weight).alias("right"), total(when(has_slack, weight)).alias("left"))
    )

    def build_grid(left_weight: Column, right_weight: Column) -> Column:
        height, width = (
            ceil(side / threshold.block_weight) for side in (left_weight, right_weight)
        )
        is_required = (height > (1 if pass_type is CandidatePass.GRID else 0)) & (
            width > 0
        )
        return when(is_required, struct(height.alias("height"), width.alias("width")))

    main = F.max(struct("right", "left", "class"))
    all_left = F.sum("left") / 2
    all_right = F.sum("right") / 2
    grids = array(
        build_grid(all_left - main.left, all_right),
        build_grid(main.left, all_right - main.right),
    )
    token_grids = class_weights.groupBy("token").agg(
        main["class"].alias("main"), grids.alias("grids")
    )
    with_grids = size_aware_join(
        entries, token_grids.filter(exists("grids", isnotnull)), ["token"], ["node"]
    )

    def assign_side(grid_no: int, is_left: bool, condition: Column) -> Column:
        assignment = struct(
            lit(grid_no).alias("grid_no"), lit(is_left).alias("is_left")
        )
        return when(condition & get("grids", grid_no).isNotNull(), assignment)

    is_main = array_contains(classes, col("main"))
    assignments = [
        assign_side(0, True, has_slack & ~is_main),
        assign_side(0, False, lit(True)),
    ]
    assignments += [
        assign_side(1, True, has_slack & is_main),
        assign_side(1, False, ~is_main),
    ]
    return (
        with_grids.select("*", inline(array_compact(array(*assignments))))
        .withColumn("cell", explode(_cells(get("grids", col("grid_no")), pass_type)))
        .select(
            xxhash64("token", "grid_no", "cell").alias("tile"),
            "is_left",
            *entries.drop("token").columns,
        )
    )


def _cells(grid: Column, pass_type: CandidatePass) -> Column:
    """Return an entry's grid cells: those in its row for a left entry, or in its column for a right entry."""
    is_left = col("is_left")
    height = grid.height
    width = grid.width
    n_blocks = when(is_left, height).otherwise(width)
    block = pmod(xxhash64("node", is_left), n_blocks)
    if pass_type is CandidatePass.STRIP:
        return sequence(block, greatest(height, width) - 1, n_blocks)
    row_cells = sequence(block * width, (block + 1) * width - 1)
    col_cells = sequence(block, height * width - 1, width)
    return when(is_left, row_cells).otherwise(col_cells)
