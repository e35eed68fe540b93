"""Near-duplicate document clustering using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further work.
2. Nodes whose signatures match in a band share an LSH bucket. The most central node in a bucket is its *pivot*, and
   all buckets with the same pivot form a *neighbourhood*.
3. Each node is verified against the pivot it shares the most buckets with. This merges a cluster of near duplicates
   in linear time and resolves most neighbourhoods.
4. In neighbourhoods that still have multiple components, such as pages built from one template, exact prefix
   filtering on the rarest shingles selects the candidate pairs to verify (`cluster_sets`).

Every pair in a bucket is therefore connected, verified or pruned, with no cap on bucket size. Nodes in neighbourhoods
are converted to sets of shingle hashes once, and no pair is verified twice.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from speechprep.llm.arrays import map_texts
from speechprep.llm.components import relabel
from speechprep.llm.documents import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    key_columns,
    unique_column_name,
    join_document_results,
)
from speechprep.llm.jaccard_join import Linked, cluster_sets
from speechprep.llm.prefix_filter import SET_WEIGHT, JaccardThreshold
from speechprep.llm.rare_first import frequency_ordered_sets, store_texts
from speechprep.llm.superminhash import SLOT_TYPE, shingle_sets, signatures
from speechprep.llm.verification import verify_pairs
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.

    A pair with similarity s shares no bucket with probability (1 - s^band_slots)^n_bands. With the defaults, this
    false negative rate is 3e-6 at 0.8 and below 1e-12 at 0.9. `block_weight` is the number of shingles per tile side.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_slots: int = 5
    block_weight: int = JaccardThreshold.block_weight

    @property
    def threshold(self) -> JaccardThreshold:
        return JaccardThreshold(self.min_percent, self.block_weight)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's minimum `doc_id`) and `kept` (whether the row has that id).

    Full texts are compared after ASCII lowercasing. Null texts and texts without words have no shingles and never
    match. Rows with the same id are treated as separate documents. `component_id` is null only if every id in the
    group is null. Empty input returns empty output. Other columns are preserved unless an output column replaces them.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        component_id = nullif(result.first.key_id, lit(NULL_ID_SENTINEL))
        is_kept = col("doc_id").eqNullSafe(component_id)
        return {
            "n_shingles": result.n_shingles,
            "component_id": component_id,
            "kept": is_kept,
        }

    return join_document_results(docs, _find_groups(docs, config), build_columns)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, even if multiple rows share its minimum id."""
    groups = _find_groups(docs, config)
    keep_col = unique_column_name(docs, "stays")

    def flag_representative(result: Column) -> dict[str, Column]:
        return {
            keep_col: (result.key_id == result.first.key_id)
            & (result.key_hash == result.first.key_hash)
        }

    deduped = (
        join_document_results(docs, groups, flag_representative)
        .filter(keep_col)
        .drop(keep_col)
    )
    return (
        deduped
        if groups.filter("n_rows > 1").isEmpty()
        else deduped.dropDuplicates(["doc_id", "text"])
    )


def _find_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `n_rows`, `n_shingles` and `first` (the group's minimum key) for each document key (`KEY_COLUMNS`)."""
    doc_key = struct(
        (col("key_id") == NULL_ID_SENTINEL).alias("lacks_id"), *KEY_COLUMNS
    )
    sketched = docs.select(*key_columns(), _sketch(config).alias("sketch")).select(
        *KEY_COLUMNS, "sketch.*"
    )
    sketches = stage(sketched, "sketches")
    representative = F.min(
        struct(doc_key.alias("first"), "n_shingles", "signature")
    ).alias("least")
    sets = sketches.filter("n_shingles > 0").groupBy("digest").agg(representative)
    nodes = stage(
        sets.select(monotonically_increasing_id().alias("node"), "digest", "least.*"),
        "nodes",
    )

    members = _find_pivot_neighbours(nodes, config)
    member_keys = nodes.join(members, "node", "left_semi").select(
        "node", "first.key_id", "first.key_hash"
    )
    texts = size_aware_join(
        docs.select(*key_columns(), "text"), member_keys, KEY_COLUMNS, KEY_COLUMNS
    ).select("node", "text")
    texts = store_texts(texts.dropDuplicates(["node"]))
    sets = frequency_ordered_sets(
        texts, config.shingle_words, config.threshold.prefix_length
    )
    _, components = link_neighbourhoods(members, sets, config.threshold)
    labelled = relabel(
        nodes.select("digest", "first", col("node").alias("component")),
        "component",
        components,
    )

    min_keys = labelled.groupBy("component").agg(F.min("first").alias("first"))
    by_digest = size_aware_join(
        labelled.drop("first"), min_keys, ["component"], ["digest"]
    ).select("digest", "first")
    key_counts = sketches.groupBy(*KEY_COLUMNS, "digest", "n_shingles").agg(
        count("*").alias("n_rows")
    )
    groups = size_aware_join(key_counts, by_digest, ["digest"], KEY_COLUMNS, "left")
    return stage(
        groups.select(
            *KEY_COLUMNS,
            "n_rows",
            "n_shingles",
            coalesce("first", doc_key).alias("first")
        ),
        "near-groups",
    )


def _sketch(config: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, config.shingle_words)
        signature_matrix = signatures(sets, config.n_bands * config.band_slots)
        columns = {
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "signature": pa.array(
                [row.tobytes() for row in signature_matrix], pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return map_texts(
        compute_sketches, "text", "digest binary, n_shingles bigint, signature binary"
    )


def _find_pivot_neighbours(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `pivot`, `node` and their shared bucket `count` for every node that shares an LSH bucket with another."""
    band_bytes = config.band_slots * SLOT_TYPE.itemsize
    bands = [
        substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(config.n_bands)
    ]
    buckets = array(*(xxhash64(lit(index), band) for index, band in enumerate(bands)))
    entries = nodes.select("node", explode(buckets).alias("bucket"))
    collisions = size_aware_join(
        entries,
        entries.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
        ["node"],
    )

    # Use the node with the most bucket collisions as the pivot, since it is the most likely to match the others.
    scored = stage(
        collisions.withColumn(
            "n_mates", F.sum("count").over(Window.partitionBy("node"))
        ),
        "buckets",
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(struct("n_mates", "node")).node.alias("pivot")
    )
    return stage(
        size_aware_join(scored, pivots, ["bucket"], ["node"])
        .groupBy("pivot", "node")
        .count(),
        "neighbourhoods",
    )


def link_neighbourhoods(
    members: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> Linked:
    """Find connected components of matches within neighbourhoods. Sets with too many unique shingles cannot match."""
    eligible_nodes = sets.filter(col("tokens").isNotNull()).select("node", "n_shingles")
    members = stage(members.join(eligible_nodes, "node"), "viable-members")
    pivot_links = Linked.by(
        verify_pairs(_pairs_with_pivots(members, threshold), sets),
        threshold.min_percent,
    )

    labelled = relabel(
        members.withColumn("component", col("node")),
        "component",
        pivot_links.components,
    )
    is_split = (F.min("component") != F.max("component")).alias("is_split")
    unresolved_pivots = stage(
        labelled.groupBy("pivot").agg(is_split).filter("is_split"), "unsettled"
    )
    if unresolved_pivots.isEmpty():
        return pivot_links
    unresolved_nodes = (
        size_aware_join(members, unresolved_pivots, ["pivot"], ["node"])
        .select("node")
        .distinct()
    )
    return cluster_sets(
        size_aware_join(sets, unresolved_nodes, ["node"], ["node"]),
        threshold,
        pivot_links,
    )


def _pairs_with_pivots(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Select one candidate pair per node. Pivots in their own neighbourhood get tiles in proportion to its weight."""
    is_pivot = col("node") == col("pivot")
    weight = F.sum(col("n_shingles") + SET_WEIGHT)
    n_tiles = when(bool_or(is_pivot), ceil(weight / threshold.block_weight)).alias(
        "n_tiles"
    )
    tiled = size_aware_join(
        members.filter(~is_pivot),
        members.groupBy("pivot").agg(n_tiles).dropna(),
        ["pivot"],
        ["node"],
    )
    pair_cols = least("node", "pivot").alias("a"), greatest("node", "pivot").alias("b")
    tile = xxhash64("pivot", pmod(xxhash64("node"), "n_tiles")).alias("tile")
    return (
        tiled.groupBy("node")
        .agg(F.max(struct("count", *pair_cols, tile)).alias("closest"))
        .select("closest.*")
    )
