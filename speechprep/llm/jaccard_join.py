"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Identical texts are deduplicated into one *node*. Their n-grams are sorted by ascending frequency (`rare_first`), nodes
are joined on their prefix n-grams and filtered (`prefix_filter`), and each remaining candidate pair is verified once
(`verification`). Nothing is approximated or capped; n-grams are identified by 56-bit hashes.

Texts of any length are compared in full, with ASCII letters lowercased. A text with fewer than n words yields a single
n-gram. A null text or one without words has no n-grams and matches nothing, not even its duplicates. Duplicate rows
and rows that share an id are treated as separate documents. Empty input produces empty output. Other columns pass
through, but are overwritten if they have the same name as an output column.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, sha1, unhex, when

from speechprep.errors import InputError
from speechprep.llm.components import connected_components, relabel
from speechprep.llm.documents import unwrap_rows, wrap_rows
from speechprep.llm.prefix_filter import (
    SET_WEIGHT,
    CandidatePass,
    JaccardThreshold,
    candidate_pairs,
    prefix_entries,
)
from speechprep.llm.rare_first import BLOCK_BYTES, frequency_ordered_sets, store_texts
from speechprep.llm.verification import meets_jaccard_threshold, verify_pairs
from speechprep.operators.skew import size_aware_join

SHINGLE_WORDS = 5
NEAR_DUPLICATE_THRESHOLD = JaccardThreshold(80)


class JaccardJoinResult(NamedTuple):
    """`members` holds the documents with their `node` and `n_shingles`.

    `links` holds each similar node pair `a` < `b` with its n-gram intersection (`n_shared`) and union (`n_united`) size.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: JaccardThreshold = NEAR_DUPLICATE_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct texts. Output grows quadratically with cluster size; see `group_similar`."""
    nodes, shingle_sets = _build_nodes_and_sets(docs, n_words, threshold, block_bytes)
    entries = prefix_entries(shingle_sets, threshold).withColumn(
        "component", col("node")
    )
    overlaps = verify_pairs(
        candidate_pairs(entries, threshold, CandidatePass.ALL), shingle_sets
    )
    members = unwrap_rows(
        _with_nodes(docs, nodes.drop("first_id")), "node", "n_shingles"
    )
    return JaccardJoinResult(
        members, overlaps.filter(meets_jaccard_threshold(threshold.min_percent))
    )


def group_similar(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: JaccardThreshold = NEAR_DUPLICATE_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the document's connected component.

    `component_id` is null only if every id in the component is null.
    """
    nodes, shingle_sets = _build_nodes_and_sets(docs, n_words, threshold, block_bytes)
    labelled = relabel(nodes, "node", cluster_sets(shingle_sets, threshold).components)
    min_ids = labelled.groupBy("node").agg(F.min("first_id").alias("first_id"))
    assignments = size_aware_join(
        labelled.drop("first_id"), min_ids, ["node"], ["digest"]
    ).drop("node")
    component_id = when(col("n_shingles") > 0, col("first_id")).otherwise(
        col("row.doc_id")
    )
    return unwrap_rows(
        _with_nodes(docs, assignments).withColumn("component_id", component_id),
        "n_shingles",
        "component_id",
    )


class Linked(NamedTuple):
    """The `overlaps` of all verified pairs, and the connected `components` of the pairs that meet the threshold."""

    overlaps: DataFrame
    components: DataFrame

    @classmethod
    def by(cls, overlaps: DataFrame, min_percent: int) -> "Linked":
        return cls(
            overlaps,
            connected_components(overlaps.filter(meets_jaccard_threshold(min_percent))),
        )


def cluster_sets(
    shingle_sets: DataFrame, threshold: JaccardThreshold, state: Linked | None = None
) -> Linked:
    """Cluster the output of `frequency_ordered_sets` into connected components, resuming from `state` if given.

    The early passes verify only spanning forests, which connect a near-duplicate cluster with a linear number of
    pairs. The final pass verifies every candidate pair whose nodes are still in different components.
    """
    entries = prefix_entries(shingle_sets, threshold).withColumn(
        "component", col("node")
    )
    token_weights = (
        entries.filter("slack >= 0")
        .groupBy("token")
        .agg(F.sum(col("size") + SET_WEIGHT).alias("weight"))
    )
    no_hot_tokens = token_weights.filter(
        col("weight") > threshold.block_weight
    ).isEmpty()
    for candidate_pass in (
        (CandidatePass.STRIP, CandidatePass.ALL) if no_hot_tokens else CandidatePass
    ):
        labelled_entries = (
            entries
            if state is None
            else relabel(entries, "component", state.components)
        )
        overlaps = verify_pairs(
            candidate_pairs(labelled_entries, threshold, candidate_pass),
            shingle_sets,
            state and state.overlaps,
        )
        if state is None or overlaps is not state.overlaps:
            state = Linked.by(overlaps, threshold.min_percent)
    return state


def _digest() -> Column:
    return unhex(sha1(coalesce("text", lit(""))))


def _build_nodes_and_sets(
    docs: DataFrame, n_words: int, threshold: JaccardThreshold, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return `node`, `digest`, `first_id` and `n_shingles` per distinct text, and the `frequency_ordered_sets`."""
    if n_words < 1:
        raise InputError("an n-gram has at least one word")
    by_digest = docs.groupBy(_digest().alias("digest"))
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("first_id"),
        first(coalesce("text", lit(""))).alias("text"),
    )
    texts = store_texts(deduplicated).withColumn("node", col("serial"))
    shingle_sets = frequency_ordered_sets(
        texts, n_words, threshold.prefix_length, block_bytes
    )
    return (
        texts.select("node", "digest", "first_id").join(
            shingle_sets.drop("tokens"), "node"
        ),
        shingle_sets,
    )


def _with_nodes(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    return size_aware_join(
        wrap_rows(docs, digest=_digest(), spread=col("doc_id")),
        nodes,
        ["digest"],
        ["spread"],
    )
