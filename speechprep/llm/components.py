"""Connected components using union-find within tasks and graph contraction across tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from speechprep.llm.arrays import map_groups, mix
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import stage

EDGES_PER_TASK = 500_000


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorized unions over the edges `left`-`right`."""
    parent = np.arange(n_nodes)
    while (is_cross_edge := left != right).any():
        left = left[is_cross_edge]
        right = right[is_cross_edge]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def spanning_forest(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the edges whose endpoints are not connected by earlier edges, using Boruvka's algorithm."""
    in_forest = np.zeros(len(left), bool)
    edge_ids = np.arange(len(left))
    while (is_cross_edge := left != right).any():
        edge_ids = edge_ids[is_cross_edge]
        left = left[is_cross_edge]
        right = right[is_cross_edge]
        min_edges = np.full(n_nodes, len(edge_ids))
        for endpoints in (left, right):
            np.minimum.at(min_edges, endpoints, np.arange(len(edge_ids)))
        selected = min_edges[min_edges < len(edge_ids)]
        in_forest[edge_ids[selected]] = True
        roots = union_find(n_nodes, left[selected], right[selected])
        left, right = roots[left], roots[right]
    return in_forest


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each `node` of the edges `a`-`b` with its `component`, identified by a representative node.

    Edges are hash-partitioned, so high-degree nodes do not cause skew. Each task runs union-find on its shard, every
    node takes its minimum-rank candidate root, and the edges between different roots form the next, smaller graph.
    Roots are ranked randomly so that even a path graph shrinks by a constant factor at each level.
    """
    canonical_edges = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges = stage(canonical_edges.distinct(), "links")
    n_shards = math.ceil(max(edges.count(), 1) / links_per_task)

    def find_local_roots(shard: pa.Table):
        nodes = np.concatenate([shard["a"].to_numpy(), shard["b"].to_numpy()])
        ranks, first_indices, inverse = np.unique(
            mix(mix(nodes) + level).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        roots = union_find(len(ranks), *np.split(inverse, 2))
        yield {
            "node": nodes[first_indices],
            "root": nodes[first_indices[roots]],
            "rank": ranks[roots],
        }

    sharded_edges = edges.withColumn("share", pmod(xxhash64("a", "b"), lit(n_shards)))
    candidate_roots = map_groups(
        sharded_edges,
        "share",
        find_local_roots,
        "node bigint, root bigint, rank bigint",
    )
    if n_shards == 1:
        return stage(
            candidate_roots.select("node", col("root").alias("component")), "components"
        )

    roots = stage(
        candidate_roots.groupBy("node").agg(min_by("root", "rank").alias("component")),
        "roots",
    )
    root_components = connected_components(
        relabel(relabel(edges, "a", roots), "b", roots), links_per_task, level + 1
    )
    return stage(relabel(roots, "component", root_components), "components")


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` with their component IDs. Isolated nodes keep their own ID."""
    labels = components.select(
        col("node").alias(column), col("component").alias("new_label")
    )
    joined = size_aware_join(df, labels, [column], df.columns, "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(df.columns)
