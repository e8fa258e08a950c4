"""Connected components of a graph with 64-bit node ids, using distributed union-find.

Nodes are hash-partitioned. Each iteration runs a local union-find twice per partition: first on
the edges from its nodes to smaller nodes, then on all edges incident to its nodes. This mirrors
the per-node small-star and large-star steps of Kiveris et al. (2014). Following Park et al. (2016),
each node points to the smallest node of its component *within its own partition*, and only those
local roots point to the global root. This avoids skew: even a component with a third of all nodes
is never shuffled to the root's task.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, explode, lit, pmod

from claimloom.llm.core.batches import Columns, map_batches, map_text_chunks, numbers
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize_with_count

EDGE_SCHEMA = "a long, b long"

_MIN_PARTITIONS = 4
# Taking ids modulo a prime first keeps partitions balanced when all ids share a factor.
_PRIME = 15_485_863


def connected_components(
    links: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-isolated ``node`` to ``root``, the smallest node in its component.

    ``links`` holds one edge ``(a, b)`` per row.
    """
    # Materialize the edges first. Pruning them in the upstream task would need a second worker.
    edges_df, num_edges = materialize_with_count(links.toDF("a", "b"), "links")
    edges_df = map_batches(
        edges_df, lambda batches: map(_spanning_forest, batches), EDGE_SCHEMA
    )
    parts = max(_MIN_PARTITIONS, math.ceil(num_edges / edges_per_task))
    partition_a, partition_b = (
        pmod(endpoint, lit(_PRIME)) % parts for endpoint in "ab"
    )
    small_star = partial(_small_star, parts=parts)
    large_star = partial(_large_star, parts=parts)
    while True:
        small_star_df = map_text_chunks(
            edges_df.select("a", "b", partition_a.alias("part")),
            "part",
            small_star,
            EDGE_SCHEMA,
        )
        replicated_df = small_star_df.withColumn(
            "part", explode(array_distinct(array(partition_a, partition_b)))
        )
        large_star_df = map_text_chunks(
            replicated_df,
            "part",
            large_star,
            f"{EDGE_SCHEMA}, root long, settled boolean",
        )
        edges_df, num_unconverged = materialize_with_count(
            large_star_df, "components", "not settled"
        )
        if not num_unconverged:
            return edges_df.filter("root is not null").selectExpr("a as node", "root")


def label_components(
    nodes_df: DataFrame, links: DataFrame, label_col: str
) -> DataFrame:
    """Add each node's component ``root`` and the ``smallest`` label in that component."""
    roots_df = connected_components(links)
    joined_df = join_lookup(nodes_df, roots_df, "node", "left")
    min_labels_df = (
        joined_df.filter("root is not null")
        .groupBy("root")
        .agg(F.min(label_col).alias("smallest"))
    )
    joined_df = joined_df.withColumn("root", coalesce("root", "node"))
    labeled_df = join_lookup(joined_df, min_labels_df, "root", "left")
    return labeled_df.withColumn("smallest", coalesce("smallest", label_col))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair of indices; ``roots`` holds the smallest index of each set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def edges_to_roots(nodes: np.ndarray, roots: np.ndarray) -> Columns:
    """Return a minimal edge list that links each non-root node to its root from ``union_sets``."""
    is_child = nodes != nodes[roots]
    return nodes[is_child], nodes[roots[is_child]]


class _LocalGraph:
    """One task's subgraph, with edge endpoints stored as indices into its sorted node array."""

    def __init__(self, links: pa.RecordBatch | pa.Table):
        self.nodes, endpoints = np.unique(
            np.concatenate(numbers(links, "a", "b")), return_inverse=True
        )
        self.a, self.b = endpoints.reshape(2, -1)
        self.roots = union_sets(np.arange(len(self.nodes)), self.a, self.b)

    def homes(self, parts: int) -> np.ndarray:
        return self.nodes % _PRIME % parts

    def parents(self, parts: int) -> np.ndarray:
        """Return each node's parent: its local root, or the component root if it is a local root.

        A local root is the smallest node of a component within one partition.
        """
        group_keys = self.roots * parts + self.homes(parts)
        _, local_roots, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        parents = local_roots[group_ids]
        parents[local_roots] = self.roots[local_roots]
        return parents


def _spanning_forest(links: pa.RecordBatch) -> Columns:
    graph = _LocalGraph(links)
    return edges_to_roots(graph.nodes, graph.roots)


def _small_star(links: pa.Table, parts: int) -> Columns:
    graph = _LocalGraph(links)
    return edges_to_roots(graph.nodes, graph.parents(parts))


def _large_star(links: pa.Table, parts: int) -> Columns:
    """Reparent this partition's nodes and their children, emitting roots for local nodes only.

    The algorithm has converged when every cross-partition edge points to a node that both
    partitions consider the root.
    """
    graph = _LocalGraph(links)
    is_local = graph.homes(parts) == links["part"][0].as_py()
    cross_partition_targets = graph.b[is_local[graph.a] != is_local[graph.b]]
    converged = np.array_equal(
        graph.roots[cross_partition_targets], cross_partition_targets
    )
    output_mask = is_local.copy()
    output_mask[graph.a] = True
    roots = pa.array(graph.nodes[graph.roots[output_mask]], mask=~is_local[output_mask])
    parents = graph.nodes[graph.parents(parts)[output_mask]]
    return graph.nodes[output_mask], parents, roots, np.full(len(parents), converged)
