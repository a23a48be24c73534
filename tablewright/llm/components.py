"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import Batches, Columns, map_batches
from tablewright.scratch import ScratchDir

EDGE_SCHEMA = "node long, root long"
MAX_EDGES_IN_MEMORY = 1 << 20


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` are ``(node, root)`` with ``root < node``. Each iteration merges components within
    each partition and then points every node at its root's root. These are the small-star and
    large-star steps of Kiveris et al. (2014), so long chains converge in few iterations. Edges are
    partitioned only by their larger endpoint, so a huge component is never shuffled to one task.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        edges = scratch.materialize(
            map_batches(partitioned, _merge_partition, EDGE_SCHEMA)
        )
        parents = scratch.materialize(_find_unconverged_nodes(edges))
        if not parents.count():
            return edges
        with_parents = edges.join(
            parents.withColumnRenamed("node", "root"), "root", "left"
        )
        # Any task that saw two roots of the same component has already added an edge between them.
        edges = with_parents.select(
            "node", F.coalesce("parent", "root").alias("root")
        ).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots, or that have a root and are also a root themselves.

    The ``parent`` column holds each node's smallest root.
    """
    endpoints = edges.union(edges.selectExpr("root", "NULL"))
    role_count = F.count("root") + F.max(F.isnull("root").cast("int"))
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), role_count.alias("roles")
    )
    return nodes.where("roles > 1").drop("roles")


def _merge_partition(batches: Batches) -> Iterator[Columns]:
    nodes, roots = [], []
    for batch in batches:
        nodes.append(batch["node"].to_numpy())
        roots.append(batch["root"].to_numpy())
        if sum(map(len, nodes)) >= MAX_EDGES_IN_MEMORY:
            merged_nodes, merged_roots = find_local_components(
                np.concatenate(nodes), np.concatenate(roots)
            )
            yield merged_nodes[:-1], merged_roots[:-1]
            # Carry over the largest node, as the next batch may hold more of its edges to merge.
            nodes = [merged_nodes[-1:]]
            roots = [merged_roots[-1:]]
    if nodes:
        yield find_local_components(np.concatenate(nodes), np.concatenate(roots))


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, returning the sorted non-root nodes and their roots."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    labels = union_labels(
        np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
    )
    is_non_root = nodes[labels] != nodes
    return nodes[is_non_root], nodes[labels[is_non_root]]


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair of indices, labelling each set with its smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
