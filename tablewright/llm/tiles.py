"""Pairwise comparison within candidate groups of any size.

Input rows have ``group``, ``node`` and ``weight`` columns (all long), plus any columns the
comparator needs. Groups over the weight limit are split into chunks, and each comparison runs on a
*tile* of at most two chunks. The comparator returns a spanning forest of the tile's edges, except
in :func:`map_pairs`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import Columns, map_groups
from tablewright.llm.components import EDGE_SCHEMA
from tablewright.scratch import ScratchDir
from tablewright.session import get_shuffle_partitions

# Pivots are replicated to every chunk of their group, growing each by about 1 / _PIVOT_SHARE.
_PIVOT_SHARE = 16
# The chunk weight limit may be reduced by up to this factor to balance load across tasks.
_MAX_SPLIT_FACTOR = 32
# Row limit for broadcasting group metadata, which holds three numbers per large group.
_BROADCAST_GROUPS = 100_000

TileComparator = Callable[[pa.RecordBatch], Columns]


def find_edges_in_all_tiles(
    members: DataFrame, compare: TileComparator, chunk_weight: int, scratch: ScratchDir
) -> DataFrame:
    """Return the edges found by running ``compare`` on tiles covering every pair in each group."""
    large_groups = _find_large_groups(members, chunk_weight, scratch)
    if large_groups is None:
        return map_groups(members.drop("weight"), ["group"], compare, EDGE_SCHEMA)
    n_chunks = F.coalesce("chunks", F.lit(1))
    chunked = members.join(large_groups, "group", "left").withColumn(
        "chunk", _assign_chunk(n_chunks)
    )
    return _compare_chunks(chunked, n_chunks, n_chunks, compare)


def find_edges_in_groups(
    members: DataFrame, compare: TileComparator, chunk_weight: int, scratch: ScratchDir
) -> DataFrame:
    """Return edges with the same connected components as an all-pairs comparison of each group.

    ``members`` should be materialized. A group is large if its weight exceeds ``chunk_weight`` or
    the average weight per task. Its chunks are first compared only internally and against a few
    shared pivots, which connects a cluster of near-duplicates in linear time. Members outside the
    group's largest component are then compared with all others, so no connection is missed.
    """
    chunk_weight = _get_balanced_chunk_weight(members, chunk_weight)
    large_groups = _find_large_groups(members, chunk_weight, scratch)
    if large_groups is None:
        return map_groups(members, ["group"], compare, EDGE_SCHEMA)
    n_chunks = F.coalesce("chunks", F.lit(1))
    is_pivot = (_assign_chunk(n_chunks * _PIVOT_SHARE) == 0) | (
        F.col("node") == F.col("first")
    )
    all_chunks = F.sequence(F.lit(0), n_chunks - 1)
    assigned_chunks = F.when(is_pivot, all_chunks).otherwise(
        F.array(_assign_chunk(n_chunks))
    )
    chunked = (
        members.join(large_groups, "group", "left")
        .withColumn("pivot", (n_chunks > 1) & is_pivot)
        .withColumn("chunk", F.explode(assigned_chunks))
    )
    compare_with_pivots = partial(_find_pivot_edges, compare=compare)
    pivot_edges = scratch.materialize(
        map_groups(
            chunked,
            ["group", "chunk"],
            compare_with_pivots,
            f"group long, {EDGE_SCHEMA}",
            F.col("chunk"),
        )
    )
    labelled = members.join(large_groups, "group", "left_semi").join(
        pivot_edges, ["group", "node"], "left"
    )
    labelled = scratch.materialize(
        labelled.withColumn("root", F.coalesce("root", "node"))
    )
    edges = pivot_edges.select(
        F.greatest("node", "root"), F.least("node", "root")
    ).toDF("node", "root")
    cross_edges = _find_cross_component_edges(labelled, compare, chunk_weight, scratch)
    return edges if cross_edges is None else edges.union(cross_edges)


def map_pairs(
    members: DataFrame,
    compare: TileComparator,
    schema: str,
    chunk_weight: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Apply ``compare`` to tiles where :func:`iter_tile_pairs` yields each pair in a group once."""
    large_groups = _find_large_groups(
        members, _get_balanced_chunk_weight(members, chunk_weight), scratch
    )
    n_chunks = F.lit(1) if large_groups is None else F.coalesce("chunks", F.lit(1))
    tiles = (
        (
            members
            if large_groups is None
            else members.join(large_groups, "group", "left")
        )
        .withColumn("chunk", _assign_chunk(n_chunks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
    )
    tile_index = F.expr("high * (high + 1) DIV 2 + low")
    return map_groups(tiles, ["group", "low", "high"], compare, schema, tile_index)


def iter_tile_pairs(tile: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index of a :func:`map_pairs` tile and the earlier rows to compare it with."""
    chunk_ids = tile["chunk"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    for row in range(1, len(tile)):
        yield row, np.flatnonzero((chunk_ids[:row] != chunk_ids[row]) | is_diagonal)


def _get_balanced_chunk_weight(members: DataFrame, chunk_weight: int) -> int:
    total_weight = members.agg(F.sum("weight")).first()[0] or 0
    weight_per_partition = total_weight // get_shuffle_partitions(members.sparkSession)
    return min(
        chunk_weight, max(weight_per_partition, chunk_weight // _MAX_SPLIT_FACTOR, 1)
    )


def _find_pivot_edges(tile: pa.RecordBatch, compare: TileComparator) -> Columns:
    """Return a chunk's group and edges, rooting each component at its smallest pivot, if any.

    All chunks of a group share the same pivots, so they independently give a cluster the same root.
    """
    nodes, roots = compare(tile)
    pivots = tile["node"].filter(tile["pivot"]).to_pylist()
    if pivots:
        root_by_node = dict(zip(nodes.tolist(), roots.tolist()))
        min_pivot_by_root = {
            root_by_node.get(pivot, pivot): pivot
            for pivot in sorted(pivots, reverse=True)
        }
        for root, min_pivot in min_pivot_by_root.items():
            nodes[nodes == min_pivot], roots[roots == root] = root, min_pivot
    return tile["group"].slice(0, len(nodes)), nodes, roots


def _find_cross_component_edges(
    members: DataFrame, compare: TileComparator, chunk_weight: int, scratch: ScratchDir
) -> DataFrame | None:
    """Return the edges between known components, or None if every group is a single component.

    Tiles entirely within a group's largest component are skipped.
    """
    components = members.groupBy("group", "root").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    largest = F.max(F.struct("weight", "size", "root"))
    n_outer = _compute_chunk_count(
        F.sum("weight") - largest["weight"],
        F.sum("size") - largest["size"],
        chunk_weight,
    )
    chunk_layout = components.groupBy("group").agg(
        largest["root"].alias("main"),
        _compute_chunk_count(largest["weight"], largest["size"], chunk_weight).alias(
            "inner"
        ),
        n_outer.alias("outer"),
    )
    chunk_layout = _materialize_groups(chunk_layout.where(F.col("outer") > 0), scratch)
    if chunk_layout is None:
        return None
    in_largest = F.col("root") == F.col("main")
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    chunked = (
        members.join(chunk_layout, "group")
        .withColumn(
            "chunk",
            F.when(in_largest, n_outer + _assign_chunk(n_inner)).otherwise(
                _assign_chunk(n_outer)
            ),
        )
        .withColumn("node", F.col("root"))
    )
    n_partners = F.when(in_largest, n_outer).otherwise(n_outer + n_inner)
    return _compare_chunks(chunked, n_partners, n_outer + n_inner, compare)


def _compare_chunks(
    chunked: DataFrame, n_partners: Column, n_chunks: Column, compare: TileComparator
) -> DataFrame:
    """Compare each ``chunk`` with the first ``n_partners`` of its group's ``n_chunks`` chunks."""
    replicated = chunked.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tiles = replicated.where(
        (F.col("partner") != F.col("chunk")) | (n_chunks == 1)
    ).withColumns(
        {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
    )
    low, high = F.col("low"), F.col("high")
    tile_index = F.shiftright(low * (2 * n_chunks - low - 1), 1) + high - low - 1
    return map_groups(tiles, ["group", "low", "high"], compare, EDGE_SCHEMA, tile_index)


def _find_large_groups(
    members: DataFrame, chunk_weight: int, scratch: ScratchDir
) -> DataFrame | None:
    group_stats = members.groupBy("group").agg(
        _compute_chunk_count(F.sum("weight"), F.count("*"), chunk_weight).alias(
            "chunks"
        ),
        F.min("node").alias("first"),
    )
    return _materialize_groups(group_stats.where("chunks > 1"), scratch)


def _materialize_groups(groups: DataFrame, scratch: ScratchDir) -> DataFrame | None:
    """Materialize ``groups``, adding a broadcast hint if small enough. Return None if empty."""
    materialized = scratch.materialize(groups)
    if not (count := materialized.count()):
        return None
    return F.broadcast(materialized) if count <= _BROADCAST_GROUPS else materialized


def _compute_chunk_count(weight: Column, size: Column, chunk_weight: int) -> Column:
    return F.least(F.ceil(weight / chunk_weight), size)


def _assign_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "group"), n_chunks)


def build_spanning_forest(
    nodes: np.ndarray, find_matches: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Columns:
    """Return a tile's connected components as edges from nodes to their minimum-id roots.

    ``find_matches(row, candidates, labels)`` returns the labels of the ``candidates`` that match
    ``row``. Candidates are limited to earlier rows not yet connected to ``row``.
    """
    labels = nodes.copy()
    for row in range(1, len(nodes)):
        candidates = np.flatnonzero(labels[:row] != labels[row])
        if len(candidates) and len(
            matched_labels := find_matches(row, candidates, labels)
        ):
            merged_labels = {*matched_labels.tolist(), int(labels[row])}
            root = min(merged_labels)
            for label in merged_labels - {root}:
                labels[labels == label] = root
    is_non_root = labels != nodes
    return nodes[is_non_root], labels[is_non_root]
