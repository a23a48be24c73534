"""Exact n-gram Jaccard self-join using prefix filtering with multiple global orderings.

Two sets that meet the similarity threshold share a prefix token under any global ordering
(Rong et al., 2013). Candidates are generated with the rarest-first ordering. A candidate is
verified only if it also passes the length filter and the prefix filter of every other ordering.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.batches import Columns
from tablewright.llm.components import connected_components
from tablewright.llm.hot_keys import salted_join
from tablewright.llm.shingles import compute_prefix_lengths, build_shingle_sets
from tablewright.llm.tiles import (
    find_edges_in_groups,
    map_pairs,
    iter_tile_pairs,
    build_spanning_forest,
)
from tablewright.llm.words import select_texts
from tablewright.scratch import ScratchDir, materialize

# Fixed overhead added to each document's shingle count when sizing chunks.
_DOCUMENT_OVERHEAD = 256
_PAIR_SCHEMA = (
    "doc_id long, other_id long, class_id long, other_class_id long, "
    "n_rows long, other_n_rows long, similarity double"
)


class JaccardLinks(NamedTuple):
    """All similarity links in a corpus, grouped by equivalence class.

    Rows in the same *class* have the same similarity to every other row.

    Attributes:
        documents: One row per input row with ``doc_id``, ``n_shingles``, ``class_id`` and
            ``n_links``, the number of other rows it links to. Unlinked rows may have a null class.
        pairs: One row per pair of linked classes with their minimum ids (``doc_id <= other_id``),
            ``class_id`` and ``other_class_id``, class sizes ``n_rows`` and ``other_n_rows``, and
            ``similarity``.
    """

    documents: DataFrame
    pairs: DataFrame


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    chunk_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id
    in its connected component. Text is split on ASCII whitespace and A-Z is lowercased. A text with
    fewer than ``width`` words is a single shingle. ``orders`` and ``chunk_shingles`` (the workload
    per task) do not affect the result. Shingles are compared by 52-bit hashes.

    A text that is null or has no words has an empty set and no links. A row with a null id has no
    links and a null component. Rows with the same id form one node with the links of all their
    texts. Long texts are not truncated, and empty input produces an empty result.
    """
    threshold_ratio = _validate_and_get_threshold(width, threshold, orders)
    with ScratchDir(docs.sparkSession) as scratch:
        shingle_sets, classes = _build_sets_and_classes(
            docs, width, threshold_ratio, scratch
        )
        linkable = shingle_sets.where(F.col("class").isNotNull())
        compare = partial(_link_sets, threshold=threshold_ratio, orders=orders)
        class_edges = find_edges_in_groups(
            _candidates(classes, scratch), compare, chunk_shingles, scratch
        )
        duplicates = salted_join(
            linkable.select("class", F.col("doc_id").alias("node")),
            classes.where("n_rows > 1").select(
                "class", F.col("node").alias("root"), "n_rows"
            ),
            "class",
        )
        edges = class_edges.union(
            duplicates.select("node", "root").where("node != root")
        )
        roots = connected_components(edges, scratch).withColumnRenamed("node", "doc_id")
        return materialize(
            shingle_sets.join(roots, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "doc_id").alias("component_id"),
            )
        )


def jaccard_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    chunk_shingles: int = 1 << 19,
) -> JaccardLinks:
    """Return all links underlying :func:`jaccard_components` and the link count per document.

    Each candidate pair of classes is verified once, so cost and output size are quadratic in the
    size of a cluster of distinct near-duplicates. Rows with the same id count as separate
    documents. Null ids and texts without words have no links. ``class_id`` is a 64-bit hash.
    """
    threshold_ratio = _validate_and_get_threshold(width, threshold, orders)
    with ScratchDir(docs.sparkSession) as scratch:
        shingle_sets, classes = _build_sets_and_classes(
            docs, width, threshold_ratio, scratch
        )
        classes = classes.withColumn("class_id", F.xxhash64("class"))
        members = _candidates(classes, scratch, "class_id", "n_rows")
        groups = members.groupBy("node").agg(F.collect_set("group").alias("groups"))
        members = scratch.materialize(members.join(groups, "node"))
        compare = partial(_find_similar_pairs, threshold=threshold_ratio, orders=orders)
        pairs = materialize(
            map_pairs(members, compare, _PAIR_SCHEMA, chunk_shingles, scratch)
        )
        link_counts = scratch.materialize(_count_links(classes, pairs, threshold_ratio))
        doc_classes = shingle_sets.select("doc_id", "n_shingles", "class")
        linkable = salted_join(
            doc_classes.where(F.isnotnull("class")), link_counts, "class"
        )
        unlinkable = doc_classes.where(F.isnull("class")).withColumn(
            "n_links", F.lit(0)
        )
        documents = linkable.unionByName(unlinkable, allowMissingColumns=True).drop(
            "class"
        )
        return JaccardLinks(materialize(documents), pairs)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate by keeping the minimum id in each :func:`jaccard_components` cluster.

    All columns are preserved. If that id is duplicated or null, one row is kept per distinct text.
    """
    components = jaccard_components(docs, width, threshold)
    id_stats = components.groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_and(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first"),
        F.count("*").alias("n_rows"),
    )
    flagged_ids = materialize(id_stats.where("NOT first OR n_rows > 1"))
    join_condition = docs["doc_id"].eqNullSafe(flagged_ids["id"])
    unique_docs = docs.join(flagged_ids, join_condition, "left_anti")
    duplicate_ids = flagged_ids.where("first")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_id_docs = docs.join(duplicate_ids, join_condition, "left_semi")
    return unique_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))


def _validate_and_get_threshold(width: int, threshold: float, orders: int) -> Fraction:
    if width < 1 or orders < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and orders must be positive, and the threshold within (0, 1]"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_sets_and_classes(
    docs: DataFrame, width: int, threshold: Fraction, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    shingle_sets = scratch.materialize(
        _with_equivalence_class(
            build_shingle_sets(select_texts(docs), width, threshold), threshold
        )
    )
    linkable = shingle_sets.where(F.col("class").isNotNull())
    classes = linkable.groupBy("class").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("n_rows"),
        *[F.first(name).alias(name) for name in ("n_shingles", "shared", "prefix")],
    )
    return shingle_sets, scratch.materialize(classes)


def _with_equivalence_class(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add a ``class`` column that is equal for duplicates and null for unlinkable documents.

    Sets with the same size and shared shingles have the same similarity to any other set. If they
    also link to each other, one of them can represent the whole class.
    """
    size = F.col("n_shingles")
    n_shared = F.octet_length("shared") / 8
    is_similar = _is_similar_within_class(threshold)
    class_key = F.concat_ws(
        ":", F.md5("shared"), size, F.when(~is_similar, F.col("doc_id"))
    )
    return shingle_sets.withColumn(
        "class", F.when((n_shared > 0) & F.col("doc_id").isNotNull(), class_key)
    )


def _is_similar_within_class(threshold: Fraction) -> Column:
    """Check whether two sets of this size that overlap only in ``shared`` meet the threshold."""
    size = F.col("n_shingles")
    n_shared = F.octet_length("shared") / 8
    return (
        n_shared * threshold.denominator >= (2 * size - n_shared) * threshold.numerator
    )


def _count_links(
    classes: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count the links per row for each class, both within the class and to linked classes."""
    endpoints = pairs.selectExpr(
        "stack(2, class_id, other_n_rows, other_class_id, n_rows) AS (class_id, n_partners)"
    )
    inter_class_counts = endpoints.groupBy("class_id").agg(
        F.sum("n_partners").alias("n_outside")
    )
    n_intra_class = F.when(
        _is_similar_within_class(threshold), F.col("n_rows") - 1
    ).otherwise(0)
    return classes.join(inter_class_counts, "class_id", "left").select(
        "class",
        "n_rows",
        "class_id",
        (n_intra_class + F.coalesce("n_outside", F.lit(0))).alias("n_links"),
    )


def _candidates(classes: DataFrame, scratch: ScratchDir, *extra_cols: str) -> DataFrame:
    """Build candidate groups so that any two sets with a common prefix token share a group.

    Sets containing a token are grouped under their minimum node id, the anchor. Near-duplicates
    share many tokens but few anchors, so each set is shuffled a few times, not once per token.
    """
    postings = classes.select("node", F.explode("prefix").alias("token"))
    anchors = postings.groupBy("token").agg(
        F.min("node").alias("group"), F.count("*").alias("n_rows")
    )
    anchors = scratch.materialize(anchors.where("n_rows > 1"))
    groups = salted_join(postings, anchors, "token").select("group", "node").distinct()
    weight = (F.octet_length("shared") / 8).cast("long") + _DOCUMENT_OVERHEAD
    shingle_sets = classes.select(
        "node", weight.alias("weight"), "n_shingles", "shared", *extra_cols
    )
    return scratch.materialize(groups.join(shingle_sets, "node"))


def _link_sets(tile: pa.RecordBatch, threshold: Fraction, orders: int) -> Columns:
    verify = _make_verifier(tile, threshold, orders)
    nodes = tile["node"].to_numpy()
    return build_spanning_forest(
        nodes, lambda row, candidates, labels: labels[verify(row, candidates)[0]]
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: Fraction, orders: int
) -> Columns:
    """Find similar pairs in a tile, comparing each pair only in its lowest-id common group."""
    if len(tile) == 1:
        return ([],)
    tile = tile.sort_by([("node", "ascending"), ("class_id", "ascending")])
    verify = _make_verifier(tile, threshold, orders)
    groups = tile["groups"].flatten().to_numpy()
    row_indices = arrays.lengths_to_segment_ids(
        tile["groups"].value_lengths().to_numpy()
    )
    is_lower = groups < tile["group"][0].as_py()
    lower_groups = _build_bitsets(groups[is_lower], row_indices[is_lower], len(tile))
    matches = []
    for row, candidates in iter_tile_pairs(tile):
        candidates, similarity = verify(
            row, candidates[~(lower_groups[candidates] & lower_groups[row]).any(axis=1)]
        )
        matches.append((candidates, np.full(len(candidates), row), similarity))
    *pair_indices, similarity = map(np.concatenate, zip(*matches))
    columns = (
        tile[name].take(indices)
        for name in ("node", "class_id", "n_rows")
        for indices in pair_indices
    )
    return *columns, similarity


def _make_verifier(
    tile: pa.RecordBatch, threshold: Fraction, orders: int
) -> Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns a row's matching candidates and their similarities."""
    sizes = tile["n_shingles"].to_numpy()
    shingles, offsets = arrays.unpack_binary(tile["shared"], np.uint64)
    n_shared = np.diff(offsets)
    row_indices = arrays.lengths_to_segment_ids(n_shared)
    prefix_indices = arrays.concat_ranges(
        offsets[:-1], compute_prefix_lengths(sizes, n_shared, threshold)
    )

    prefixes, ranks = [
        _build_bitsets(shingles[prefix_indices], row_indices[prefix_indices], len(tile))
    ], shingles
    for _ in range(1, orders):
        ranks = arrays.mix64(ranks)
        sorted_ranks = np.concatenate(
            [np.sort(row_ranks) for row_ranks in np.split(ranks, offsets[1:-1])]
        )
        prefixes.append(
            _build_bitsets(
                sorted_ranks[prefix_indices], row_indices[prefix_indices], len(tile)
            )
        )
    full_bitsets = _build_bitsets(shingles, row_indices, len(tile))

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = sizes[row] + sizes[candidates] - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    def verify(row: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = candidates[
            meets_threshold(
                np.minimum(n_shared[row], n_shared[candidates]), row, candidates
            )
        ]
        for prefix in prefixes:
            candidates = candidates[(prefix[candidates] & prefix[row]).any(axis=1)]
        overlap = np.bitwise_count(full_bitsets[candidates] & full_bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        is_match = meets_threshold(overlap, row, candidates)
        candidates = candidates[is_match]
        overlap = overlap[is_match]
        return candidates, overlap / (sizes[row] + sizes[candidates] - overlap)

    return verify


def _build_bitsets(
    tokens: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Encode each set as a bitset, with one bit per token that occurs in at least two sets."""
    _, codes, token_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    bit_by_code = arrays.lengths_to_offsets(token_counts > 1)
    is_shared = token_counts[codes] > 1
    bit_indices = bit_by_code[codes[is_shared]]
    bitsets = np.zeros((n_rows, bit_by_code[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (row_indices[is_shared], bit_indices // 64),
        1 << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets
