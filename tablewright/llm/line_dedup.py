"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays, simhash
from tablewright.llm.batches import Batches, Columns, map_batches, iter_text_blocks
from tablewright.llm.components import connected_components
from tablewright.llm.edit_distance import within_edits
from tablewright.llm.edit_join import link_similar_lines
from tablewright.llm.hot_keys import salted_join
from tablewright.llm.tiles import (
    find_edges_in_all_tiles,
    find_edges_in_groups,
    build_spanning_forest,
)
from tablewright.llm.words import bind, select_keyed_texts
from tablewright.scratch import ScratchDir, materialize

_LINE_KEY = ("doc_id", "text_key", "line_no")
_OCCURRENCE_SCHEMA = (
    "doc_id long, text_key long, line_no int, node long, length int, fingerprint long, "
    "spelt boolean, line string"
)
# Number of line hashes each task caches to avoid storing the text of duplicate lines again.
_SEEN_CACHE_SIZE = 1 << 18
# Fingerprinting makes many passes over a block, so the block should fit in the CPU cache.
_FINGERPRINT_BYTES = 1 << 17
_NORMALISING_BYTES = 1 << 19
# Fixed overhead added to each line's character count when sizing chunks.
_LINE_OVERHEAD = 256
# Bucket sizes are skewed, so the average bucket should be much smaller than a chunk.
_BUCKETS_PER_CHUNK = 8


def deduplicate_lines(
    docs: DataFrame,
    max_bits: int | None = None,
    min_similarity: float = 0.9,
    chunk_fingerprints: int = 1 << 18,
    chunk_characters: int = 1 << 21,
    chunk_index: int = 1 << 24,
) -> DataFrame:
    """Keep the first occurrence, by ``doc_id`` and line number, of each cluster of similar lines.

    Lines are compared after :func:`simhash.normalise`. Two lines are linked if
    ``1 - edit_distance / longer_length >= min_similarity``, and clusters are the connected
    components of these links. By default every link is found, so part of the cost is quadratic in
    corpus size. The chunk sizes limit the workload per task and do not affect that result.

    If ``max_bits`` is set, only lines whose SimHashes are within that Hamming distance are
    guaranteed to be compared. This scales better but misses most edits to short lines.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` and
    ``n_removed``. Lines that are empty after normalisation are always kept. A null text stays null
    and has no lines. Null ids sort first. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by hash. Long
    lines are not truncated, and empty input produces an empty result.
    """
    if not 0 <= (max_bits or 0) < 32 or not 0 <= min_similarity <= 1:
        raise ValueError(
            "max_bits must be within [0, 32) and min_similarity within [0, 1]"
        )
    texts = select_keyed_texts(docs)
    max_edit_ratio = 1 - Fraction(min_similarity).limit_denominator(1_000_000)
    with ScratchDir(docs.sparkSession) as scratch:
        extract_lines = partial(
            _extract_line_occurrences, fingerprint=max_bits is not None
        )
        occurrences = scratch.materialize(
            map_batches(texts, extract_lines, _OCCURRENCE_SCHEMA)
        )
        lines = scratch.materialize(
            occurrences.groupBy("node", "length", "fingerprint").agg(
                F.count("*").alias("n_rows"),
                F.count_if("spelt").alias("n_copies"),
                F.min(F.struct(*_LINE_KEY)).alias("place"),
            )
        )
        if max_bits is None:
            line_texts = occurrences.where("spelt").select("node", "length", "line")
            edges = link_similar_lines(
                line_texts, max_edit_ratio, chunk_index, scratch, copies=lines
            )
        else:
            groups = _find_candidate_groups(
                lines, max_bits, chunk_fingerprints, scratch
            )
            members = scratch.materialize(_with_line_texts(groups, lines, texts))
            compare = partial(_link_lines, slack=max_edit_ratio)
            edges = find_edges_in_groups(members, compare, chunk_characters, scratch)
        roots = connected_components(edges, scratch)
        duplicate_lines = materialize(
            _find_duplicate_lines(occurrences, lines, roots, scratch)
        )
    return _remove_lines(texts, duplicate_lines)


def _extract_line_occurrences(batches: Batches, fingerprint: bool) -> Iterator[Columns]:
    """Yield each line's position and its fingerprint or text. Known duplicates omit the text."""
    seen_cache = np.zeros(_SEEN_CACHE_SIZE, np.int64)
    for docs in iter_text_blocks(
        batches, _FINGERPRINT_BYTES if fingerprint else _NORMALISING_BYTES
    ):
        line_lists = pc.split_pattern(docs["text"].fill_null(""), "\n")
        line_counts = line_lists.value_lengths().to_numpy()
        lines = simhash.normalise(line_lists.flatten())
        is_nonempty = pc.binary_length(lines).to_numpy() > 0
        lines = lines.filter(is_nonempty)
        doc_indices = arrays.lengths_to_segment_ids(line_counts)[is_nonempty]
        nodes = arrays.hash_strings(lines).view(np.int64)
        fingerprints = (
            simhash.compute_simhashes(lines)
            if fingerprint
            else np.zeros(len(lines), np.uint64)
        )
        include_text = (
            np.zeros(len(lines), bool)
            if fingerprint
            else _flag_and_cache_unseen(nodes, seen_cache)
        )
        yield (
            docs["doc_id"].take(doc_indices),
            docs["text_key"].take(doc_indices),
            arrays.concat_ranges(0, line_counts)[is_nonempty].astype(np.int32),
            nodes,
            pc.utf8_length(lines),
            fingerprints.view(np.int64),
            include_text,
            lines.take(pa.array(np.arange(len(lines)), mask=~include_text)),
        )


def _flag_and_cache_unseen(nodes: np.ndarray, seen_cache: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each uncached node and cache it, evicting on collision."""
    unique_nodes, first_indices = np.unique(nodes, return_index=True)
    slots = unique_nodes % len(seen_cache)
    is_unseen = np.zeros(len(nodes), bool)
    # Zero also marks an empty slot, so always treat it as a cache miss.
    is_unseen[first_indices] = (seen_cache[slots] != unique_nodes) | (unique_nodes == 0)
    seen_cache[slots] = unique_nodes
    return is_unseen


def _find_candidate_groups(
    lines: DataFrame, max_bits: int, chunk_size: int, scratch: ScratchDir
) -> DataFrame:
    """Return ``(group, node)`` rows so that distinct lines with close fingerprints share a group.

    Lines are bucketed by fingerprint blocks using the pigeonhole principle. Larger corpora combine
    more blocks per key to keep buckets small.
    """
    key_bits = (_BUCKETS_PER_CHUNK * lines.count() // chunk_size).bit_length()
    masks = simhash.block_masks(simhash.ALL_BITS, max_bits, key_bits)
    bucket_keys = [
        F.hash(F.lit(mask_index), F.col("fingerprint").bitwiseAND(F.lit(mask))).cast(
            "long"
        )
        for mask_index, mask in enumerate(
            np.array(masks, np.uint64).view(np.int64).tolist()
        )
    ]
    buckets = lines.select(
        F.explode(F.array(*bucket_keys)).alias("group"),
        "node",
        F.lit(1).alias("weight"),
        "fingerprint",
    )
    compare = partial(_link_fingerprints, max_bits=max_bits)
    edges = find_edges_in_all_tiles(buckets, compare, chunk_size, scratch)
    members = edges.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root"))
    )
    return scratch.materialize(members.toDF("group", "node").distinct())


def _link_fingerprints(tile: pa.RecordBatch, max_bits: int) -> Columns:
    nodes = tile["node"].to_numpy()
    if len(nodes) == 1:
        return [], []
    fingerprints, inverse = np.unique(
        tile["fingerprint"].to_numpy().view(np.uint64), return_inverse=True
    )
    labels = simhash.cluster_by_hamming_distance(fingerprints, max_bits)[inverse]
    roots = np.full(len(fingerprints), nodes.max())
    np.minimum.at(roots, labels, nodes)
    is_non_root = roots[labels] != nodes
    return nodes[is_non_root], roots[labels[is_non_root]]


def _with_line_texts(
    groups: DataFrame, lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch each candidate's line text from the document in which it first occurs."""
    candidates_by_doc = (
        lines.join(groups, "node", "left_semi")
        .select("node", "place.*")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("node", "line_no")).alias("wanted"))
    )
    selected_lines = bind(
        F.split("text", "\n"),
        lambda doc_lines: F.transform(
            "wanted", lambda ref: ref.withField("line", doc_lines[ref["line_no"]])
        ),
    )
    raw_lines = _join_documents(texts, candidates_by_doc, "inner").select(
        F.inline(selected_lines)
    )
    normalised_lines = map_batches(
        raw_lines, _normalise_lines, "node long, line string"
    )
    members = groups.join(normalised_lines.dropDuplicates(["node"]), "node")
    return members.withColumn("weight", F.length("line").cast("long") + _LINE_OVERHEAD)


def _normalise_lines(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        yield batch["node"], simhash.normalise(batch["line"])


def _link_lines(tile: pa.RecordBatch, slack: Fraction) -> Columns:
    lines = arrays.as_list(tile["line"])

    def find_matching_labels(
        row: int, candidates: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        matched_labels = []
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            max_edits = int(slack * max(len(lines[row]), len(lines[candidate])))
            if within_edits(lines[row], lines[candidate], max_edits):
                matched_labels.append(labels[candidate])
                candidates = candidates[labels[candidates] != labels[candidate]]
        return np.array(matched_labels)

    return build_spanning_forest(tile["node"].to_numpy(), find_matching_labels)


def _find_duplicate_lines(
    occurrences: DataFrame, lines: DataFrame, roots: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return one row per affected document, with its duplicate line numbers in ``removed``."""
    components = roots.union(roots.select("root", "root").distinct())
    duplicates = scratch.materialize(
        lines.join(components, "node", "left")
        .where((F.col("n_rows") > 1) | F.col("root").isNotNull())
        .select("node", "n_rows", "place", F.coalesce("root", "node").alias("root"))
    )
    first_occurrences = duplicates.groupBy("root").agg(F.min("place").alias("place"))
    positions = occurrences.select("node", F.struct(*_LINE_KEY).alias("place"))
    return (
        salted_join(positions, duplicates.select("node", "n_rows"), "node")
        .join(first_occurrences, "place", "left_anti")
        .groupBy("place.doc_id", "place.text_key")
        .agg(F.collect_set("place.line_no").alias("removed"))
    )


def _remove_lines(texts: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    joined = _join_documents(texts, duplicate_lines, "left").withColumn(
        "lines", F.split("text", "\n")
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return joined.select(
        "doc_id",
        F.coalesce(deduplicated_text, "text").alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def _join_documents(texts: DataFrame, metadata: DataFrame, how: str) -> DataFrame:
    metadata = metadata.withColumnsRenamed(
        {"doc_id": "noted_id", "text_key": "noted_key"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("noted_id")) & (
        F.col("text_key") == F.col("noted_key")
    )
    return texts.join(metadata, join_condition, how)
