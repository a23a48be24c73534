"""Build each document's word shingle set, ordered by ascending document frequency.

One row per shingle would shuffle several times the corpus size. Instead, each *block* of documents
sends every distinct shingle once, packed into 8 bytes, to the *bucket* that counts its hash range.
The bucket responds only for shingles that occur in multiple documents, and the block assembles its
documents' sets from the responses. A shingle adds at most one entry per block to its bucket,
however frequent it is.

An entry holds the shingle hash in its high 52 bits and the block-local document index in its low 12.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.batches import (
    BLOCK_BYTES,
    BLOCK_ROWS,
    Batches,
    Columns,
    map_batches,
    map_groups,
    iter_text_blocks,
)
from tablewright.session import get_shuffle_partitions

_ROW_INDEX_MASK = np.uint64(BLOCK_ROWS - 1)
# A message to a bucket holds each shingle's first entry and document count within the block.
# Each block also sends itself a message with the remaining entries, set sizes and ``doc_ids``.
_MESSAGE_SCHEMA = (
    "bucket long, block long, entries binary, counts binary, doc_ids array<long>"
)
_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, shared binary, prefix array<long>"


def build_shingle_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``shared`` and ``prefix`` for each row of ``texts``.

    ``shared`` packs the shingles also found in other documents, rarest first. ``prefix`` is a prefix
    of it, long enough that any two sets with Jaccard similarity of at least ``threshold`` have
    overlapping prefixes. Both are empty if too few shingles are shared to reach the threshold.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        4 * get_shuffle_partitions(texts.sparkSession), total_bytes // BLOCK_BYTES
    )
    # Sort so that a retried task produces the same blocks.
    sorted_df = texts.sortWithinPartitions("doc_id", "text")
    requests = map_batches(
        sorted_df,
        partial(_build_frequency_requests, width=width, buckets=buckets),
        _MESSAGE_SCHEMA,
    )
    responses = map_groups(
        requests, ["bucket"], _resolve_frequency_requests, _MESSAGE_SCHEMA
    )
    return map_groups(
        responses,
        ["block"],
        partial(_assemble_shingle_sets, threshold=threshold),
        _SHINGLE_SET_SCHEMA,
    )


def compute_prefix_lengths(
    set_sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Count the shared shingles in each set's prefix, assuming unshared shingles sort first."""
    min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
    return np.clip(n_shared - min_overlap + 1, 0, n_shared)


def _entries(texts: pa.Array, width: int) -> np.ndarray:
    """Return a block's sorted, distinct entries. A text under ``width`` words is one shingle."""
    words = arrays.split_words(pc.ascii_lower(texts))
    hashes = arrays.hash_strings(words.vocabulary)[words.codes]
    doc_indices = arrays.lengths_to_segment_ids(words.counts)
    positions = arrays.concat_ranges(0, words.counts)
    remaining = words.counts[doc_indices] - positions
    shingles = hashes
    for step in range(1, width):
        shingles = arrays.mix64(shingles) + np.roll(hashes, -step) * (remaining > step)
    entries = shingles & ~_ROW_INDEX_MASK | doc_indices.astype(np.uint64)
    return arrays.sorted_distinct(entries[(remaining >= width) | (positions == 0)])


def _build_frequency_requests(
    batches: Batches, width: int, buckets: int
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    for block_index, docs in enumerate(iter_text_blocks(batches)):
        block_id = partition_id << 32 | block_index
        entries = _entries(docs["text"], width)
        is_first = arrays.run_start_mask(entries & ~_ROW_INDEX_MASK)
        set_sizes = np.bincount(
            (entries & _ROW_INDEX_MASK).astype(np.int64), minlength=len(docs)
        )
        block_state = (
            [entries[~is_first].tobytes()],
            [set_sizes.tobytes()],
            [docs["doc_id"].to_pylist()],
        )
        yield [-1 - block_id], [block_id], *block_state

        doc_counts = np.diff(np.flatnonzero(is_first), append=len(is_first)).astype(
            np.uint16
        )
        entries = entries[is_first]
        bucket_ids = (
            (entries >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        ).view(np.int64)
        starts = np.flatnonzero(arrays.run_start_mask(bucket_ids))
        offsets = np.append(starts, len(entries))
        packed = arrays.pack_binary(entries, offsets), arrays.pack_binary(
            doc_counts, offsets
        )
        yield bucket_ids[starts], np.full(len(starts), block_id), *packed, [None] * len(
            starts
        )


def _resolve_frequency_requests(messages: pa.RecordBatch) -> Columns:
    if messages["doc_ids"].null_count == 0:
        return messages.columns
    entries, offsets = arrays.unpack_binary(messages["entries"], np.uint64)
    doc_counts, _ = arrays.unpack_binary(messages["counts"], np.uint16)
    _, shingle_indices = np.unique(entries & ~_ROW_INDEX_MASK, return_inverse=True)
    doc_freqs = np.bincount(shingle_indices, doc_counts).astype(np.float32)[
        shingle_indices
    ]
    shared = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared, offsets)
    packed = arrays.pack_binary(entries[shared], offsets), arrays.pack_binary(
        doc_freqs[shared], offsets
    )
    return messages["bucket"], messages["block"], *packed, messages["doc_ids"]


def _assemble_shingle_sets(messages: pa.RecordBatch, threshold: Fraction) -> Columns:
    messages = messages.sort_by("bucket")
    block_state = messages.slice(0, 1)
    responses = messages.slice(1)
    set_sizes, _ = arrays.unpack_binary(block_state["counts"], np.int64)
    response_entries, _ = arrays.unpack_binary(responses["entries"], np.uint64)
    response_freqs, _ = arrays.unpack_binary(responses["counts"], np.float32)

    entries, _ = arrays.unpack_binary(messages["entries"], np.uint64)
    doc_indices = (entries & _ROW_INDEX_MASK).astype(np.int16)
    n_shared = np.bincount(doc_indices, minlength=len(set_sizes))
    n_prefix = compute_prefix_lengths(set_sizes, n_shared, threshold)
    is_candidate = n_prefix[doc_indices] > 0
    shingles = entries[is_candidate] & ~_ROW_INDEX_MASK
    doc_indices = doc_indices[is_candidate]
    doc_freqs = response_freqs[np.searchsorted(response_entries, shingles)]
    shingles = shingles[np.lexsort((shingles, doc_freqs, doc_indices))]

    offsets = arrays.lengths_to_offsets(np.where(n_prefix > 0, n_shared, 0))
    prefixes = shingles[arrays.concat_ranges(offsets[:-1], n_prefix)].view(np.int64)
    doc_ids = block_state["doc_ids"].flatten()
    return (
        doc_ids,
        set_sizes,
        arrays.pack_binary(shingles, offsets),
        arrays.pack_lists(prefixes, n_prefix),
    )
