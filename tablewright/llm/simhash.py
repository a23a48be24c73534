"""Compute SimHash fingerprints of lines and find near-duplicates by Hamming distance."""

from __future__ import annotations

import string
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm import arrays
from tablewright.llm.components import union_labels

ALL_BITS = (1 << 64) - 1
_GRAM_PADDING = "\n" * 3
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_BYTE_MAX = 255

_NORMALISATION_TABLE = np.arange(256, dtype=np.uint8)
_NORMALISATION_TABLE[list((string.punctuation + string.whitespace).encode())] = ord(" ")
_NORMALISATION_TABLE[list(string.digits.encode())] = ord("0")
_NORMALISATION_TABLE[list(string.ascii_uppercase.encode())] = list(
    string.ascii_lowercase.encode()
)


def normalise(lines: pa.Array) -> pa.Array:
    """Lowercase, replace digits with 0 and collapse ASCII punctuation and whitespace to one space."""
    data, offsets = _lowercase_non_ascii(lines)
    data = np.frombuffer(
        data.tobytes().translate(_NORMALISATION_TABLE.tobytes()), np.uint8
    )
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return pc.ascii_trim_whitespace(
        arrays.pack_binary(data[keep_mask], offsets, pa.string())
    )


def _lowercase_non_ascii(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase non-ASCII letters and return the bytes and offsets. A-Z may also be lowercased."""
    data, offsets = arrays.unpack_binary(lines)
    is_non_ascii = data >= 0x80
    # Lowercasing is slow, so convert only non-ASCII characters if they are rare and keep their size.
    if 4 * np.count_nonzero(is_non_ascii) < len(data):
        positions = np.flatnonzero(is_non_ascii)
        non_ascii = data.take(positions)
        lowercased = arrays.unpack_binary(
            pc.utf8_lower(
                arrays.pack_binary(non_ascii, [0, len(non_ascii)], pa.string())
            )
        )[0]
        if np.array_equal(non_ascii >> 6, lowercased >> 6):
            data = data.copy()
            data[positions] = lowercased
            return data, offsets
    return arrays.unpack_binary(pc.utf8_lower(lines))


def compute_simhashes(lines: pa.Array) -> np.ndarray:
    """Compute each line's 64-bit SimHash as the bitwise majority of its byte 4-gram hashes.

    N-grams are deduplicated per line. Otherwise frequent n-grams would give all long lines in the
    same language or markup format nearly identical fingerprints.
    """
    if not len(lines):
        return np.empty(0, np.uint64)
    data, offsets = arrays.unpack_binary(
        pc.binary_join_element_wise(_GRAM_PADDING, lines, "")
    )
    padded = data.tobytes() + _GRAM_PADDING.encode()
    line_keys = np.arange(len(lines) + 1, dtype=np.uint64) << np.uint64(32)
    keys = np.repeat(line_keys[:-1], np.diff(offsets)) | np.ndarray(
        len(data), "<u4", padded, 0, (1,)
    )
    keys = arrays.sorted_distinct(keys)
    offsets = np.searchsorted(keys, line_keys)
    hashes = arrays.mix64(keys & np.uint64(0xFFFFFFFF))

    # Count eight bits at once, one per byte lane, in chunks small enough to avoid overflow.
    gram_counts = np.diff(offsets)
    chunk_counts = -(-gram_counts // _BYTE_MAX)
    starts = np.repeat(offsets[:-1], chunk_counts) + _BYTE_MAX * arrays.concat_ranges(
        0, chunk_counts
    )
    counters = np.empty((len(starts), 8), "<u8")
    lane = np.empty_like(hashes)
    for bit in range(8):
        np.bitwise_and(hashes, _LOW_BIT_OF_EACH_BYTE, out=lane)
        counters[:, bit] = np.add.reduceat(lane, starts)
        hashes >>= np.uint64(1)
    bit_counts = np.add.reduceat(
        counters.view(np.uint8),
        arrays.lengths_to_offsets(chunk_counts)[:-1],
        dtype=np.int64,
    )
    majority = (2 * bit_counts > gram_counts[:, None]).reshape(-1, 8, 8)
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


@lru_cache(maxsize=4096)
def block_masks(bits: int, distance: int, wanted_bits: int) -> tuple[int, ...]:
    """Return submasks of ``bits`` such that fingerprints within ``distance`` match on at least one.

    At least ``k`` of ``distance + k`` blocks must match, so each combination of ``k`` blocks forms a
    mask. ``k`` is the smallest value for which a mask covers ``wanted_bits`` or half of the bits.
    """
    positions = [position for position in range(64) if bits >> position & 1]
    n_matching = 1
    while n_matching < distance and len(positions) * n_matching < wanted_bits * (
        distance + n_matching
    ):
        n_matching += 1
    n_blocks = distance + n_matching
    blocks = [
        sum(1 << position for position in positions[start::n_blocks])
        for start in range(n_blocks)
    ]
    return tuple(map(sum, combinations(blocks, n_matching)))


def cluster_by_hamming_distance(fingerprints: np.ndarray, distance: int) -> np.ndarray:
    """Cluster distinct fingerprints so that any two within Hamming ``distance`` share a label.

    The varying bits are split into blocks again. Sorting by each mask makes matching fingerprints
    adjacent, and each is then compared with the rest of its group at increasing lags.
    """
    labels = np.arange(len(fingerprints))
    varying_bits = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0]))
    masks = np.array(
        block_masks(varying_bits, distance, len(fingerprints).bit_length() - 7),
        np.uint64,
    )
    for mask_batch in np.array_split(masks, -(-len(masks) // (distance + 1))):
        keys = fingerprints & mask_batch[:, None]
        order = np.argsort(keys, axis=1)
        keys = np.take_along_axis(keys, order, axis=1)
        matches_next = np.zeros(keys.shape, bool)
        matches_next[:, :-1] = keys[:, 1:] == keys[:, :-1]
        order = order.ravel()
        matches_next = matches_next.ravel()
        sorted_fingerprints = fingerprints[order]
        left = np.flatnonzero(matches_next)
        lag = 1
        while len(left):
            right = left + lag
            is_near = (
                np.bitwise_count(sorted_fingerprints[left] ^ sorted_fingerprints[right])
                <= distance
            )
            if is_near.any():
                labels = union_labels(
                    labels, order[left[is_near]], order[right[is_near]]
                )
            left, lag = left[matches_next[right]], lag + 1
    return labels
