"""Positional segment filters and an inverted index for the edit-distance join.

An edit changes at most one of a line's disjoint segments. Given any ``limit + k`` segments, a line
within ``limit`` edits therefore contains ``k`` of them unchanged, each with no more edits than
segments before it, and likewise after it. A segment's index key combines its text and its zone, a
coarse position bucket within the line.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm import arrays

MAX_GRAM_WIDTH = 8
# Segments per jointly optimized group, and the exclusive bound on a segment's shift in characters.
_RUN, _SHIFTS = 8, 12
# Cap q-gram costs so that a group's total fits in 16 bits.
MAX_GRAM_COST = np.iinfo(np.uint16).max // _RUN
_SIGNATURE_BITS, _TALLY_BITS = 10, 5


def extract_grams(lines: pa.Array) -> np.ndarray:
    """Return the 8-gram starting at each character of the concatenated lines."""
    # Represent each character by its last UTF-8 byte. Collisions can only add false positives.
    data = np.append(
        arrays.unpack_binary(lines)[0], np.zeros(MAX_GRAM_WIDTH + 1, np.uint8)
    )
    data = data[:-1][data[1:].view(np.int8) >= -0x40]
    return np.ndarray(len(data) - MAX_GRAM_WIDTH, "<u8", data, 0, (1,))


def hash_grams(grams: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Hash the first ``width`` characters of each q-gram to a value of ``bits`` bits."""
    # Shift the multiplier so that characters beyond the width overflow and are discarded.
    hashes = grams * np.uint64(
        (0x9E3779B97F4A7C15 << 8 * (MAX_GRAM_WIDTH - width)) % (1 << 64)
    )
    hashes >>= np.uint64(64 - bits)
    return hashes.view(np.int64)


def _trigram_signatures(lines: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Return a bitmap of each line's hashed trigrams. An edit clears at most three bits."""
    bits = hash_grams(extract_grams(lines), 3, _SIGNATURE_BITS)
    ends = np.cumsum(lengths)
    # The last two trigrams of a line overlap the next line.
    bits[ends - 1] = bits[ends - 2] = 0
    bits |= np.repeat(np.arange(len(lines)) << _SIGNATURE_BITS, lengths)
    bitmap = np.zeros(len(lines) << _SIGNATURE_BITS, bool)
    bitmap[bits] = True
    return np.packbits(bitmap).view(np.uint64).reshape(len(lines), -1)


def _char_histograms(lines: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Return a histogram of each line's hashed characters. An edit lowers at most one bucket, by one."""
    buckets = hash_grams(extract_grams(lines), 1, _TALLY_BITS)
    buckets |= np.repeat(np.arange(len(lines)) << _TALLY_BITS, lengths)
    counts = np.bincount(buckets, minlength=len(lines) << _TALLY_BITS)
    return (
        np.minimum(counts, np.iinfo(np.int16).max)
        .astype(np.int16)
        .reshape(len(lines), -1)
    )


def _signature_lower_bound(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (np.bitwise_count(own & ~other).sum(axis=1, dtype=np.uint16) + 2) // 3


def _histogram_lower_bound(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.maximum(own - other, 0).sum(axis=1)


# Each entry pairs a line summary function with the edit distance lower bound for two such summaries.
LOWER_BOUNDS = (_trigram_signatures, _signature_lower_bound), (
    _char_histograms,
    _histogram_lower_bound,
)


def select_rare_gram_positions(
    costs: np.ndarray, lengths: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Return the start positions of ``counts`` disjoint segments per line, given q-gram ``costs``.

    Each group of segments is assigned a proportional range of the line. Dynamic programming then
    shifts the segments within that range to minimize their total cost.
    """
    n_groups = -(-counts // _RUN)
    line_ids = arrays.lengths_to_segment_ids(n_groups)
    first_segments = arrays.concat_ranges(0, n_groups) * _RUN
    length = lengths[line_ids]
    count = counts[line_ids]
    sizes = np.minimum(count - first_segments, _RUN)
    starts = first_segments * length // count
    shifts = np.minimum(
        (first_segments + sizes) * length // count - starts - sizes * width, _SHIFTS - 1
    )
    window_size = (_RUN - 1) * width + _SHIFTS
    windows = sliding_window_view(
        np.append(costs, np.zeros(window_size, costs.dtype)), window_size
    )
    costs = windows[arrays.lengths_to_offsets(lengths)[line_ids] + starts].T.copy()

    min_costs = np.zeros((_RUN + 1, _SHIFTS, len(line_ids)), costs.dtype)
    for segment, sums in enumerate(min_costs[1:]):
        np.add(
            min_costs[segment],
            costs[segment * width :][:_SHIFTS] * (segment < sizes),
            out=sums,
        )
        for shift in range(1, _SHIFTS):
            np.minimum(sums[shift], sums[shift - 1], out=sums[shift])
    positions = np.empty((len(line_ids), _RUN), np.int64)
    group_ids = np.arange(len(line_ids))
    for segment in reversed(range(_RUN)):
        sums = min_costs[segment + 1]
        shifts = (
            (sums > sums[shifts, group_ids]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )
        positions[:, segment] = starts + segment * width + shifts
    return positions[np.arange(_RUN) < sizes[:, None]]


def segment_zones(
    positions: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's first and last possible zone in a match of equal or shorter length."""
    n_before = arrays.concat_ranges(0, counts)
    n_after = np.repeat(counts - 1, counts) - n_before
    # One side of a segment can gain only as many characters as the other side loses.
    max_gain = np.minimum(n_before, n_after)
    suffix_lengths = np.repeat(lengths, counts) - positions
    return (
        _compute_zones(np.maximum(positions - n_before, 0), suffix_lengths + max_gain),
        _compute_zones(positions + max_gain, np.maximum(suffix_lengths - n_after, 0)),
    )


def gram_zones(lengths: np.ndarray) -> np.ndarray:
    """Return the zone of every q-gram in each line. Fastest when equal lengths are adjacent."""
    run_starts = np.flatnonzero(arrays.run_start_mask(lengths))
    zones = []
    for length, count in zip(
        lengths[run_starts], np.diff(run_starts, append=len(lengths))
    ):
        positions = np.arange(length)
        zones.append(np.tile(_compute_zones(positions, length - positions), count))
    return np.concatenate(zones)


def _compute_zones(
    prefix_lengths: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Bucket the prefix/suffix ratio into two zones per doubling, so zones narrow near line ends."""
    ratios = (prefix_lengths + MAX_GRAM_WIDTH) / (suffix_lengths + MAX_GRAM_WIDTH)
    return (ratios.view(np.int64) - np.float64(2.0**-32).view(np.int64) >> 51).astype(
        np.uint8
    )


def build_index_keys(segment_hashes: np.ndarray, zones: np.ndarray) -> np.ndarray:
    """Combine segment hashes and zones into index keys. The zone affects only the low five bits."""
    return segment_hashes ^ zones & 31


class Postings:
    """Inverted index that stores each key's posting list at ``holders[starts[slot]:ends[slot]]``."""

    def __init__(
        self,
        entry_batches: Iterable[np.ndarray],
        expected_size: int,
        bits: int,
        batch_size: int,
    ) -> None:
        """Build the index from entries packed as ``key << 32 | row``, with keys of ``bits`` bits."""
        # NumPy requests huge pages for arrays it allocates, which makes random reads much cheaper.
        buffer = np.empty(expected_size + 1, np.int64)
        size = 0
        for batch in entry_batches:
            if size + len(batch) >= len(buffer):
                old_entries = buffer[:size]
                buffer = np.empty(2 * (size + len(batch)), np.int64)
                buffer[:size] = old_entries
                del old_entries
            buffer[size : size + len(batch)], size = batch, size + len(batch)
        entries = buffer[:size]
        buffer = buffer.view(np.int32)
        entries.sort()
        # One word per 32 keys: a presence bitmap in the high half, the exclusive end slot in the low.
        self._words = np.zeros(1 << bits - 5, np.uint64)
        starts, n_slots, prev_key = [], 0, -1
        for offset in range(0, size, batch_size):
            keys = (entries[offset : offset + batch_size] >> 32).astype(np.int32)
            buffer[offset : offset + len(keys)] = entries[
                offset : offset + batch_size
            ].astype(np.int32)
            is_new = arrays.run_start_mask(keys)
            is_new[0], prev_key = keys[0] != prev_key, keys[-1]
            if len(key_starts := np.flatnonzero(is_new)):
                self._mark(keys.take(key_starts), n_slots)
                starts.append(key_starts.astype(np.int32) + offset)
                n_slots += len(key_starts)
        bounds = np.concatenate([*starts, [size]], out=buffer[size:][: n_slots + 1])
        self.holders = buffer[:size]
        self.starts = bounds[:-1]
        self.ends = bounds[1:]

    def _mark(self, keys: np.ndarray, first_slot: int) -> None:
        """Assign consecutive slots to ascending ``keys``, which must exceed all keys added so far."""
        ends = np.append(
            np.flatnonzero(arrays.run_start_mask(keys >> 5))[1:], len(keys)
        )
        word_indices = keys.take(ends - 1) >> 5
        bitmaps = np.diff(
            np.cumsum(np.int64(1) << (keys & 31)).take(ends - 1), prepend=0
        )
        bitmaps[0] |= int(self._words[word_indices[0]]) >> 32
        self._words[word_indices] = bitmaps << 32 | first_slot + ends

    def find(
        self, segment_hashes: np.ndarray, zones: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``segment_hashes`` in their ``zones``; return the indices and slots of the hits."""
        words = self._words.take(segment_hashes >> 5, mode="wrap")
        bitmaps = words >> (
            build_index_keys(segment_hashes.astype(np.uint8), zones) & 31 | 32
        )
        hits = np.flatnonzero((bitmaps.astype(np.uint8) & 1).view(bool))
        slots = words.astype(np.int32)
        slots -= np.bitwise_count(bitmaps)
        return hits, slots.take(hits, mode="wrap").astype(np.int64)

    def spans(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each slot's posting list."""
        starts = self.starts.take(slots, mode="wrap")
        return starts, self.ends.take(slots, mode="wrap") - starts
