"""Check whether two strings are within a given edit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm import arrays

_ANCHOR_LENGTH = 12
_SHORT_STRING_LENGTH = 48
# Batch sizes: the number of diagonals processed together and of characters compared at once.
_DIAGONALS, _CELLS = 1 << 13, 1 << 20
# Above this edit limit, it is faster to check cheap distance bounds first.
_WIDE_BAND_THRESHOLD = 1 << 11
# Above this average edit limit, it is faster to strip each pair's common prefix and suffix first.
_TRIM_THRESHOLD = 128


def pairs_within_edits(
    longer: pa.Array, shorter: pa.Array, limits: np.ndarray
) -> np.ndarray:
    """Vectorised :func:`within_edits`. Each pair's length difference must not exceed its limit."""
    length_buckets = np.frexp(pc.utf8_length(longer).to_numpy())[1]
    order = np.lexsort((limits, length_buckets))
    if limits.sum() > _TRIM_THRESHOLD * len(limits):
        trimmed_pairs = map(
            _strip_common_affixes, arrays.as_list(longer), arrays.as_list(shorter)
        )
        longer, shorter = (pa.array(side, pa.string()) for side in zip(*trimmed_pairs))
    lengths = pc.utf8_length(longer).to_numpy().astype(np.int64)
    within_limit = lengths <= limits
    order = order[~within_limit[order]]
    widths = limits[order] + 16
    batch_starts = arrays.run_start_mask(np.cumsum(widths) // _DIAGONALS)
    batch_starts |= arrays.run_start_mask(length_buckets[order])
    for batch in np.split(order, np.flatnonzero(batch_starts))[1:]:
        sides = longer.take(batch), shorter.take(batch)
        if limits[batch].max() > _WIDE_BAND_THRESHOLD:
            within_limit[batch] = list(
                map(within_edits, *map(arrays.as_list, sides), limits[batch].tolist())
            )
        else:
            within_limit[batch] = (
                _banded_distances(*sides, limits[batch]) <= limits[batch]
            )
    return within_limit


def _banded_distances(
    longer: pa.Array, shorter: pa.Array, limits: np.ndarray
) -> np.ndarray:
    """Compute distances, exact up to each limit, with the banded algorithm of Hyyrö (2003).

    Each pair occupies one lane of a big integer, with one bit per diagonal plus a carry bit.
    Distances never decrease along a diagonal, so a pair is pruned once it exceeds its limit.
    """
    longer_lengths, shorter_lengths = (
        pc.utf8_length(side).to_numpy() for side in (longer, shorter)
    )
    length_diffs = longer_lengths - shorter_lengths
    n_columns = max(int(shorter_lengths.max()), 1)
    margins = (limits - length_diffs) // 2
    lane = (max(int(limits.max()) + 2, n_columns.bit_length()) + 7) // 8 * 8
    rows = _padded_codes(longer, longer_lengths, margins, n_columns + lane - 1)
    columns = _padded_codes(shorter, shorter_lengths, 0, n_columns)
    bits = np.arange(lane)
    chunk_size = 3 * lane // 2 + 32
    vert_neg = bits < margins[:, None]
    vert_pos = (bits < lane - 1) ^ vert_neg
    above_target = bits < (margins + length_diffs)[:, None]
    edge_distances = margins.astype(np.int64)
    distances = np.zeros(len(limits), np.int64)
    active = np.arange(len(limits))
    for start in range(0, n_columns, chunk_size):
        end = min(start + chunk_size, n_columns)
        match_masks = _matches(
            rows[active, start : end + lane - 1], columns[active, start:end], lane
        )
        vert_pos[active], vert_neg[active], n_diag_zero = _advance_bit_vectors(
            vert_pos[active], vert_neg[active], match_masks
        )
        # Sum the deltas along the outermost diagonal, then down the column to the last cell's diagonal.
        edge_distances[active] += end - start - n_diag_zero
        n_pos, n_neg = (
            (deltas[active] & above_target[active]).sum(axis=1)
            for deltas in (vert_pos, vert_neg)
        )
        distances[active] = edge_distances[active] + n_pos - n_neg
        active = active[
            (distances[active] <= limits[active]) & (shorter_lengths[active] > end)
        ]
        if not len(active):
            break
    return distances


def _advance_bit_vectors(
    pos_flags: np.ndarray, neg_flags: np.ndarray, columns: Iterator[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance each lane's vertical delta vectors through the match masks in ``columns``.

    Returns the positive and negative vectors and the count of zero deltas on the outermost diagonal.
    """
    bits = np.broadcast_to(np.arange(pos_flags.shape[1]), pos_flags.shape)

    def pack_bits(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little"), "little")

    def unpack_bits(value: int) -> np.ndarray:
        data = np.frombuffer(value.to_bytes(bits.size // 8, "little"), np.uint8)
        return np.unpackbits(data, bitorder="little").reshape(bits.shape)

    band_mask = pack_bits(bits < bits.shape[1] - 1)
    edge_mask = pack_bits(bits == 0)
    n_diag_zero = 0
    vert_pos = pack_bits(pos_flags)
    vert_neg = pack_bits(neg_flags)
    for match_mask in columns:
        match_mask |= vert_neg
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        ) & band_mask
        n_diag_zero += diag_zero & edge_mask
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        diag_shifted = diag_zero >> 1 & band_mask
        vert_pos = diag_zero & vert_pos | band_mask ^ (diag_shifted | horiz_pos)
        vert_neg = diag_shifted & horiz_pos
    return (
        unpack_bits(vert_pos),
        unpack_bits(vert_neg),
        (unpack_bits(n_diag_zero) << bits).sum(axis=1),
    )


def _matches(rows: np.ndarray, columns: np.ndarray, lane: int) -> Iterator[int]:
    """Yield a bitmask for each column, marking the diagonals on which the characters match."""
    windows = sliding_window_view(rows, lane, axis=1).transpose(1, 0, 2)
    step = _CELLS // (len(rows) * lane) + 1
    for start in range(0, len(windows), step):
        equal = np.equal(
            windows[start : start + step],
            columns.T[start : start + step, :, None],
            order="C",
        )
        for column in np.packbits(
            equal.reshape(len(equal), -1), axis=1, bitorder="little"
        ):
            yield int.from_bytes(column.tobytes(), "little")


def _padded_codes(
    strings: pa.Array, lengths: np.ndarray, offsets: np.ndarray | int, width: int
) -> np.ndarray:
    """Encode each string as a zero-padded row of code points plus one, starting at its offset."""
    text = arrays.unpack_binary(strings)[0].tobytes().decode()
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
    padded = np.zeros(len(strings) * width, np.min_scalar_type(codes.max(initial=0)))
    padded[arrays.concat_ranges(np.arange(len(strings)) * width + offsets, lengths)] = (
        codes
    )
    return padded.reshape(-1, width)


def within_edits(left: str, right: str, limit: int) -> bool:
    """Check if the Levenshtein distance is at most ``limit``. Cheap bounds resolve most pairs."""
    left, right = _strip_common_affixes(left, right)
    if max(len(left), len(right)) <= limit:
        return True
    if abs(len(left) - len(right)) > limit or _exceeds_mismatch_limit(
        left, right, limit
    ):
        return False
    if _distance_upper_bound(left, right) <= limit:
        return True
    shorter, longer = (pa.array([side]) for side in sorted((left, right), key=len))
    return bool(_banded_distances(longer, shorter, np.array([limit]))[0] <= limit)


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, found by comparing the strings as integers."""
    size = min(len(left), len(right))
    affix_length = size - _length_to_last_difference(left[:size], right[:size], "big")
    left = left[affix_length:]
    right = right[affix_length:]
    size = size - affix_length
    if not size:
        return left, right
    affix_length = size - _length_to_last_difference(
        left[-size:], right[-size:], "little"
    )
    return left[: len(left) - affix_length], right[: len(right) - affix_length]


def _length_to_last_difference(left: str, right: str, order: str) -> int:
    """Count the characters up to and including the last mismatch.

    Counts from the start if the byte ``order`` is little-endian, and from the end otherwise.
    """
    left_bits = int.from_bytes(left.encode("utf-32-le"), order)
    return (
        (left_bits ^ int.from_bytes(right.encode("utf-32-le"), order)).bit_length() + 31
    ) // 32


def _exceeds_mismatch_limit(left: str, right: str, limit: int) -> bool:
    """Check if more than ``limit`` segments of ``left`` have no nearby match in ``right``.

    Each unmatched segment requires at least one edit.
    """
    size = min(max(2 * len(left) // (3 * limit + 3), 1), _ANCHOR_LENGTH)
    matches_needed = len(left) // size - limit
    for start in range(0, len(left) - size + 1, size):
        if matches_needed <= 0:
            break
        matches_needed -= (
            right.find(
                left[start : start + size], max(start - limit, 0), start + size + limit
            )
            >= 0
        )
    return matches_needed > 0


def _distance_upper_bound(left: str, right: str) -> int:
    """Compute an upper bound on the edit distance, tight for near-duplicates, in near-linear time.

    Recursively splits both strings where an anchor from the middle of ``left`` occurs in ``right``.
    """
    if left == right:
        return 0
    if len(left) > _SHORT_STRING_LENGTH:
        search_radius = abs(len(left) - len(right)) + len(left) // 16
        for left_split in (len(left) // 2, len(left) // 3, 2 * len(left) // 3):
            anchor = left[left_split : left_split + _ANCHOR_LENGTH]
            right_split = right.find(
                anchor,
                max(left_split - search_radius, 0),
                left_split + search_radius + _ANCHOR_LENGTH,
            )
            if right_split >= 0:
                right_split = (
                    left_split if right.startswith(anchor, left_split) else right_split
                )
                prefix_bound = _distance_upper_bound(
                    left[:left_split], right[:right_split]
                )
                return prefix_bound + _distance_upper_bound(
                    left[left_split:], right[right_split:]
                )
    return edit_distance(left, right)


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the bit-vector algorithm of Myers (1999)."""
    left, right = _strip_common_affixes(left, right)
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    # Store one column of the distance matrix as bit vectors of positive and negative vertical deltas.
    column_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = column_mask, 0
    for character in right:
        match_mask = char_masks.get(character, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_pos = (
            (vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)
        ) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()
