"""Vectorised helpers for ragged NumPy arrays and Arrow strings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Tokens(NamedTuple):
    """The flattened, dictionary-encoded tokens of a batch of texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, counts: np.ndarray) -> Tokens:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty_mask = pc.binary_length(words).to_numpy() > 0
    counts = segment_sums(non_empty_mask, word_lists.value_lengths().to_numpy())
    return Tokens.of(words.filter(non_empty_mask), counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of integers. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on large integer arrays."""
    values = np.sort(values)
    return values.compress(run_start_mask(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a deterministic, bijective bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(29)
    return values


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list without creating Arrow scalars."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    hashes = map(xxhash.xxh3_64_intdigest, as_list(strings.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(strings))


def unpack_binary(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat view of a string or binary array's data buffer, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack_binary(
    flat_values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a binary or string array with one value per segment. Inverts :func:`unpack_binary`."""
    byte_offsets = pa.array(
        np.asarray(offsets) * flat_values.itemsize, pa.int32()
    ).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(flat_values)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def pack_lists(flat_values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``flat_values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), flat_values
    )
