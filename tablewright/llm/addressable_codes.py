"""A file format for token ids using directly addressable codes (Brisaboa et al., 2013).

Each id is split into chunks, least significant bits first. Level 0 stores the first chunk of every
id, level 1 the second chunk of the ids that need one, and so on. A level's continuation bitmap
marks the ids that have another chunk. The number of set bits before an id, its *rank*, is its index
in the next level. A rank directory makes rank queries constant time, so reading one id touches
only a few bytes per level.

Everything is stored as little-endian 64-bit words::

    file    = MAGIC segment* (offset, n_docs, n_tokens)* n_segments
    segment = n_levels (width, n_chunks)* doc_id* null_id_bitmap token_offset* level*
    level   = chunks [bitmap directory]         the last level has neither
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import lengths_to_offsets

MAGIC = b"TWDAC\x00\x00\x01"
# Bits per level. Vocabularies assign token ids by frequency, so most ids need only a few levels.
WIDTHS = (9, 3, 4, 16)
_WORD = np.dtype("<u8")
_WORDS_PER_RANK = 8


class Segment(NamedTuple):
    """A batch of documents: their ids, token offsets and flattened tokens."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: np.ndarray


class _Level(NamedTuple):
    """A level's bit width, chunk count and the word offsets of its sections in the file."""

    width: int
    size: int
    chunks: int
    bitmap: int
    directory: int


def write_token_file(
    file: BinaryIO, segments: Iterator[Segment], widths: Sequence[int] = WIDTHS
) -> tuple[int, int]:
    """Write a token file with one segment in memory at a time. Return document and token counts."""
    if sum(widths) < 32 or not all(0 < width <= 32 for width in widths):
        raise ValueError(
            "widths must lie within 1 to 32 and add up to at least 32 bits"
        )
    file.write(MAGIC)
    segment_table, position = [], 1
    for doc_ids, offsets, tokens in segments:
        shapes, levels = _encode(tokens, widths)
        null_bitmap = _pack_bits(doc_ids.is_null().to_numpy(zero_copy_only=False))
        segment_table.append((position, len(doc_ids), len(tokens)))
        doc_sections = doc_ids.fill_null(0).to_numpy(), null_bitmap, offsets
        for section in ([len(shapes)], shapes, *doc_sections, *levels):
            position += (
                file.write(np.asarray(section).astype(_WORD, copy=False).tobytes()) // 8
            )
    file.write(
        np.append(
            np.array(segment_table, _WORD), _WORD.type(len(segment_table))
        ).tobytes()
    )
    return sum(row[1] for row in segment_table), sum(row[2] for row in segment_table)


def _encode(values: np.ndarray, widths: Sequence[int]) -> tuple[list, list[np.ndarray]]:
    shapes, sections = [], []
    for width in widths:
        shapes.append((width, len(values)))
        sections.append(_pack_chunks(values, width))
        continuation_mask = values > (1 << width) - 1
        if not continuation_mask.any():
            break
        bitmap = _pack_bits(continuation_mask)
        sections += [
            bitmap,
            lengths_to_offsets(np.bitwise_count(bitmap))[:-1:_WORDS_PER_RANK],
        ]
        values = np.compress(continuation_mask, values) >> width
    return shapes, sections


def _words(n_items: int, items_per_word: int) -> int:
    return -(-n_items // items_per_word)


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    packed = np.packbits(mask, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(_WORD)


def _chunk_shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=np.uint64) * np.uint64(width)


def _pack_chunks(values: np.ndarray, width: int) -> np.ndarray:
    chunks = np.zeros((_words(len(values), 64 // width), 64 // width), np.uint64)
    chunks.ravel()[: len(values)] = values & (1 << width) - 1
    return chunks @ (np.uint64(1) << _chunk_shifts(width))


class TokenFile:
    """Read individual tokens or whole segments from a random-access file."""

    def __init__(self, file: pa.NativeFile) -> None:
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        self._file = file
        last_word_offset = file.size() // 8 - 1
        n_segments = int(self._read(last_word_offset, 1)[0])
        self._table = (
            self._read(last_word_offset - 3 * n_segments, 3 * n_segments)
            .reshape(-1, 3)
            .tolist()
        )
        self._starts = lengths_to_offsets([n_tokens for _, _, n_tokens in self._table])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, position: int) -> int:
        """Return the token id at ``position`` using rank queries, without decoding other ids."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        segment_index = int(np.searchsorted(self._starts, position, "right")) - 1
        chunk_index = int(position - self._starts[segment_index])
        value = 0
        shift = 0
        _, levels = self._layout(segment_index)
        for level in levels:
            word_index, slot = divmod(chunk_index, 64 // level.width)
            chunk = (
                int(self._read(level.chunks + word_index, 1)[0]) >> slot * level.width
            )
            value |= (chunk & (1 << level.width) - 1) << shift
            shift += level.width
            if level is levels[-1]:
                break
            block_index, bit_offset = divmod(chunk_index, 64 * _WORDS_PER_RANK)
            words = self._read(
                level.bitmap + block_index * _WORDS_PER_RANK, bit_offset // 64 + 1
            )
            continuation_bits = int.from_bytes(words.tobytes(), "little")
            if not continuation_bits >> bit_offset & 1:
                break
            block_rank = int(self._read(level.directory + block_index, 1)[0])
            chunk_index = (
                block_rank + (continuation_bits & (1 << bit_offset) - 1).bit_count()
            )
        return value

    def segments(self) -> Iterator[Segment]:
        """Decode the file segment by segment."""
        for segment_index, (_, n_docs, _) in enumerate(self._table):
            docs_offset, levels = self._layout(segment_index)
            words = self._read(docs_offset, levels[0].chunks - docs_offset).view("<i8")
            null_mask = np.unpackbits(
                words[n_docs:].view(np.uint8), count=n_docs, bitorder="little"
            )
            doc_ids = pa.array(words[:n_docs], mask=null_mask.view(bool))
            yield Segment(doc_ids, words[-n_docs - 1 :], self._decode(levels))

    def _decode(self, levels: list[_Level]) -> np.ndarray:
        high_bits = None
        for level in reversed(levels):
            words = self._read(level.chunks, level.bitmap - level.chunks)
            values = (
                (words[:, None] >> _chunk_shifts(level.width))
                .astype("<u4")
                .ravel()[: level.size]
            )
            values &= (1 << level.width) - 1
            if high_bits is not None:
                bitmap = self._read(level.bitmap, level.directory - level.bitmap).view(
                    np.uint8
                )
                continuation_indices = np.flatnonzero(
                    np.unpackbits(bitmap, bitorder="little").view(bool)
                )
                values[continuation_indices] |= high_bits << level.width
            high_bits = values
        return high_bits

    def _layout(self, segment_index: int) -> tuple[int, list[_Level]]:
        """Return the word offset of a segment's document ids, and its level metadata."""
        start, n_docs, _ = self._table[segment_index]
        shapes = self._read(start + 1, 2 * int(self._read(start, 1)[0]))
        docs_offset = start + 1 + len(shapes)
        position = docs_offset + 2 * n_docs + 1 + _words(n_docs, 64)
        levels = []
        for width, size in shapes.reshape(-1, 2).tolist():
            bitmap_offset = position + _words(size, 64 // width)
            directory_offset = bitmap_offset + _words(size, 64)
            levels.append(
                _Level(width, size, position, bitmap_offset, directory_offset)
            )
            position = directory_offset + _words(size, 64 * _WORDS_PER_RANK)
        return docs_offset, levels

    def _read(self, word_offset: int, n_words: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * n_words, 8 * word_offset), _WORD)
