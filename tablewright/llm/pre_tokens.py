"""Split texts into pre-tokens that can be tokenized independently, and encode them.

Words repeat throughout a corpus, so encoding each distinct pre-token once saves most of the work.
Texts are split only where the tokenizer's config guarantees that no token spans the boundary.
Otherwise the whole text is a single pre-token, which is slower but still exact.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tablewright.llm import arrays

_SPACE_MARK = "▁"
# UTF-8 leading bytes that may start a whitespace character or the SentencePiece space marker.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_WORDS_PER_CALL = 256


class SharedTokenizer:
    """A tokenizer file that is read once on the driver and broadcast to the executors.

    ``.model`` files are loaded with sentencepiece, and all others with tokenizers. A bare file name
    is resolved against the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        file = Path(
            path
            if os.path.dirname(path)
            else Path(os.getenv("TOKENIZER_DIR", ""), path)
        )
        self._kind = PieceTokenizer if file.suffix == ".model" else JsonTokenizer
        self._content = spark.sparkContext.broadcast(file.read_bytes())

    def open(self) -> PieceTokenizer | JsonTokenizer:
        """Return the tokenizer, loading it once per worker process."""
        return _load_tokenizer(self._kind, self._content.value)


@lru_cache(maxsize=1)
def _load_tokenizer(kind: type, content: bytes) -> PieceTokenizer | JsonTokenizer:
    return kind(content)


class PieceTokenizer:
    """A SentencePiece tokenizer that adds no BOS or EOS tokens."""

    def __init__(self, content: bytes) -> None:
        model = self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        probe = " A\tb  ﬁ \n "
        self.separable = (
            model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
            and _SPACE_MARK in pieces
            and not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        )

    def split(self, texts: pa.Array) -> arrays.Tokens:
        """Split each text into pre-tokens, prepending the model's dummy prefix space if separable."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.separable:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        return _split_pre_tokens(texts, self.separable)

    def encode(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count of each pre-token."""
        if self.separable:
            # Strip the leading space, because the model adds it back.
            pre_tokens = [pre_token[1:] for pre_token in pre_tokens]
        return _flatten(self._model.encode(pre_tokens, num_threads=1))


class JsonTokenizer:
    """A Hugging Face tokenizer that adds no special tokens and never truncates."""

    def __init__(self, content: bytes) -> None:
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.separable = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["model"].get("continuing_subword_prefix")
            and not config["model"].get("end_of_word_suffix")
            and set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
            <= set(self._model.get_vocab())
            and all(map(_is_simple_added_token, config["added_tokens"]))
        )
        tokens = map(
            self._model.id_to_token, range(max(self._model.get_vocab().values()) + 1)
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])

    def split(self, texts: pa.Array) -> arrays.Tokens:
        """Split each text into pre-tokens."""
        return _split_pre_tokens(texts.fill_null(""), self.separable)

    def encode(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count of each pre-token.

        Per-call overhead exceeds the cost of encoding a word, so pre-tokens that the tokenizer would
        split again are concatenated and encoded together. The IDs are mapped back by byte offset.
        """
        if not self.separable:
            return _flatten([self._ids(text) for text in pre_tokens])
        data, offsets = arrays.unpack_binary(pa.array(pre_tokens, pa.string()))
        can_concat = np.append(
            _is_split_point(data, offsets[:-1]) & (np.diff(offsets) > 1), False
        )
        can_concat[::_WORDS_PER_CALL] = False
        chunks = arrays.pack_binary(data, offsets[~can_concat], pa.string())
        ids, _ = _flatten([self._ids(text) for text in arrays.as_list(chunks)])
        return ids, np.diff(
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ids(self, text: str) -> list[int]:
        return self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _is_simple_added_token(token: dict) -> bool:
    """Check that an added token is ASCII, contains no spaces and strips no adjacent whitespace."""
    content = token["content"]
    return (
        content.isascii()
        and " " not in content
        and not (token["lstrip"] or token["rstrip"])
    )


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, counts.sum()), counts


def _is_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position is a space between two characters that cannot be whitespace."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(2, np.uint8)])
    prev3, prev2, prev1, current_byte, next_byte = (
        padded[shift:][positions] for shift in range(5)
    )
    after_space = (prev1 <= 0x20) | (prev2 == 0xC2)
    after_space |= (prev3 >= 0xE1) & (prev3 <= 0xE3)
    return (current_byte == 0x20) & ~after_space & ~_MAYBE_SPACE[next_byte]


def _split_pre_tokens(texts: pa.Array, separable: bool) -> arrays.Tokens:
    data, offsets = arrays.unpack_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if separable:
        space_positions = np.flatnonzero(data == 0x20)
        is_boundary[space_positions] = _is_split_point(data, space_positions)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    counts = np.diff(np.searchsorted(boundaries, offsets))
    return arrays.Tokens.of(arrays.pack_binary(data, boundaries, pa.string()), counts)
