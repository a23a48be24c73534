"""Count tokens per document by tokenizing only the corpus's distinct pre-tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.batches import Batches, Columns, map_batches, iter_text_blocks
from tablewright.llm.pre_tokens import SharedTokenizer
from tablewright.llm.words import select_keyed_texts
from tablewright.scratch import ScratchDir, materialize

_MAX_BROADCAST_BYTES = 48
_DOCUMENT_COUNTS_SCHEMA = (
    "doc_id long, text_key long, n_bytes long, n_tokens long, "
    "rare array<struct<pre_token: string, frequency: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Each distinct pre-token in the corpus is tokenized once. Its piece count is joined to the
    per-document pre-token frequencies and summed, which exactly matches the tokenizer library's
    count for the full text without special tokens. The join is split by frequency: up to
    ``max_broadcast`` short, frequent pre-tokens are broadcast and joined map-side, so only rare
    ones are shuffled, avoiding hot keys.

    Null or empty texts have zero bytes and tokens. Null ids, duplicate ids and duplicate rows are
    counted row by row. Long texts are not truncated, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    with ScratchDir(spark) as scratch:
        vocabulary = scratch.materialize(count_pieces(texts, tokenizer))
        frequent = spark.sparkContext.broadcast(
            _collect_frequent_piece_counts(vocabulary, max_broadcast)
        )
        count_doc_pieces = partial(
            _count_document_pieces, tokenizer=tokenizer, frequent=frequent
        )
        doc_counts = scratch.materialize(
            map_batches(texts, count_doc_pieces, _DOCUMENT_COUNTS_SCHEMA)
        )
        return materialize(_add_rare_piece_counts(doc_counts, vocabulary))


def count_pieces(texts: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and ``n_pieces``."""

    def count_pre_tokens(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            pre_tokens = tokenizer.open().split(block["text"])
            yield pre_tokens.vocabulary, np.bincount(pre_tokens.codes)

    def add_piece_counts(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            _, n_pieces = tokenizer.open().encode(arrays.as_list(block["text"]))
            yield *block.columns, n_pieces

    partial_counts = map_batches(
        texts.select("text"), count_pre_tokens, "text string, frequency long"
    )
    frequencies = partial_counts.groupBy("text").agg(
        F.sum("frequency").alias("frequency")
    )
    return map_batches(
        frequencies, add_piece_counts, "pre_token string, frequency long, n_pieces long"
    )


def _collect_frequent_piece_counts(vocabulary: DataFrame, limit: int) -> dict[str, int]:
    """Collect piece counts for the top frequency buckets that fit entirely within ``limit``."""
    candidates = vocabulary.where(F.octet_length("pre_token") <= _MAX_BROADCAST_BYTES)
    candidates = candidates.withColumn("level", F.floor(4 * F.log2("frequency")))
    histogram = sorted(candidates.groupBy("level").count().collect(), reverse=True)
    n_buckets = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, "right"
    )
    if not n_buckets:
        return {}
    selected = candidates.where(F.col("level") >= histogram[n_buckets - 1].level)
    columns = selected.select("pre_token", "n_pieces").toArrow().columns
    return dict(zip(*map(arrays.as_list, columns)))


def _count_document_pieces(
    batches: Batches, tokenizer: SharedTokenizer, frequent: Broadcast
) -> Iterator[Columns]:
    """Yield per-document piece totals for frequent pre-tokens and frequencies for the rest."""
    for docs in iter_text_blocks(batches):
        pre_tokens = tokenizer.open().split(docs["text"])
        vocab_size = len(pre_tokens.vocabulary)
        vocab_piece_counts = map(
            frequent.value.get, arrays.as_list(pre_tokens.vocabulary), repeat(0)
        )
        piece_counts = np.fromiter(vocab_piece_counts, np.int64, vocab_size)[
            pre_tokens.codes
        ]
        packed_keys = (
            arrays.lengths_to_segment_ids(pre_tokens.counts) << 32 | pre_tokens.codes
        )[piece_counts == 0]
        packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
        rare_pre_tokens = pa.StructArray.from_arrays(
            [pre_tokens.vocabulary.take(packed_keys & 0xFFFFFFFF), frequencies],
            ["pre_token", "frequency"],
        )
        yield (
            docs["doc_id"],
            docs["text_key"],
            pc.binary_length(docs["text"]).fill_null(0),
            arrays.segment_sums(piece_counts, pre_tokens.counts),
            arrays.pack_lists(
                rare_pre_tokens, np.bincount(packed_keys >> 32, minlength=len(docs))
            ),
        )


def _add_rare_piece_counts(doc_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    key_columns = ["doc_id", "text_key"]
    rare_counts = (
        doc_counts.select(*key_columns, F.inline("rare"))
        .join(vocabulary.select("pre_token", "n_pieces"), "pre_token")
        .select(
            *key_columns, (F.col("frequency") * F.col("n_pieces")).alias("n_tokens")
        )
    )
    partial_counts = doc_counts.drop("rare").unionByName(
        rare_counts, allowMissingColumns=True
    )
    # Duplicate rows are aggregated together, so divide the sum by the number of copies.
    totals = partial_counts.groupBy(*key_columns).agg(
        F.max("n_bytes").alias("n_bytes"),
        F.expr("sum(n_tokens) div count(n_bytes)").alias("n_tokens"),
        F.sequence(F.lit(1), F.count("n_bytes")).alias("copies"),
    )
    return totals.withColumn("copy", F.explode("copies")).select(
        "doc_id", "n_bytes", "n_tokens"
    )
