"""Tokenize a corpus into files that support random access to any token.

The output folder holds one ``.dac`` file per task and a Parquet ``manifest`` listing them in order.
Each task attempt writes to a unique file name, and only the attempt Spark accepts is recorded in
the manifest, so failed or retried tasks cannot corrupt the output. Executors access the folder
through Arrow, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import TablewrightError
from tablewright.llm import arrays
from tablewright.llm.addressable_codes import (
    WIDTHS,
    Segment,
    TokenFile,
    write_token_file,
)
from tablewright.llm.batches import Batches, Columns, map_batches, iter_text_blocks
from tablewright.llm.pre_tokens import JsonTokenizer, PieceTokenizer, SharedTokenizer
from tablewright.llm.words import select_texts
from tablewright.operators.rows import create_report_df
from tablewright.scratch import resolve_absolute_path

_MANIFEST_SCHEMA = "file string, start long, n_docs long, n_tokens long"
_MAX_CACHE_BYTES = 32 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sort: bool = True,
    widths: Sequence[int] = WIDTHS,
) -> TokenCorpus:
    """Encode each text, append ``end_id``, and write the token ids to a new ``folder``.

    Documents are sorted by ascending ``doc_id`` (nulls first), then by text. ``sort=False`` skips
    the shuffle and preserves partitioning and row order, as required for a pre-shuffled data mix.
    A null or empty text encodes to just ``end_id``. Duplicate rows are kept, long texts are not
    truncated, and empty input produces a corpus with no files.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    folder = resolve_absolute_path(spark, folder)
    filesystem, path = _resolve_filesystem(folder)
    if filesystem.get_file_info(f"{path}/manifest").type != fs.FileType.NotFound:
        raise TablewrightError(f"{folder} already holds token files")
    if sort:
        texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    write_partition = partial(
        _write_file, folder=folder, tokenizer=tokenizer, end_id=end_id, widths=widths
    )
    files = sorted(
        map_batches(
            texts, write_partition, "file string, n_docs long, n_tokens long"
        ).collect()
    )
    start_offsets = arrays.lengths_to_offsets(
        [file.n_tokens for file in files]
    ).tolist()
    manifest = [
        (file, start, *counts) for (file, *counts), start in zip(files, start_offsets)
    ]
    create_report_df(spark, manifest, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/manifest"
    )
    return TokenCorpus(spark, folder)


class TokenCorpus:
    """Reader that exposes a folder of token files as a single sequence of token ids."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = resolve_absolute_path(spark, folder)
        self.files = sorted(
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest").collect()
        )

    def __len__(self) -> int:
        return sum(file.n_tokens for file in self.files)

    def documents(self, with_ids: bool = False) -> DataFrame:
        """Decode ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

        The checksum covers a document's token ids as little-endian unsigned 32-bit integers.
        """
        folder, files = self.folder, self.files

        def read_documents(batches: Batches) -> Iterator[Columns]:
            for file_index in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                with _open(folder, files[file_index].file) as handle:
                    yield from _summarize_documents(
                        TokenFile(handle), files[file_index].start, with_ids
                    )

        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        file_indices = self.spark.range(len(files), numPartitions=max(len(files), 1))
        return map_batches(
            file_indices, read_documents, schema + ", ids array<long>" * with_ids
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each ``position``, or null for null or out-of-range positions."""
        folder, files = self.folder, self.files
        file_offsets = [*(file.start for file in files), len(self)]

        def look_up_tokens(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                offsets = batch["position"].fill_null(-1).to_numpy()
                file_indices = np.searchsorted(file_offsets, offsets, "right") - 1
                out_of_range = (file_indices < 0) | (file_indices >= len(files))
                tokens = np.zeros_like(offsets)
                for file_index in np.unique(file_indices[~out_of_range]):
                    with _open(folder, files[file_index].file) as handle:
                        file, in_file = TokenFile(handle), file_indices == file_index
                        tokens[in_file] = [
                            file[offset]
                            for offset in offsets[in_file] - file_offsets[file_index]
                        ]
                yield batch["position"], pa.array(tokens, mask=out_of_range)

        sorted_positions = positions.select(
            F.col("position").cast("long")
        ).sortWithinPartitions("position")
        return map_batches(
            sorted_positions, look_up_tokens, "position long, token long"
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def _open(folder: str, file_name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{file_name}")


def _summarize_documents(
    file: TokenFile, start: int, with_ids: bool
) -> Iterator[Columns]:
    for doc_ids, offsets, tokens in file.segments():
        doc_lengths = np.diff(offsets)
        checksums = [
            zlib.crc32(tokens[begin:end]) for begin, end in pairwise(offsets.tolist())
        ]
        ids = (
            [arrays.pack_lists(tokens.astype(np.int64), doc_lengths)]
            if with_ids
            else []
        )
        yield doc_ids, start + offsets[:-1], doc_lengths, checksums, *ids
        start += len(tokens)


def _write_file(
    batches: Batches,
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    widths: Sequence[int],
) -> Iterator[Columns]:
    blocks = iter_text_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    encoder = _get_encoder(tokenizer.open())
    segments = (encoder.segment(docs, end_id) for docs in chain([first_block], blocks))
    file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.dac"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{file_name}") as file:
        n_docs, n_tokens = write_token_file(file, segments, widths)
    yield [file_name], [n_docs], [n_tokens]


class _Encoder:
    """Text encoder with a compact, size-bounded cache of token ids per pre-token."""

    def __init__(self, tokenizer: JsonTokenizer | PieceTokenizer) -> None:
        self._tokenizer = tokenizer
        self._memo = self._encode(pa.array([], pa.string()))

    def segment(self, docs: pa.RecordBatch, end_id: int) -> Segment:
        pre_tokens = self._tokenizer.split(docs["text"])
        ids, offsets = arrays.unpack_binary(
            self._look_up(pre_tokens.vocabulary), np.uint32
        )
        piece_counts = np.diff(offsets)[pre_tokens.codes]
        doc_lengths = arrays.segment_sums(piece_counts, pre_tokens.counts)
        tokens = ids[arrays.concat_ranges(offsets[pre_tokens.codes], piece_counts)]
        tokens = np.insert(tokens, np.cumsum(doc_lengths), end_id)
        return Segment(
            docs["doc_id"], arrays.lengths_to_offsets(doc_lengths + 1), tokens
        )

    def _look_up(self, pre_tokens: pa.Array) -> pa.Array:
        while self._memo.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since frequent pre-tokens tend to be cached first.
            self._memo = self._memo.slice(0, len(self._memo) // 2)
        entries = self._memo.filter(pc.is_in(self._memo["text"], pre_tokens))
        new_entries = self._encode(
            pre_tokens.filter(pc.invert(pc.is_in(pre_tokens, entries["text"])))
        )
        self._memo, entries = pa.concat_tables(
            [self._memo, new_entries]
        ), pa.concat_tables([entries, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(pre_tokens, entries["text"]))
        )

    def _encode(self, pre_tokens: pa.Array) -> pa.Table:
        ids, counts = self._tokenizer.encode(arrays.as_list(pre_tokens))
        return pa.table(
            {
                "text": pre_tokens,
                "ids": arrays.pack_binary(ids, arrays.lengths_to_offsets(counts)),
            }
        )


_get_encoder = lru_cache(maxsize=1)(_Encoder)
