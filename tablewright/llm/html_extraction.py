"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import Batches, Columns, map_batches, prepare_workers
from tablewright.llm.crf import LinearChainCRF, fit_crf
from tablewright.llm.dom_blocks import leaf_blocks
from tablewright.llm.sampling import bounded_sample

_SEQUENCE_SCHEMA = "key long, features array<array<string>>, joints array<boolean>, labels array<boolean>"


def train_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> LinearChainCRF:
    """Fit a CRF on a hash-based sample of up to ``max_pages`` rows of ``html`` and its main ``text``.

    A block is labelled as main text if it matches a line of ``text``. Pages are parsed on the
    executors, and only block features are collected to the driver. A model trained without labelled
    blocks extracts nothing. For an unlabelled corpus, see
    :func:`page_layouts.generate_labelled_pages`.
    """

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for page in batch.to_pylist():
                blocks, main_lines = leaf_blocks(page["html"]), set(
                    (page["text"] or "").split("\n")
                )
                features = [block.features for block in blocks]
                sibling_flags = [block.follows_sibling for block in blocks]
                labels = [block.text in main_lines for block in blocks]
                yield [page["key"]], [features], [sibling_flags], [labels]

    keyed_df = labelled_df.select(
        "html", "text", F.xxhash64("html", "text").alias("key")
    )
    n_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    sample_df = bounded_sample(keyed_df, "key", max_pages).repartition(n_partitions)
    return fit_crf(
        map_batches(sample_df, extract_features, _SEQUENCE_SCHEMA)
        .toArrow()
        .sort_by("key")
    )


def extract_main_text(
    pages_df: DataFrame,
    model: LinearChainCRF,
    keep_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each page's ``keep_cols`` and the main ``text`` of its ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Scripts, styles and hidden elements are always excluded. Pages that are null, empty or have no
    main text produce an empty string. Long pages are not truncated. There is no shuffle, so
    duplicate rows and null keys pass through, and empty input produces an empty result.
    """
    prepare_workers(pages_df.sparkSession)

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), model) for html in html_batch), pa.string()
        )

    return pages_df.select(
        *keep_cols, main_text_udf(F.col("html").cast("string")).alias("text")
    )


def main_text(html: str | None, model: LinearChainCRF) -> str:
    """Return the blocks of one page that the model labels as main text, joined by newlines."""
    blocks = leaf_blocks(html)
    features = [block.features for block in blocks]
    labels = model.decode(features, [block.follows_sibling for block in blocks])
    return "\n".join(block.text for block in compress(blocks, labels))
