"""Mix corpus sources by target weight into shuffled shards of whole documents.

Each source is treated as a stream of words: its documents in seeded random order, repeated once
per epoch and truncated at the source's target size. The stream is split into fixed-size blocks, so
each target becomes an exact block quota that :class:`ShardTree` distributes across shards. Each
document is assigned to the block that contains its midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.errors import TablewrightError
from tablewright.llm import arrays
from tablewright.llm.batches import prepare_workers
from tablewright.llm.shard_tree import MAX_BLOCKS, ShardTree
from tablewright.llm.words import split_on_whitespace
from tablewright.operators.rows import create_report_df
from tablewright.scratch import materialize
from tablewright.session import get_shuffle_partitions

Weights = Mapping[str | None, float]
MAX_SOURCES = 1_000_000
_SOURCE_SCHEMA = "source string, source_no int, source_size long, target double"


def allocate_by_weight(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_epochs: int
) -> list[Fraction]:
    """Allocate a budget of ``scale * sum(sizes)`` across sources in proportion to their weights.

    Each source is capped at ``max_epochs`` times its size. Any excess is redistributed to the
    remaining sources by weight.
    """
    weights = [Fraction(weight) for weight in weights]
    budget = Fraction(scale) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    weighted_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight, max_epochs * sizes[source]
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


class Mix:
    """A reproducible mix of ``docs``, weighted by ``source``, with sizes measured in words.

    ``weights`` maps sources to weights, or is a callable that builds this mapping from the sources
    present (sorted by code point, nulls last). The mix targets ``scale`` times the corpus size and
    includes each document at most ``max_epochs`` times. Each source ends up within half a document
    of its target. The number of shards defaults to the number of shuffle partitions.

    Null is treated as a regular source, and sources without a weight are excluded. A text that is
    null or has no words has size 0 and is never sampled. Duplicate rows and rows with null or
    duplicate ids count as separate documents. Long texts are never split, and empty input produces
    an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[list[str | None]], Weights],
        scale: float = 1.0,
        max_epochs: int = 2,
        shards: int | None = None,
        block_words: int = 4096,
        seed: int = 0,
    ) -> None:
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
        # Bucket by ranges of the random key to split even the largest source into small slices.
        self._rows = docs.select(
            F.struct("*").alias("row"),
            F.col("source").cast("string"),
            F.size(split_on_whitespace("text")).cast("long").alias("size"),
            sort_key.alias("key"),
            F.shiftright(sort_key, 64 - (4 * n_partitions).bit_length()).alias("slice"),
        )
        slice_sizes = self._rows.groupBy("source", "slice").agg(
            F.sum("size").alias("words")
        )
        self._slices = materialize(slice_sizes)
        sizes = _collect_source_sizes(self._slices)
        weights = weights(list(sizes)) if callable(weights) else weights
        if min([scale, seed, max_epochs - 1, block_words - 1, *weights.values()]) < 0:
            raise ValueError(
                "epochs and block length must be positive, and nothing negative"
            )
        source_weights = [weights.get(source, 0) for source in sizes]
        targets = [
            float(n)
            for n in allocate_by_weight(
                list(sizes.values()), source_weights, scale, max_epochs
            )
        ]
        source_rows = zip(sizes, range(len(sizes)), sizes.values(), targets)
        self.sources = create_report_df(docs.sparkSession, source_rows, _SOURCE_SCHEMA)
        self._block_words = max(block_words, math.ceil(sum(targets) / MAX_BLOCKS))
        quotas = np.ceil(np.array(targets) / self._block_words).astype(np.int64)
        self._tree = ShardTree(quotas, shards or n_partitions, seed)
        self._max_epochs = max_epochs

    def ledger(self) -> DataFrame:
        """Return a sampling report with one row per input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the number of
        words sampled) and ``shards``.
        """
        sampled_words = (F.col("size") * F.size("shards")).alias("taken")
        assignments = self._drawn(self._rows.withColumn("row", F.struct("row.doc_id")))
        return assignments.select(
            "row.doc_id", "size", "source_size", "target", sampled_words, "shards"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all columns, in one randomly ordered partition per shard."""
        return (
            self._drawn(self._rows)
            .select("row", "key", F.posexplode("shards").alias("epoch", "shard"))
            .repartitionById(self._tree.shards, "shard")
            .sortWithinPartitions(F.xxhash64("key", "epoch"))
            .select("row.*")
        )

    def _drawn(self, df: DataFrame) -> DataFrame:
        """Add a ``shards`` array with one shard id for each epoch in which the row is sampled."""
        running_window = Window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        source_cumsum = F.sum("words").over(
            running_window.partitionBy("source_no").orderBy("slice")
        )
        slice_cumsum = F.sum("size").over(
            running_window.partitionBy("source_no", "slice").orderBy("key")
        )
        slice_start = (source_cumsum - F.col("words")).alias("start")
        slice_offsets = self._numbered(self._slices).select(
            "source_no", "slice", slice_start
        )
        with_offsets = self._numbered(df).join(slice_offsets, ["source_no", "slice"])
        with_offsets = with_offsets.withColumn(
            "middle", F.col("start") + slice_cumsum - F.col("size") / 2
        )
        midpoints = F.transform(
            F.sequence(F.lit(0), F.lit(self._max_epochs - 1)),
            lambda epoch: epoch * F.col("source_size") + F.col("middle"),
        )
        sampled_midpoints = F.filter(
            midpoints,
            lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0),
        )
        blocks = F.transform(
            sampled_midpoints, lambda midpoint: F.floor(midpoint / self._block_words)
        )
        prepare_workers(df.sparkSession)
        return with_offsets.withColumn(
            "shards", _assign_shards(self._tree, F.col("source_no"), blocks)
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        sources = F.broadcast(self.sources.withColumnRenamed("source", "name"))
        return df.join(sources, F.col("source").eqNullSafe(F.col("name")))


def _collect_source_sizes(slices: DataFrame) -> dict[str | None, int]:
    sizes = (
        slices.groupBy("source").agg(F.sum("words")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise TablewrightError(
            f"a mix weighs at most {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(sizes, key=lambda row: (row.source is None, row.source)))


def _assign_shards(tree: ShardTree, source: Column, blocks: Column) -> Column:
    @F.arrow_udf("array<int>")
    def lookup_shards(sources: pa.Array, block_lists: pa.Array) -> pa.Array:
        block_counts = block_lists.value_lengths().to_numpy()
        shard_ids = tree.shards_of(
            np.repeat(sources.to_numpy(), block_counts),
            block_lists.flatten().to_numpy(),
        )
        return arrays.pack_lists(shard_ids, block_counts)

    return lookup_shards(source, blocks)
