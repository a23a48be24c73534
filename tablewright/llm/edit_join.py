"""Exact edit-distance similarity self-join of lines.

Lines are range-partitioned into chunks by length. Each task builds an inverted index on rare
segments of one chunk (the build side, column ``home``) and probes it with the lines that may have a
longer match there. Every filter is derived from the edit distance threshold, as described in
:mod:`edit_pieces`, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays, edit_pieces
from tablewright.llm.batches import BLOCK_BYTES, Batches, Columns, map_batches
from tablewright.llm.components import EDGE_SCHEMA, find_local_components
from tablewright.llm.edit_distance import pairs_within_edits
from tablewright.operators.rows import union_all
from tablewright.scratch import ScratchDir

# Fixed overhead added to each line's length when sizing chunks.
_LINE_OVERHEAD = 64
# Approximate number of characters per index entry.
_CHARACTERS_PER_ENTRY = 4
_CHUNKS_PER_CORE = 2
# A tile contains one build chunk and the probe lines from at most this many chunks.
_PROBE_CHUNKS = 8
# Number of characters or postings processed per batch.
_BATCH_WEIGHT = 1 << 17
# Number of candidate pairs to buffer before verifying them together.
_PAIR_BATCH_SIZE = 1 << 15
# Q-gram frequency estimation: build batches to sample, and hash bits of the counter table.
_COUNTED_STEPS, _COUNTER_BITS = 32, 19
# Thresholds for a dense cluster of near-duplicates: postings per key, and postings per character.
_CROWD, _CROWD_PER_CHARACTER = 64, 12
# Sort the build side first, then by length, keeping duplicate lines adjacent.
_TILE_SORT_KEY = (
    "shiftleft(shiftleft(bigint(visiting), 31) + length, 31) + (node & 2147483647)"
)


def link_similar_lines(
    lines: DataFrame,
    slack: Fraction,
    chunk_entries: int,
    scratch: ScratchDir,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Return edges connecting any two lines within ``slack`` edits per character of the longer one.

    ``lines`` must be materialized and contain non-empty lines, with columns ``node``, ``line`` and
    ``length``. It must be deduplicated unless ``copies`` provides the ``length`` and ``n_copies`` of
    each distinct line. Each task indexes at most roughly ``chunk_entries`` keys. One count per
    distinct length is collected to the driver. Each line probes more chunks as the corpus grows, so
    the join runs in multiple passes that each shuffle roughly the size of the corpus.
    """
    spark = lines.sparkSession
    copies = lines.withColumn("n_copies", F.lit(1)) if copies is None else copies
    agg_exprs = F.count("*").alias("count"), F.sum(F.col("n_copies") - 1).alias(
        "repeats"
    )
    length_stats = copies.groupBy("length").agg(*agg_exprs).toArrow().sort_by("length")
    if not len(length_stats):
        return spark.createDataFrame([], EDGE_SCHEMA)
    lengths = length_stats["length"].to_numpy().astype(np.int64)
    weights = length_stats["count"].to_numpy() * (lengths + _LINE_OVERHEAD)
    offsets = arrays.lengths_to_offsets(weights)
    balanced_weight = (
        int(offsets[-1]) // (_CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism)
        + 1
    )
    chunk_weight = min(chunk_entries * _CHARACTERS_PER_ENTRY, balanced_weight)
    match_ends = np.searchsorted(
        lengths - _max_edit_distances(lengths, slack), lengths, "right"
    )
    last_chunks = (offsets[match_ends] - 1) // chunk_weight
    chunks = np.arange(last_chunks[-1] + 1)
    probe_starts = offsets[np.searchsorted(last_chunks, chunks)]
    n_parts = np.maximum(-((probe_starts // chunk_weight - chunks) // _PROBE_CHUNKS), 1)
    tile_offsets = arrays.lengths_to_offsets(n_parts)
    shuffle_offsets = arrays.lengths_to_offsets(
        (chunks + n_parts) * chunk_weight - probe_starts
    )
    n_passes = -(-shuffle_offsets[-1] // offsets[-1])
    # Deduplicate within tiles, unless duplicates would cost more than an extra shuffle or skew a tile.
    dup_offsets = arrays.lengths_to_offsets(
        length_stats["repeats"].to_numpy() * (lengths + _LINE_OVERHEAD)
    )
    dup_weights = np.diff(
        np.interp(chunks * chunk_weight, offsets, dup_offsets), append=dup_offsets[-1]
    )
    if (
        dup_offsets[-1] > offsets[-1] // n_passes
        or dup_weights.max() > _PROBE_CHUNKS * chunk_weight
    ):
        lines = scratch.materialize(lines.distinct())
    length_lookup = pa.table(
        {"length": lengths, "start": offsets[:-1], "span": weights, "top": last_chunks}
    )
    chunk_lookup = pa.table(
        {"home": chunks, "first_tile": tile_offsets[:-1], "n_parts": n_parts}
    )

    part_ids = F.expr("IF(visiting, array(chunk % n_parts), sequence(0L, n_parts - 1))")
    tiles_df = (
        lines.join(F.broadcast(spark.createDataFrame(length_lookup)), "length")
        .withColumn("chunk", F.expr(f"(start + pmod(node, span)) DIV {chunk_weight}"))
        .withColumn("home", F.explode(F.sequence("chunk", "top")))
        .join(F.broadcast(spark.createDataFrame(chunk_lookup)), "home")
        .withColumn("visiting", F.expr("home != chunk"))
        .withColumn("part", F.explode(part_ids))
        .withColumn("tile", F.expr("int(first_tile + part)"))
    )
    pass_ids = (shuffle_offsets[:-1] + shuffle_offsets[1:]) // (
        2 * shuffle_offsets[-1] // n_passes
    )
    edge_dfs = []
    for build_chunks in np.split(
        chunks, np.flatnonzero(arrays.run_start_mask(pass_ids))
    )[1:]:
        first, last = build_chunks[[0, -1]].tolist()
        pass_lengths = lengths[
            (offsets[:-1] < (last + 1) * chunk_weight) & (last_chunks >= first)
        ]
        pass_df = (
            tiles_df.where(F.col("length").between(*pass_lengths[[0, -1]].tolist()))
            .where(F.col("home").between(first, last))
            .select("tile", "visiting", "node", "length", "line")
            .repartitionById(
                int(n_parts[build_chunks].sum()),
                F.col("tile") - int(tile_offsets[first]),
            )
            .sortWithinPartitions(F.expr(_TILE_SORT_KEY))
        )
        edge_dfs.append(
            scratch.materialize(
                map_batches(pass_df, partial(_link_tile, slack=slack), EDGE_SCHEMA)
            )
        )
    return union_all(edge_dfs)


def _max_edit_distances(lengths: np.ndarray, slack: Fraction) -> np.ndarray:
    return lengths * slack.numerator // slack.denominator


def _link_tile(batches: Batches, slack: Fraction) -> Iterator[Columns]:
    """Yield a spanning forest of a tile's matches. Input is sorted build side first, then by length."""
    index = None
    for is_probe, side_batches in groupby(
        _split_build_and_probe(batches), lambda batch: batch["visiting"][0].as_py()
    ):
        if not is_probe:
            index = _LineIndex(pa.concat_batches(list(side_batches)), slack)
            yield index.link(index)
        elif index:
            yield from (index.link(_SortedLines(batch)) for batch in side_batches)


def _split_build_and_probe(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Drop consecutive duplicate lines and yield separate build-side and probe-side batches."""
    prev_node = None
    for batch in filter(len, batches):
        nodes = batch["node"].to_numpy()
        is_new = arrays.run_start_mask(nodes)
        is_new[0], prev_node = nodes[0] != prev_node, nodes[-1]
        batch = batch if is_new.all() else batch.filter(is_new)
        n_build = batch["visiting"].false_count
        yield from filter(len, [batch.slice(0, n_build), batch.slice(n_build)])


class _SortedLines:
    """Lines sorted by ascending length. ``anchors`` maps each to a connected build row, or -1."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.texts = batch["line"]
        self.nodes = batch["node"].to_numpy()
        self.lengths = batch["length"].to_numpy().astype(np.int64)
        self.anchors = np.full(len(batch), -1)
        self._summaries = {}

    def grams(self, rows: np.ndarray) -> np.ndarray:
        if (np.diff(rows) == 1).all():
            return edit_pieces.extract_grams(self.texts.slice(rows[0], len(rows)))
        return edit_pieces.extract_grams(self.texts.take(rows))

    def summaries(self, summary_fn: Callable, rows: np.ndarray) -> np.ndarray:
        """Return the result of ``summary_fn`` for each row, computed lazily and cached per line."""
        positions, values, size = self._summaries.get(summary_fn, (None, None, 0))
        positions = np.full(len(self.nodes), -1) if positions is None else positions
        uncached = arrays.sorted_distinct(rows[positions[rows] < 0])
        for batch_rows in (
            uncached[batch] for batch in _batch_by_weight(self.lengths[uncached])
        ):
            computed = summary_fn(self.texts.take(batch_rows), self.lengths[batch_rows])
            if values is None:
                values = np.empty((len(positions), computed.shape[1]), computed.dtype)
            # Fill from the front so that memory for lines that are never requested stays untouched.
            positions[batch_rows] = np.arange(size, size + len(batch_rows))
            values[positions[batch_rows]], size = computed, size + len(batch_rows)
        self._summaries[summary_fn] = positions, values, size
        return values.take(positions[rows], axis=0)


class _LineIndex(_SortedLines):
    """Inverted index over a tile's build side. Pairs that are already connected are not compared."""

    def __init__(self, batch: pa.RecordBatch, slack: Fraction) -> None:
        super().__init__(batch)
        self.limits = _max_edit_distances(self.lengths, slack)
        self.anchors = np.arange(len(batch))
        # The last component label is a sentinel for probe rows without an anchor.
        self.labels = np.arange(len(batch) + 1)
        self.members = {}
        self.links = []
        self.widths = np.minimum(
            self.lengths // (self.limits + 1), edit_pieces.MAX_GRAM_WIDTH
        )
        spare_segments = self.lengths // np.maximum(self.widths, 1) - self.limits
        self.needed = np.minimum(spare_segments, 2 + self.limits // 16)
        self.bits = min(max(int(self.lengths.sum()).bit_length() + 1, 8), 31)
        indexed_rows = np.flatnonzero((self.limits > 0) & (self.widths > 0))
        rows_by_width = {
            width: indexed_rows[self.widths[indexed_rows] == width]
            for width in arrays.sorted_distinct(self.widths[indexed_rows]).tolist()
        }
        self.longest = {
            width: self.lengths[rows[-1]] for width, rows in rows_by_width.items()
        }
        self.fewest_needed = int(
            self.needed[indexed_rows].min(initial=self.lengths[-1])
        )
        entries = chain.from_iterable(
            map(self._entries, rows_by_width.values(), rows_by_width)
        )
        expected_size = int(self.lengths.sum()) // _CHARACTERS_PER_ENTRY
        self.postings = edit_pieces.Postings(
            entries, expected_size, self.bits, _BATCH_WEIGHT
        )
        self._put_leaders_first()

    def link(self, lines: _SortedLines) -> Columns:
        """Return edges for ``lines``: the index itself, or lines no longer than any indexed line."""
        dense_rows = []
        self._verify_all(lines, self._candidates(lines, dense_rows))
        if dense_rows:
            self._verify_all(lines, self._crowd_candidates(lines, np.array(dense_rows)))
        edges, self.links = np.array(self.links, np.int64).reshape(-1, 2), []
        return find_local_components(*edges.T)

    def _entries(self, rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield ``key << 32 | row`` entries for rare segments of ``rows``, one per possible zone."""
        row_batches = [rows[batch] for batch in _batch_by_weight(self.lengths[rows])]
        frequencies = np.zeros(1 << _COUNTER_BITS, np.float32)
        for batch_rows in row_batches[:: len(row_batches) // _COUNTED_STEPS + 1]:
            buckets = edit_pieces.hash_grams(
                self.grams(batch_rows), width, _COUNTER_BITS
            )
            np.add.at(frequencies, buckets, np.float32(1))
        frequencies = np.minimum(frequencies, edit_pieces.MAX_GRAM_COST).astype(
            np.uint16
        )
        for batch_rows in row_batches:
            hashes = edit_pieces.hash_grams(self.grams(batch_rows), width, 63)
            lengths = self.lengths[batch_rows]
            counts = self.limits[batch_rows] + self.needed[batch_rows]
            costs = frequencies.take(hashes >> 63 - _COUNTER_BITS, mode="wrap")
            positions = edit_pieces.select_rare_gram_positions(
                costs, lengths, counts, width
            )
            segments = hashes.take(
                np.repeat(arrays.lengths_to_offsets(lengths)[:-1], counts) + positions
            )
            segments = segments >> 63 - self.bits
            posting_rows = np.repeat(batch_rows, counts)
            zones, last_zones = edit_pieces.segment_zones(positions, lengths, counts)
            while len(segments):
                yield edit_pieces.build_index_keys(segments, zones) << 32 | posting_rows
                remaining = np.flatnonzero(zones < last_zones)
                segments = segments.take(remaining)
                posting_rows = posting_rows.take(remaining)
                zones = zones.take(remaining) + 1
                last_zones = last_zones.take(remaining)

    def _put_leaders_first(self) -> None:
        """Put each long posting list's representative, the row sharing the most segments, first."""
        posting_rows = self.postings.holders
        hot_slots = []
        for start in range(0, len(self.postings.starts), _BATCH_WEIGHT):
            counts = (
                self.postings.ends[start : start + _BATCH_WEIGHT]
                - self.postings.starts[start : start + _BATCH_WEIGHT]
            )
            hot_slots += (start + np.flatnonzero(counts > _CROWD)).tolist()
        starts, counts = self.postings.spans(np.array(hot_slots, np.int64))
        self.loads = np.zeros(len(self.nodes), np.int64)
        for batch in _batch_by_weight(counts):
            sizes = counts[batch].astype(np.int64)
            np.add.at(
                self.loads,
                posting_rows[arrays.concat_ranges(starts[batch], sizes)],
                sizes.repeat(sizes),
            )
        self.loads = np.minimum(self.loads // (self.limits + 1), (1 << 31) - 1)
        for batch in _batch_by_weight(counts):
            positions = arrays.concat_ranges(starts[batch], counts[batch])
            ranked = self.loads[posting_rows[positions]] << 32 | positions
            heads = starts[batch]
            best = (
                np.maximum.reduceat(
                    ranked, arrays.lengths_to_offsets(counts[batch])[:-1]
                )
                & 0xFFFFFFFF
            )
            posting_rows[heads], posting_rows[best] = (
                posting_rows[best],
                posting_rows[heads],
            )

    def _candidates(
        self, lines: _SortedLines, dense_rows: list[int]
    ) -> Iterator[np.ndarray]:
        """Yield pairs that share enough segments, packed as ``probe_row << 32 | build_row``.

        Every occurrence of a segment in a probe row is counted, which can only add false positives.
        Rows that would scan too many postings this way are deferred.
        """
        # A line whose threshold allows editing every character has no segments to filter on.
        if len(wildcard_rows := np.flatnonzero(self.widths == 0)):
            yield from (row << 32 | wildcard_rows for row in range(len(lines.nodes)))
        posting_rows = self.postings.holders
        deferred_rows = []
        for rows in _batch_by_weight(lines.lengths) if self.longest else []:
            bounds, slots = self._lookups(lines, rows)
            starts, counts = self.postings.spans(slots)
            offsets = arrays.lengths_to_offsets(counts)
            should_defer = (
                np.diff(offsets[bounds]) > _CROWD_PER_CHARACTER * lines.lengths[rows]
            )
            if should_defer.any():
                deferred_rows += rows[should_defer].tolist()
                counts[np.repeat(should_defer, np.diff(bounds))] = 0
                offsets = arrays.lengths_to_offsets(counts)
            yield from self._count_holders(
                lines, rows, bounds, posting_rows, starts, offsets
            )
        yield from self._busy_candidates(
            lines, np.array(deferred_rows, np.int64), dense_rows
        )

    def _busy_candidates(
        self, lines: _SortedLines, deferred_rows: np.ndarray, dense_rows: list[int]
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs for ``deferred_rows``, counting each distinct segment once.

        Rows in a dense cluster are paired only with representatives at this stage, and are
        appended to ``dense_rows``.
        """
        posting_rows = self.postings.holders
        for batch in _batch_by_weight(lines.lengths[deferred_rows]):
            rows, slots = self._held_pieces(lines, deferred_rows[batch])
            starts, counts = self.postings.spans(slots)
            row_starts = np.flatnonzero(arrays.run_start_mask(rows))
            max_postings = _CROWD_PER_CHARACTER * lines.lengths[rows[row_starts]]
            if (is_dense := np.add.reduceat(counts, row_starts) > max_postings).any():
                dense_rows += rows[row_starts[is_dense]].tolist()
                dense_hits = arrays.concat_ranges(
                    row_starts[is_dense],
                    np.diff(row_starts, append=len(rows))[is_dense],
                )
                yield self._with_leaders(
                    rows[dense_hits],
                    posting_rows[starts[dense_hits]],
                    counts[dense_hits],
                )
                counts[dense_hits] = 0
            yield from self._frequent_holders(lines, rows, posting_rows, starts, counts)

    def _with_leaders(
        self, rows: np.ndarray, representatives: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        pairs = arrays.sorted_distinct((rows << 32 | representatives)[counts > _CROWD])
        return pairs[np.argsort((pairs >> 32 << 32) - self.loads[pairs & 0xFFFFFFFF])]

    def _crowd_candidates(
        self, lines: _SortedLines, dense_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield all candidates for ``dense_rows``. A large component's rows share one postings scan."""
        posting_rows = self.postings.holders
        for batch in _batch_by_weight(lines.lengths[dense_rows]):
            rows, slots = self._held_pieces(lines, dense_rows[batch])
            labels = self.labels[lines.anchors[rows]]
            is_pending = np.ones(len(rows), bool)
            for label in arrays.sorted_distinct(labels).tolist():
                if len(self.members.get(self.labels[label], ())) > _CROWD:
                    in_component = labels == label
                    is_pending &= ~in_component
                    external_postings = self._outsiders(
                        slots[in_component], self.labels[label]
                    )
                    yield from self._frequent_holders(
                        lines, rows[in_component], *external_postings
                    )
            spans = self.postings.spans(slots[is_pending])
            yield from self._frequent_holders(
                lines, rows[is_pending], posting_rows, *spans
            )

    def _lookups(
        self, lines: _SortedLines, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe the index with the q-grams of ``rows``; return per-row offsets and matching slots.

        Widths used only by shorter lines are skipped, since the shorter line of a pair is the probe.
        """
        grams = lines.grams(rows)
        lengths = lines.lengths[rows]
        zones = edit_pieces.gram_zones(lengths)
        hits = [
            self.postings.find(edit_pieces.hash_grams(grams, width, self.bits), zones)
            for width, max_length in self.longest.items()
            if max_length >= lengths[0]
        ]
        positions, slots = hits[0] if hits else np.empty((2, 0), np.int64)
        if len(hits) > 1:
            merged = np.concatenate(
                [positions << 32 | slots for positions, slots in hits]
            )
            merged.sort(kind="stable")
            positions, slots = merged >> 32, merged & 0xFFFFFFFF
        return np.searchsorted(positions, arrays.lengths_to_offsets(lengths)), slots

    def _held_pieces(
        self, lines: _SortedLines, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (row, slot) pairs for the indexed segments in ``rows``, sorted by row."""
        bounds, slots = self._lookups(lines, rows)
        pairs = arrays.sorted_distinct(np.repeat(rows << 32, np.diff(bounds)) | slots)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _outsiders(self, slots: np.ndarray, label: int) -> tuple[np.ndarray, ...]:
        """Return the postings outside component ``label``, with each slot's start and count in them."""
        slots, inverse = np.unique(slots, return_inverse=True)
        (starts, counts), external_rows = self.postings.spans(slots), []
        for batch in _batch_by_weight(counts):
            posting_rows = self.postings.holders[
                arrays.concat_ranges(starts[batch], counts[batch])
            ]
            is_external = self.labels[posting_rows] != label
            external_rows.append(posting_rows[is_external])
            counts[batch] = arrays.segment_sums(is_external, counts[batch])
        return (
            np.concatenate(external_rows),
            arrays.lengths_to_offsets(counts)[inverse],
            counts[inverse],
        )

    def _frequent_holders(
        self,
        lines: _SortedLines,
        rows: np.ndarray,
        posting_rows: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Pair each row with the build rows that occur often enough in its spans of ``posting_rows``."""
        bounds = np.append(np.flatnonzero(arrays.run_start_mask(rows)), len(rows))
        offsets = arrays.lengths_to_offsets(counts)
        return self._count_holders(
            lines, rows[bounds[:-1]], bounds, posting_rows, starts, offsets
        )

    def _count_holders(
        self,
        lines: _SortedLines,
        rows: np.ndarray,
        bounds: np.ndarray,
        posting_rows: np.ndarray,
        starts: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Apply the count filter to distinct ``rows`` and yield the packed pairs that pass.

        ``bounds`` delimits each row's posting lists, and ``offsets`` holds their cumulative sizes.
        """
        lag = self.fewest_needed - 1
        row_bits = len(self.nodes).bit_length()
        sizes = np.diff(offsets[bounds])
        # Cap the rows per batch so that pairs fit in 32 bits, which sort twice as fast as 64.
        for batch in _batch_by_weight(
            np.maximum(sizes, (_BATCH_WEIGHT << row_bits >> 32) + 1)
        ):
            first = bounds[batch[0]]
            last = bounds[batch[-1] + 1]
            batch_offsets = offsets[first : last + 1]
            positions = np.repeat(
                starts[first:last] - batch_offsets[:-1], np.diff(batch_offsets)
            )
            positions += np.arange(batch_offsets[0], batch_offsets[-1])
            pairs = posting_rows.take(positions, mode="wrap").view(np.uint32)
            pairs |= np.repeat(
                np.arange(len(batch), dtype=np.uint32) << row_bits, sizes[batch]
            )
            pairs.sort()
            pairs = pairs[lag:].compress(
                pairs[lag:] == pairs[: max(len(pairs) - lag, 0)]
            )
            run_starts = np.flatnonzero(arrays.run_start_mask(pairs))
            n_shared = np.diff(run_starts, append=len(pairs)) + lag
            pairs = pairs[run_starts]
            build_rows = pairs & (1 << row_bits) - 1
            pairs = (rows[batch][pairs >> row_bits] << 32 | build_rows)[
                n_shared >= self.needed[build_rows]
            ]
            yield pairs[pairs >> 32 < pairs & 0xFFFFFFFF] if lines is self else pairs

    def _verify_all(
        self, lines: _SortedLines, candidates: Iterator[np.ndarray]
    ) -> None:
        pending, size = [], 0
        for pairs in candidates:
            pending.append(pairs)
            size += len(pairs)
            if size >= _PAIR_BATCH_SIZE:
                self._verify(lines, np.concatenate(pending))
                pending, size = [], 0
        if pending:
            self._verify(lines, np.concatenate(pending))

    def _verify(self, lines: _SortedLines, pairs: np.ndarray) -> None:
        """Connect pairs within their edit threshold, checking more unconnected pairs each round."""
        pair_batches = np.split(
            pairs, range(_PAIR_BATCH_SIZE, len(pairs), _PAIR_BATCH_SIZE)
        )
        pairs = np.concatenate(
            [self._plausible(lines, batch_pairs) for batch_pairs in pair_batches]
        )
        max_per_row = 1
        while len(pairs):
            row_starts = np.flatnonzero(arrays.run_start_mask(pairs >> 32))
            is_selected = (
                arrays.concat_ranges(0, np.diff(row_starts, append=len(pairs)))
                < max_per_row
            )
            rows, build_rows = self._ends(lines, pairs[is_selected])
            for batch in _batch_by_weight(self.lengths[build_rows], BLOCK_BYTES):
                texts = self.texts.take(build_rows[batch]), lines.texts.take(
                    rows[batch]
                )
                matches = batch[
                    pairs_within_edits(*texts, self.limits[build_rows[batch]])
                ]
                for row, build_row in zip(
                    rows[matches].tolist(), build_rows[matches].tolist()
                ):
                    self._connect(lines, row, build_row)
            pairs = self._unconnected(lines, pairs[~is_selected])
            max_per_row = 4 * max_per_row

    def _ends(
        self, lines: _SortedLines, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack each pair into the shorter line's row in ``lines`` and the longer line's build row."""
        endpoints = pairs >> 32, pairs & 0xFFFFFFFF
        return (
            (np.minimum(*endpoints), np.maximum(*endpoints))
            if lines is self
            else endpoints
        )

    def _unconnected(self, lines: _SortedLines, pairs: np.ndarray) -> np.ndarray:
        return pairs[
            self.labels[pairs & 0xFFFFFFFF] != self.labels[lines.anchors[pairs >> 32]]
        ]

    def _plausible(self, lines: _SortedLines, pairs: np.ndarray) -> np.ndarray:
        """Return the unconnected pairs that pass the length, trigram and character histogram filters."""
        rows, build_rows = self._ends(lines, pairs)
        length_mask = (
            self.lengths[build_rows] - lines.lengths[rows] <= self.limits[build_rows]
        )
        pairs = self._unconnected(lines, pairs[length_mask])
        for summary_fn, lower_bound_fn in edit_pieces.LOWER_BOUNDS:
            if len(pairs):
                rows, build_rows = self._ends(lines, pairs)
                pair_summaries = self.summaries(
                    summary_fn, build_rows
                ), lines.summaries(summary_fn, rows)
                pairs = pairs[
                    lower_bound_fn(*pair_summaries) <= self.limits[build_rows]
                ]
        return pairs

    def _connect(self, lines: _SortedLines, row: int, build_row: int) -> None:
        if self.labels[build_row] == self.labels[lines.anchors[row]]:
            return
        self.links.append((lines.nodes[row], self.nodes[build_row]))
        if lines.anchors[row] < 0:
            lines.anchors[row] = build_row
            return
        pair_labels = self.labels[[build_row, lines.anchors[row]]].tolist()
        smaller, larger = sorted(
            (self.members.pop(label, [label]) for label in pair_labels), key=len
        )
        larger += smaller
        self.labels[smaller], self.members[larger[0]] = larger[0], larger


def _batch_by_weight(
    weights: np.ndarray, batch_weight: int = _BATCH_WEIGHT
) -> list[np.ndarray]:
    """Split the indices of ``weights`` into contiguous batches of roughly ``batch_weight`` each."""
    batch_ids = arrays.lengths_to_offsets(weights)[:-1] // batch_weight
    return np.split(
        np.arange(len(weights)), np.flatnonzero(arrays.run_start_mask(batch_ids))
    )[1:]
