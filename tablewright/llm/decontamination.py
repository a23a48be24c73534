"""Find benchmark text in a corpus by a prefix-filtered set join, in built-in functions alone.

A benchmark window is a set of shingles at known offsets. A document that contains the window
contains every one of them, so the prefix that is necessary for containment is a single shingle,
and ordering by rarity in the corpus makes it the one that brings the fewest candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import bind, select_keyed_texts, extract_normalised_words
from tablewright.operators.rows import union_all
from tablewright.scratch import ScratchDir, materialize

_DOCUMENT_KEY = ("doc_id", "text_key")
_BYTES_PER_VALUE = 24
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Where each text repeats ``window`` consecutive words of a ``benchmark`` item.

    An item (``item_id``, ``text``) of fewer words, but not none, is one window. Words are those of
    :func:`plain_words`. The benchmark's windows are broadcast in blocks of about ``block_bytes``
    and the corpus is scanned twice for each, so no text is shuffled. Neither that size nor the
    ``shingle`` width affects the result.

    Returns one row per input row: ``doc_id``, the text's hash ``text_key``, ``n_words``, the merged
    ``spans`` of hit words with exclusive ends, their total ``n_hit``, and the ``item_ids`` as
    sorted strings. A null text, on either side, has no words. Items that repeat an id are one item,
    and one with a null id marks words without being listed. Null and repeated document ids pass
    through, long texts are searched whole, and either table may be empty.
    """
    if min(window, shingle) < 1:
        raise ValueError("window and shingle must be positive")
    worded = select_keyed_texts(docs).select(
        *_DOCUMENT_KEY, extract_normalised_words("text").alias("words")
    )
    with ScratchDir(docs.sparkSession) as scratch:
        windows = scratch.materialize(_build_benchmark_windows(benchmark, window))
        values = F.concat("phrase", "item_ids")
        size, widths = windows.agg(
            F.sum(
                F.octet_length(F.concat_ws("", values))
                + _BYTES_PER_VALUE * F.size(values)
            ),
            F.collect_set(F.least(F.size("phrase"), F.lit(shingle))),
        ).first()
        places = _explode_shingles(worded, sorted(widths) or [shingle])
        blocks = (size or 0) // block_bytes + 1
        block = F.pmod(F.xxhash64("phrase"), F.lit(blocks))
        indexes = (
            scratch.materialize(
                _build_prefix_index(windows.where(block == number), places, shingle)
            )
            for number in range(blocks)
        )
        found = [
            scratch.materialize(_find_window_matches(places, index))
            for index in indexes
        ]
        return materialize(_summarise_matches(union_all(found)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows, with all their columns, in whose text :func:`find_contamination` finds nothing."""
    leaks = find_contamination(docs, benchmark, window).where("n_hit > 0")
    same_id = docs["doc_id"].eqNullSafe(leaks["doc_id"])
    return docs.join(
        leaks, same_id & (F.xxhash64(docs["text"]) == leaks["text_key"]), "left_anti"
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window as a ``phrase`` of words, with the ``item_ids`` that have it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_normalised_words("text").alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), window).alias("phrase"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _hash_shingle(words: str, position: Column, width: Column, widest: int) -> Column:
    """A hash of ``width`` words. The hash skips the nulls that stand for the others."""
    return F.xxhash64(
        *(F.when(width > n, F.get(words, position + n)) for n in range(widest))
    )


def _explode_shingles(worded: DataFrame, widths: Sequence[int]) -> DataFrame:
    """The ``shingle`` of each width at each ``position``.

    Every text also has one ``marker`` row. These rows never leave the task that makes them.
    """
    steps = F.sequence(F.lit(0), F.size("words") * len(widths))
    position = F.expr(f"int(step div {len(widths)})")
    width = F.lit(widths)[F.col("step") % len(widths)]
    return worded.withColumn("step", F.explode(steps)).withColumns(
        {
            "position": position,
            "marker": position == F.size("words"),
            "shingle": _hash_shingle("words", position, width, max(widths)),
        }
    )


def _build_prefix_index(
    windows: DataFrame, places: DataFrame, shingle: int
) -> DataFrame:
    """Each window with its ``shingle`` that is rarest in the corpus, and that one's ``offset``."""
    width = F.least(F.size("phrase"), F.lit(shingle))
    offsets = F.sequence(F.lit(0), F.size("phrase") - width)
    postings = windows.withColumn("offset", F.explode(offsets))
    postings = postings.withColumn(
        "shingle", _hash_shingle("phrase", F.col("offset"), width, shingle)
    )
    wanted = F.broadcast(postings.select("shingle").distinct())
    frequencies = places.join(wanted, "shingle", "left_semi").groupBy("shingle").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset"))
    return (
        postings.join(frequencies, "shingle", "left")
        .groupBy("phrase", "item_ids")
        .agg(rarest["shingle"].alias("shingle"), rarest["offset"].alias("offset"))
    )


def _find_window_matches(places: DataFrame, index: DataFrame) -> DataFrame:
    """Per document: its ``copies``, its ``n_words`` and the spans and items of verified windows."""
    start = F.col("position") - F.col("offset")
    length = F.size("phrase")
    within_bounds = (start >= 0) & (start + length <= F.size("words"))
    contained = F.when(
        within_bounds, F.slice("words", start + 1, length) == F.col("phrase")
    )
    prefixes = F.broadcast(index.withColumnRenamed("shingle", "prefix"))
    hit = F.col("prefix").isNotNull()
    span = F.struct(start.alias("start"), (start + length).alias("end"))
    # A generator keeps the words, which are as long as the text, out of the aggregation.
    facts = F.struct(F.size("words").alias("n_words"), F.when(hit, span).alias("span"))
    return (
        places.join(prefixes, (F.col("shingle") == F.col("prefix")) & contained, "left")
        .where(F.col("marker") | hit)
        .select(*_DOCUMENT_KEY, "marker", "item_ids", F.inline(F.array(facts)))
        .groupBy(*_DOCUMENT_KEY, "n_words")
        .agg(
            F.count_if("marker").alias("copies"),
            F.collect_set("span").alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        )
    )


def _summarise_matches(found: DataFrame) -> DataFrame:
    per_document = found.groupBy(*_DOCUMENT_KEY, "n_words").agg(
        F.sequence(F.lit(1), F.max("copies")).alias("copies"),
        _merge_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return per_document.withColumn("copy", F.explode("copies")).select(
        *_DOCUMENT_KEY,
        F.col("n_words").cast("long"),
        n_hit.cast("long").alias("n_hit"),
        "item_ids",
        "spans",
    )


def _merge_spans(spans: Column) -> Column:
    """The maximal runs of the positions that any of the spans covers."""
    covered = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )

    def runs(hit: Column) -> Column:
        firsts = F.filter(hit, lambda at, n: ~F.get(hit, n - 1).eqNullSafe(at - 1))
        lasts = F.filter(hit, lambda at, n: ~F.get(hit, n + 1).eqNullSafe(at + 1))
        return F.zip_with(
            firsts, lasts, lambda first, last: F.struct(first, last + 1)
        ).cast(_SPANS_TYPE)

    return bind(F.sort_array(F.array_distinct(covered)), runs)
