"""Read records from CSV files of any size, including quoted fields that contain line breaks.

Files are read as lines, with the parallelism of Spark's text reader. A line that ends inside
quotes is then merged with the following lines, provided that they form a well-formed record.
Otherwise it becomes a single malformed record and does not affect any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.csv_text import ends_inside_quotes, is_well_quoted
from tablewright.scratch import ScratchDir


def read_records(path: str, scratch: ScratchDir) -> DataFrame:
    """Read the UTF-8 files under ``path`` into ``file``, ``record_no`` and ``record_text``.

    ``record_no`` is the zero-based number of the record's first line. Blank lines count as records.
    """
    lines = _read_numbered_lines(path, scratch)
    multiline_index = scratch.materialize(_number_multiline_records(lines, scratch))
    single_lines = lines.join(multiline_index, ["file", "line_no"], "left_anti").select(
        "file", "line_no", "line"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    grouped_lines = lines.join(multiline_index, ["file", "line_no"]).groupBy(
        "file", "record_no"
    )
    records = grouped_lines.agg(F.array_join(sorted_lines, "\n").alias("line")).union(
        single_lines
    )
    return records.select(
        "file", "record_no", _strip_carriage_return(F.col("line")).alias("record_text")
    )


def _read_numbered_lines(path: str, scratch: ScratchDir) -> DataFrame:
    """Read lines and number them per file, offsetting per-split IDs by cumulative line counts."""
    lines = scratch.materialize(
        scratch.spark.read.text(
            path, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )
    split_stats = lines.groupBy("file", "split").agg(
        F.count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    running_count = F.sum("n_lines").over(Window.partitionBy("file").orderBy("split"))
    offsets = scratch.materialize(
        split_stats.withColumn("shift", running_count - 1 - F.col("last"))
    )
    lines_with_offsets = lines.join(offsets, ["file", "split"])
    return lines_with_offsets.selectExpr(
        "file", "split", "serial + shift AS line_no", "line"
    )


def _number_multiline_records(lines: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each line of a multiline record to ``record_no``, the number of its first line.

    Opening and closing lines are paired within each split. Records that cross split boundaries
    are resolved with a per-file sort of just one row per split.
    """
    continuation = F.concat(F.lit('"'), "line")
    # Skip lines that would leave an open quoted field open, since they cannot end a record.
    boundaries = lines.where(
        F.col("line").contains('"') & ~ends_inside_quotes(continuation)
    ).select(
        "file",
        "split",
        "line_no",
        ends_inside_quotes(F.col("line")).alias("opens"),
        is_well_quoted(_strip_carriage_return(continuation)).alias("closes"),
    )
    split_window = Window.partitionBy("file", "split").orderBy("line_no")
    breaks_chain = ~(F.col("opens") & F.col("next.closes"))
    candidates = scratch.materialize(
        boundaries.withColumn(
            "decides", F.lag("opens", default=True).over(split_window)
        )
        .where("opens OR decides")
        .withColumn("next", F.lead(F.struct("line_no", "closes")).over(split_window))
        .withColumn("place", F.row_number().over(split_window))
        .withColumn(
            "chain_start",
            F.max(F.when(breaks_chain, F.col("place"))).over(split_window),
        )
    )
    # A line that closes one record cannot open the next, so take every other candidate in a chain.
    return (
        candidates.join(_resolve_split_boundaries(candidates), ["file", "split"])
        .withColumn("last", F.coalesce("next", "following"))
        .where(
            "opens AND last.closes AND (place - coalesce(chain_start, earlier_start)) % 2 = 1"
        )
        .selectExpr(
            "file",
            "line_no AS record_no",
            "explode(sequence(line_no, last.line_no)) AS line_no",
        )
    )


def _resolve_split_boundaries(candidates: DataFrame) -> DataFrame:
    """Return each split's ``following`` candidate and the start of the chain continuing into it.

    That start, ``earlier_start``, is relative to the split's own row numbers, so it is 0 or less.
    """
    split_stats = candidates.groupBy("file", "split").agg(
        F.count("*").alias("size"),
        F.min(F.struct("line_no", "closes")).alias("first"),
        F.max("chain_start").alias("chain_start"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("before")
    last_start = F.when(F.col("following.closes"), F.col("chain_start")).otherwise(
        F.col("size")
    )
    earlier_start = (
        F.coalesce(F.max(offset + last_start).over(preceding_window), F.lit(0)) - offset
    )
    return (
        split_stats.withColumn("following", F.lead("first").over(file_window))
        .withColumn("before", F.sum("size").over(file_window) - F.col("size"))
        .select("file", "split", "following", earlier_start.alias("earlier_start"))
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
