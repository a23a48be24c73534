"""Incremental loading by high-water mark: select only rows newer than those in the target table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import as_column, quote_identifier
from tablewright.functions.values import to_lossless_string
from tablewright.operators.rows import create_report_df
from tablewright.operators.skew import skew_aware_join


@dataclass(frozen=True)
class HighWaterMark:
    """The maximum value of a column, held as a literal to allow predicate pushdown.

    Use ``value`` for reports and ``literal`` for expressions. Both are null if the column has no
    non-null values, in which case every row with a non-null value counts as new.
    """

    column: str
    value: object
    literal: Column

    @classmethod
    def of(cls, target: DataFrame, column: str) -> HighWaterMark:
        """Compute the watermark from the target table."""
        data_type = target.select(quote_identifier(column)).schema[0].dataType
        max_expr = F.max(as_column(column))
        value, value_str = target.agg(
            max_expr, to_lossless_string(max_expr, data_type)
        ).collect()[0]
        return cls(column, value, F.lit(value_str).cast(data_type))

    def is_later(self) -> Column:
        """Return a predicate for rows strictly after the watermark."""
        time_col = as_column(self.column)
        return time_col.isNotNull() if self.value is None else time_col > self.literal

    def is_within(self, lookback: timedelta) -> Column:
        """Return a predicate for rows at or after ``watermark - lookback``, to catch late data."""
        time_col = as_column(self.column)
        return (
            time_col.isNotNull()
            if self.value is None
            else time_col >= self.literal - F.lit(lookback)
        )


def find_full_refresh_drift(
    initial: DataFrame, feed: DataFrame, key: str, time: str, run: str
) -> DataFrame:
    """Find keys whose latest row is missed when ``feed`` is loaded incrementally by watermark.

    Returns the key, ``problem`` ('missing' or 'stale') and the key's latest time under each load
    mode, as ``incremental_<time>`` and ``full_<time>``. Loads are not replayed: a run's watermark
    is the maximum time of all prior runs, so a running maximum over one row per run determines
    which rows would be loaded.
    """
    select_exprs = [
        f"{quote_identifier(key)} AS key",
        f"{quote_identifier(time)} AS time",
    ]
    initial_rows = initial.selectExpr(*select_exprs)
    feed_rows = feed.selectExpr(*select_exprs, f"{quote_identifier(run)} AS run")
    watermarks = _compute_prior_watermarks(
        feed_rows.unionByName(initial_rows, allowMissingColumns=True)
    )
    flagged_rows = skew_aware_join(feed_rows, watermarks, ["run"], "inner").selectExpr(
        "key", "time", "time IS NOT NULL AND (mark IS NULL OR time > mark) AS loaded"
    )
    return (
        flagged_rows.unionByName(initial_rows.withColumn("loaded", F.lit(True)))
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("bool_or(loaded) AS present"),
            F.expr("max(IF(loaded, time, NULL)) AS loaded_time"),
            F.expr("max(time) AS latest_time"),
        )
        .where("NOT (present AND loaded_time <=> latest_time)")
        .selectExpr(
            f"key AS {quote_identifier(key)}",
            "IF(present, 'stale', 'missing') AS problem",
            f"loaded_time AS {quote_identifier('incremental_' + time)}",
            f"latest_time AS {quote_identifier('full_' + time)}",
        )
    )


def _compute_prior_watermarks(df: DataFrame) -> DataFrame:
    """For each ``run``, return the maximum ``time`` of all prior runs. The null run sorts first."""
    max_time_per_run = df.groupBy("run").agg(F.expr("max(time) AS mark"))
    watermarks, watermark = [], None
    for row in (
        max_time_per_run.toArrow().sort_by("run", null_placement="at_start").to_pylist()
    ):
        watermarks.append((row["run"], watermark))
        watermark = max(
            (time for time in (watermark, row["mark"]) if time is not None),
            default=None,
        )
    return create_report_df(
        df.sparkSession, watermarks, max_time_per_run.schema.toDDL()
    )
