"""Query and audit SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.sql import (
    all_not_null_sql,
    quote_identifier,
    quote_identifiers,
)
from tablewright.functions.text import differing_columns
from tablewright.functions.times import epoch_micros, time_literal
from tablewright.operators.snapshots import SnapshotRun, Strategy

_COUNT_COLUMNS = (
    "n_versions",
    "n_open",
    "n_undated",
    "n_empty",
    "n_overlaps",
    "n_gaps",
)


def as_of(
    history_df: DataFrame, timestamps: Sequence[datetime], label_col: str = "as_of"
) -> DataFrame:
    """Return one row per version and timestamp at which it was valid, in a single scan."""
    as_of_col = quote_identifier(label_col)
    overlaps_range = (F.col("valid_from") <= time_literal(max(timestamps))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > time_literal(min(timestamps)))
    )
    return (
        history_df.where(overlaps_range)
        .withColumn(label_col, F.explode(F.array(*map(time_literal, timestamps))))
        .where(
            f"valid_from <= {as_of_col} AND (valid_to IS NULL OR valid_to > {as_of_col})"
        )
    )


def find_integrity_violations(
    history_df: DataFrame,
    key: Sequence[str],
    slice_width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return one row per key that lacks a contiguous history with exactly one open version.

    Reports the total, open, undated and empty version counts, plus the overlaps and gaps between
    consecutive versions. To avoid sorting all versions of a key in one task, versions are first
    compared within time slices. Each slice is then reduced to one row and compared with the next
    at its boundary.
    """
    key_cols = quote_identifiers(key)
    intervals_df = (
        history_df.where(all_not_null_sql(key_cols))
        .groupBy(
            *key_cols,
            "valid_from",
            F.expr("valid_to IS NULL AS is_open"),
            F.expr("IF(valid_from IS NULL, NULL, valid_to) AS valid_to"),
        )
        .agg(F.expr("count(*) AS n_versions"))
        .withColumn("micros", epoch_micros("valid_from"))
        .selectExpr(
            "*",
            f"micros DIV {slice_width // timedelta(microseconds=1)} AS slice",
            "IF(is_open, n_versions, 0) AS n_open",
            "IF(valid_from IS NULL, n_versions, 0) AS n_undated",
            "IF(valid_to <= valid_from, n_versions, 0) AS n_empty",
            # Duplicates of an interval count as consecutive versions.
            f"(n_versions - 1) * {_build_overlap_sql('valid_from')} AS n_overlaps",
            f"(n_versions - 1) * {_build_gap_sql('valid_from')} AS n_gaps",
        )
    )
    slices_df = _merge_adjacent_intervals(intervals_df, [*key_cols, "slice"])
    return (
        _merge_adjacent_intervals(slices_df, key_cols)
        .where("n_open != 1 OR n_undated + n_empty + n_overlaps + n_gaps > 0")
        .select(*key_cols, *_COUNT_COLUMNS)
    )


def _merge_adjacent_intervals(
    intervals_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's intervals into one, from first start to last end, and sum the counts."""
    window = Window.partitionBy(*group_cols).orderBy(
        "valid_from", F.asc_nulls_last("valid_to")
    )
    boundary_checks = {
        "n_overlaps": _build_overlap_sql("next_from"),
        "n_gaps": _build_gap_sql("next_from"),
    }
    return (
        intervals_df.withColumn("next_from", F.lead("valid_from").over(window))
        .groupBy(*group_cols)
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max(IF(next_from IS NULL, valid_to, NULL)) AS valid_to"),
            *(
                F.expr(f"sum({name} + {boundary_checks.get(name, 0)}) AS {name}")
                for name in _COUNT_COLUMNS
            ),
        )
    )


def _build_overlap_sql(next_start_col: str) -> str:
    not_null_sql = all_not_null_sql(["valid_from", next_start_col])
    return f"IF({not_null_sql} AND (valid_to IS NULL OR valid_to > {next_start_col}), 1, 0)"


def _build_gap_sql(next_start_col: str) -> str:
    return f"IF(valid_to < {next_start_col}, 1, 0)"


def find_undetected_changes(
    history_df: DataFrame,
    source_df: DataFrame,
    strategy: Strategy,
    columns: Sequence[str],
) -> DataFrame:
    """Return the open versions that a snapshot using ``strategy`` would leave stale.

    ``finding`` is 'vanished' if the key is missing from the source, or 'silent_change' if any of
    ``columns`` changed without the strategy detecting it. ``changed_columns`` lists those columns.
    """
    run = SnapshotRun.of(history_df, source_df, strategy)
    changed_columns = differing_columns("old", "new", columns)
    return (
        run.open_beside_source(found="_in_source")
        .withColumn("changed_columns", F.when(F.col("_in_source"), changed_columns))
        .where(f"NOT _in_source OR (changed_columns != '' AND NOT {run.changed})")
        .selectExpr(
            *(f"old.{name}" for name in quote_identifiers(history_df.columns)),
            "IF(_in_source, 'silent_change', 'vanished') AS finding",
            "changed_columns",
        )
    )
