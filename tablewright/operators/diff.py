"""Compute exact differences between two tables.

By default, rows are compared with SQL ``=``. A row with a null in a compared column never matches,
even against an identical row, and a single match covers all duplicates of a row. Strict comparison
uses multiset semantics instead: equality is null-safe and duplicates are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.collation import IGNORE_CASE_AND_ACCENTS, collated_key
from tablewright.functions.sql import (
    all_not_null_sql,
    join_identifiers,
    quote_identifiers,
    text_literal,
)
from tablewright.functions.text import differing_columns
from tablewright.operators.joins import flag_matches, matching, not_matching
from tablewright.operators.rows import repeat_rows, union_all
from tablewright.operators.skew import hide_partitioning
from tablewright.scratch import materialize


def find_missing_rows(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Return the compared columns of left rows with no match in ``right``, keeping duplicates."""
    projected_df = left.select(*quote_identifiers(columns or left.columns))
    return not_matching(
        projected_df, right, collated_key(projected_df, projected_df.columns, collation)
    )


def symmetric_difference(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str] | None = None,
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Like ``find_missing_rows`` in both directions, labeled by ``side``. Scans each table once."""
    quoted_cols = quote_identifiers(columns or left.columns)
    left_label, right_label = map(text_literal, sides)
    unmatched_df = (
        _count_rows_per_side(_union_sides(left, right, quoted_cols), quoted_cols)
        .where(f"n_left = 0 OR n_right = 0 OR NOT {all_not_null_sql(quoted_cols)}")
        .selectExpr(
            f"stack(2, {left_label}, n_left, {right_label}, n_right) AS (side, _n)",
            *quoted_cols,
        )
        .where("_n > 0")
    )
    return repeat_rows(unmatched_df, "_n")


def diff_summary(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row: ``row_count_difference`` (left - right) and ``num_mismatched`` (both sides)."""
    quoted_cols = quote_identifiers(columns or left.columns)
    combined_df = _union_sides(left, right, quoted_cols)
    if strict:
        mismatch_count_sql = "abs(n_left - n_right)"
    else:
        # A row containing a null is always a mismatch. Nulling out all its columns lets partial
        # aggregation collapse such rows into one group before the shuffle.
        not_null_sql = all_not_null_sql(quoted_cols)
        combined_df = combined_df.selectExpr(
            "_is_left", *(f"IF({not_null_sql}, {c}, NULL) AS {c}" for c in quoted_cols)
        )
        mismatch_count_sql = (
            f"IF({not_null_sql} AND n_left > 0 AND n_right > 0, 0, n_left + n_right)"
        )
    return _count_rows_per_side(combined_df, quoted_cols).selectExpr(
        "coalesce(sum(n_left - n_right), 0) AS row_count_difference",
        f"coalesce(sum({mismatch_count_sql}), 0) AS num_mismatched",
    )


def multiset_difference(
    left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each distinct row whose occurrence counts, ``n_left`` and ``n_right``, differ."""
    quoted_cols = quote_identifiers(columns or left.columns)
    return _count_rows_per_side(
        _union_sides(left, right, quoted_cols), quoted_cols
    ).where("n_left != n_right")


def diff_by_key(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per non-null key that differs, with ``n_left`` and ``n_right``.

    ``difference`` is 'missing' for left-only keys, 'extra' for right-only keys, 'repeated' for
    keys duplicated on either side, and otherwise 'changed', with details in ``changed_columns``.
    """
    key_cols = quote_identifiers(key)
    value_cols = [
        name for name in left.columns if name.lower() not in map(str.lower, key)
    ]
    struct_sql = f"struct({join_identifiers(value_cols)})"
    return (
        _union_sides(left, right, quote_identifiers(left.columns))
        .where(all_not_null_sql(key_cols))
        .groupBy(*key_cols)
        .agg(
            *_build_side_count_exprs(),
            F.expr(f"any_value(IF(_is_left, {struct_sql}, NULL), true) AS _left"),
            F.expr(f"any_value(IF(_is_left, NULL, {struct_sql}), true) AS _right"),
        )
        .withColumn("_changed", differing_columns("_left", "_right", value_cols))
        .selectExpr(
            *key_cols,
            "CASE WHEN n_right = 0 THEN 'missing' WHEN n_left = 0 THEN 'extra'"
            " WHEN n_left > 1 OR n_right > 1 THEN 'repeated'"
            " WHEN _changed != '' THEN 'changed' END AS difference",
            "n_left",
            "n_right",
            "IF(n_left = 1 AND n_right = 1, _changed, NULL) AS changed_columns",
        )
        .where("difference IS NOT NULL")
    )


def find_collation_differences(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    collation: str = IGNORE_CASE_AND_ACCENTS,
) -> DataFrame:
    """Run ``find_missing_rows`` and flag rows matching under ``collation`` as ``spelling_only``."""
    missing_df = materialize(find_missing_rows(left, right, columns))
    # Collated comparisons are slow, so pre-filter the right side on the non-string columns.
    if non_string_cols := [
        name for name, dtype in missing_df.dtypes if not dtype.startswith("string")
    ]:
        right = hide_partitioning(
            matching(right, missing_df, non_string_cols), non_string_cols
        )
    join_key = collated_key(missing_df, columns, collation)
    return flag_matches(missing_df, right, join_key, flag="spelling_only")


def find_keys_to_repair(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys, including null keys, whose source and target rows differ as multisets.

    ``rows_deleted`` is the key's row count in the target, and ``rows_inserted`` in the source.
    """
    quoted_cols = quote_identifiers(source_df.columns)
    return (
        _count_rows_per_side(
            _union_sides(source_df, target_df, quoted_cols), quoted_cols
        )
        .groupBy(*quote_identifiers(key))
        .agg(
            F.expr("sum(n_right) AS rows_deleted"),
            F.expr("sum(n_left) AS rows_inserted"),
            F.expr("bool_or(n_left != n_right) AS _differs"),
        )
        .where("_differs")
        .drop("_differs")
    )


def replace_keys(
    source_df: DataFrame, target_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Replace target rows with source rows for the keys in ``keys_df``, using null-safe matching."""
    unchanged_df = not_matching(target_df, keys_df, keys_df.columns, null_safe=True)
    return unchanged_df.unionByName(
        matching(source_df, keys_df, keys_df.columns, null_safe=True)
    )


def _union_sides(
    left: DataFrame, right: DataFrame, quoted_cols: Sequence[str]
) -> DataFrame:
    return union_all(
        df.selectExpr(*quoted_cols, f"{is_left} AS _is_left")
        for df, is_left in ((left, True), (right, False))
    )


def _count_rows_per_side(
    combined_df: DataFrame, quoted_cols: Sequence[str]
) -> DataFrame:
    return combined_df.groupBy(*quoted_cols).agg(*_build_side_count_exprs())


def _build_side_count_exprs() -> tuple[Column, Column]:
    return F.expr("count_if(_is_left) AS n_left"), F.expr(
        "count_if(NOT _is_left) AS n_right"
    )
