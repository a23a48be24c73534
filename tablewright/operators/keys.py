"""Audit keys for surrogate key collisions and for strings that are equal under a collation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.collation import IGNORE_CASE_AND_ACCENTS
from tablewright.functions.keys import surrogate_key
from tablewright.functions.sql import quote_identifier, quote_identifiers


def find_surrogate_key_collisions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``row_key`` shared by multiple distinct value combinations of ``columns``.

    Includes ``n_combinations`` and ``n_rows``. Rows are pre-aggregated so that each combination is
    hashed only once.
    """
    return (
        df.groupBy(*quote_identifiers(columns))
        .agg(F.expr("count(*) AS _rows"))
        .groupBy(surrogate_key(*columns).alias("row_key"))
        .agg(F.expr("count(*) AS n_combinations"), F.expr("sum(_rows) AS n_rows"))
        .where("n_combinations > 1")
    )


def group_by_collation(
    df: DataFrame,
    reference_df: DataFrame,
    column: str,
    collation: str = IGNORE_CASE_AND_ACCENTS,
) -> DataFrame:
    """Group the values of a string column that are equal under ``collation``.

    Returns each group's minimum value, ``n_spellings``, ``n_rows`` and ``listed_<column>``, the
    minimum matching value in ``reference_df``. ``df`` is pre-aggregated so that the slow collated
    comparison only runs on its distinct values.
    """
    quoted_col = quote_identifier(column)
    value_counts_df = df.groupBy(F.expr(f"{quoted_col} AS used")).agg(
        F.expr("count(*) AS n_rows")
    )
    return (
        value_counts_df.unionByName(
            reference_df.selectExpr(f"{quoted_col} AS listed"), allowMissingColumns=True
        )
        .groupBy(F.collate(F.coalesce("used", "listed"), collation).alias("_key"))
        .agg(
            F.expr(f"min(used) AS {quoted_col}"),
            F.expr("count(used) AS n_spellings"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(f"min(listed) AS {quote_identifier('listed_' + column)}"),
        )
        .where("n_spellings > 0")
        .drop("_key")
    )
