"""Range tests whose thresholds are learned from a trusted table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import (
    all_not_null_sql,
    quote_identifier,
    quote_identifiers,
)
from tablewright.operators.skew import skew_aware_join


def fit_ranges(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    tail_fraction: float = 0.0125,
    min_values: int = 50,
) -> DataFrame:
    """Compute ``n_train`` and the ``low`` and ``high`` bounds for each group with enough values.

    Each bound is an observed value that excludes about ``tail_fraction`` of the values. The
    quantile sketch has a bounded size and a rank error of at most ``tail_fraction / 10``.
    """
    value_col = quote_identifier(column)
    bounds_sql = f"percentile_approx({value_col}, array({tail_fraction}, {1 - tail_fraction}), {round(10 / tail_fraction)}) AS ends"
    return (
        df.where(all_not_null_sql([*quote_identifiers(group_by), value_col]))
        .groupBy(*quote_identifiers(group_by))
        .agg(F.expr("count(*) AS n_train"), F.expr(bounds_sql))
        .where(f"n_train >= {min_values}")
        .selectExpr(
            *quote_identifiers(group_by), "n_train", "ends[0] AS low", "ends[1] AS high"
        )
    )


def count_range_violations(
    df: DataFrame, ranges: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return each range with its ``n_tested`` and ``failures`` counts. Bounds are inclusive."""
    value_col = quote_identifier(column)
    group_cols = list(group_by)
    violation_counts = (
        skew_aware_join(
            df.select(*quote_identifiers(group_cols), value_col),
            ranges,
            group_cols,
            "inner",
        )
        .groupBy(*quote_identifiers(group_cols))
        .agg(
            F.expr(f"count({value_col}) AS n_tested"),
            F.expr(f"count_if({value_col} NOT BETWEEN low AND high) AS failures"),
        )
    )
    return ranges.join(violation_counts, group_cols, "left").fillna(
        0, ["n_tested", "failures"]
    )
