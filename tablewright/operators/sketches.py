"""Low-cost screening of tables that are too large to compare or group row by row.

Each function scans its input once and shuffles only fixed-size summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.keys import row_hash
from tablewright.functions.sql import quote_identifier, quote_identifiers, text_literal
from tablewright.operators.columns import align_columns, widen_schema
from tablewright.operators.rows import union_all

# Both sketch types keep 2**n entries. Relative standard error is 0.4% for HLL and 0.3% for theta.
_HLL_SIZE = 16
_THETA_SIZE = 17

# Merge per-partition sketches in intermediate groups first to avoid a single-task bottleneck.
_MERGE_GROUP = "pmod(spark_partition_id(), 256) AS _group"


def screen_uniqueness(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact non-null and null counts and an approximate distinct count for each column.

    ``likely_repeats`` is true if the estimate is below 90% of the non-null count.
    """
    partial_aggs = [F.expr("count(*) AS n_rows")]
    stack_args = []
    for i, name in enumerate(columns):
        # Hash to support any data type and to count empty strings, which the sketch would skip.
        hash_sql = f"IF({quote_identifier(name)} IS NULL, NULL, xxhash64({quote_identifier(name)}))"
        partial_aggs += [
            F.expr(f"count({quote_identifier(name)}) AS n{i}"),
            F.expr(f"hll_sketch_agg({hash_sql}, {_HLL_SIZE}) AS sketch{i}"),
        ]
        stack_args += [
            text_literal(name),
            f"coalesce(sum(n{i}), 0)",
            f"coalesce(sum(n_rows - n{i}), 0)",
            f"hll_sketch_estimate(hll_union_agg(sketch{i}))",
        ]
    return (
        rows.selectExpr(_MERGE_GROUP, *quote_identifiers(columns))
        .groupBy("_group")
        .agg(*partial_aggs)
        .selectExpr(
            f"stack({len(columns)}, {', '.join(stack_args)})"
            " AS (column_name, n_values, n_nulls, approx_distinct)"
        )
        .withColumn("approx_distinct", F.least("approx_distinct", "n_values"))
        .withColumn("likely_repeats", F.expr("10 * approx_distinct < 9 * n_values"))
    )


def row_sketch(rows: DataFrame) -> DataFrame:
    """Return a single-row summary with ``n_rows`` and a theta ``sketch`` of the distinct rows."""
    partial_agg_sql = f"theta_sketch_agg(hash, {_THETA_SIZE}) AS sketch"
    final_agg_sql = f"theta_union_agg(sketch, {_THETA_SIZE}) AS sketch"
    return (
        rows.select(F.expr(_MERGE_GROUP), row_hash(rows.columns).alias("hash"))
        .groupBy("_group")
        .agg(F.expr("count(*) AS n_rows"), F.expr(partial_agg_sql))
        .selectExpr("coalesce(sum(n_rows), 0) AS n_rows", final_agg_sql)
    )


def estimate_drift(left: DataFrame, right: DataFrame) -> DataFrame:
    """Estimate the distinct row counts of the union and symmetric difference of two tables.

    Returns one row, which also includes exact row counts. Theta sketches retain the same smallest
    hashes on both sides, so they support set difference and identical tables give exactly zero.
    """
    summaries = _union_sides(*map(row_sketch, _align_schemas(left, right)))
    pivoted = summaries.agg(
        *_pivot_by_side("n_rows", "n_{}"), *_pivot_by_side("sketch", "{}_sketch")
    )
    return pivoted.selectExpr(
        "n_left",
        "n_right",
        f"theta_sketch_estimate(theta_union(left_sketch, right_sketch, {_THETA_SIZE}))"
        " AS approx_union",
        "theta_sketch_estimate(theta_difference(left_sketch, right_sketch))"
        " + theta_sketch_estimate(theta_difference(right_sketch, left_sketch)) AS approx_differing",
    )


def compute_fingerprints(rows: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and a compact, order-independent ``fingerprint`` for each group.

    Row hashes are summed rather than XORed, since XOR would cancel out pairs of duplicate rows.
    The collision probability is about 2**-64.
    """
    hash_sum = F.sum(row_hash(rows.columns).cast("decimal(28,0)"))
    return rows.groupBy(*quote_identifiers(group_by)).agg(
        F.count("*").alias("n_rows"),
        F.concat_ws(":", F.count("*"), hash_sum).alias("fingerprint"),
    )


def compare_fingerprints(
    left: DataFrame, right: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return both row counts, both fingerprints and a ``differs`` flag per group in either table."""
    summaries = _union_sides(
        *(compute_fingerprints(df, group_by) for df in _align_schemas(left, right))
    )
    return (
        summaries.groupBy(*quote_identifiers(group_by))
        .agg(
            *_pivot_by_side("n_rows", "n_{}"),
            *_pivot_by_side("fingerprint", "{}_fingerprint"),
        )
        .fillna(0, ["n_left", "n_right"])
        .withColumn("differs", F.expr("NOT (left_fingerprint <=> right_fingerprint)"))
    )


def _align_schemas(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align data types and column order so that equal rows produce equal hashes."""
    schema = widen_schema(left, right)
    return align_columns(left, schema), align_columns(right, schema)


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    sides = {"left": left, "right": right}
    return union_all(df.withColumn("_side", F.lit(side)) for side, df in sides.items())


def _pivot_by_side(column: str, alias_template: str) -> list[Column]:
    return [
        F.expr(
            f"max(IF(_side = '{side}', {column}, NULL)) AS {alias_template.format(side)}"
        )
        for side in ("left", "right")
    ]
