"""Semi, anti and existence joins against a lookup table.

The lookup side is first deduplicated by key using partial aggregation, so it is never skewed. The
left side may be skewed, which ``operators.skew`` handles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.keys import Key, normalize_key
from tablewright.functions.sql import all_not_null_sql, as_expression, quote_identifiers
from tablewright.operators.rows import union_all
from tablewright.operators.skew import (
    SALT_COLUMN,
    build_hot_key_filter,
    salt_hot_keys,
    hide_partitioning,
)

# Lets Spark skip the shuffle when both sides are partitioned by a subset of the join keys.
SUBSET_KEY_JOIN_CONF = "spark.sql.requireAllClusterKeysForCoPartition", "false"


def matching(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    lookup_key: Key = None,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df`` (left semi join).

    A key containing a null never matches unless ``null_safe`` is set. Pass ``lookup_key`` if
    ``lookup_df`` uses a different join key.
    """
    return _look_up(df, lookup_df, key, lookup_key, "left_semi", null_safe)


def not_matching(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    lookup_key: Key = None,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return the rows that ``matching`` excludes (left anti join)."""
    return _look_up(df, lookup_df, key, lookup_key, "left_anti", null_safe)


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, key: Key, lookup_key: Key = None, *, flag: str
) -> DataFrame:
    """Add a boolean column ``flag`` marking keys found in ``lookup_df``, without duplicating rows."""
    joined_df = _look_up(df, lookup_df, key, lookup_key, "left", null_safe=False)
    return joined_df.withColumn(flag, F.expr("_found IS NOT NULL")).drop("_found")


def flag_bucketed_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    bucket_by: Sequence[str],
    buckets: int,
    *,
    flag: str,
) -> DataFrame:
    """Like ``flag_matches``, for a scan of a table bucketed by some or all of the join keys.

    If the query is planned with ``SUBSET_KEY_JOIN_CONF``, only the lookup keys are shuffled, to
    match the bucketing. Null and hot keys would each skew their bucket's single task, so they are
    read in a separate non-bucketed scan with regular input splits. Null keys skip the join.
    """
    has_key = F.expr(all_not_null_sql(quote_identifiers(bucket_by)))
    keyed_df = df.where(has_key)
    result_dfs = [df.where(~has_key).withColumn(flag, F.lit(False))]
    if (is_hot := build_hot_key_filter(keyed_df, bucket_by)) is not None:
        hot_df = hide_partitioning(keyed_df.where(is_hot), bucket_by)
        result_dfs.append(flag_matches(hot_df, lookup_df.where(is_hot), key, flag=flag))
        keyed_df = keyed_df.where(~is_hot)
        lookup_df = lookup_df.where(~is_hot)
    non_bucket_keys = [
        part
        for part in normalize_key(key)
        if not isinstance(part, str) or part not in bucket_by
    ]
    left_keys = _build_key_columns(keyed_df, [*bucket_by, *non_bucket_keys], "_key")
    right_keys = _build_key_columns(lookup_df, [*bucket_by, *non_bucket_keys], "_other")
    keys_df = (
        lookup_df.withColumns(right_keys)
        .where(all_not_null_sql(right_keys))
        .select(*right_keys)
    )
    keys_df = _deduplicate_keys(
        keys_df.repartition(buckets, *list(right_keys)[: len(bucket_by)]), right_keys
    )
    join_condition = F.expr(
        " AND ".join(_build_join_conditions(left_keys, "=", keys_df, right_keys))
    )
    joined_df = (
        keyed_df.withColumns(left_keys)
        .hint("merge")
        .join(keys_df, join_condition, "left")
    )
    flagged_df = joined_df.withColumn(flag, F.expr("_found IS NOT NULL")).drop(
        "_found", *left_keys, *right_keys
    )
    return union_all([flagged_df, *result_dfs])


def _look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    lookup_key: Key,
    how: str,
    null_safe: bool,
) -> DataFrame:
    left_keys = _build_key_columns(df, key, "_key")
    right_keys = _build_key_columns(
        lookup_df, key if lookup_key is None else lookup_key, "_other"
    )
    keys_df = lookup_df.withColumns(right_keys)
    keys_df = _deduplicate_keys(
        keys_df if null_safe else keys_df.where(all_not_null_sql(right_keys)),
        right_keys,
    )
    key_conditions = _build_join_conditions(
        left_keys, "<=>" if null_safe else "=", keys_df, right_keys
    )
    join_condition = F.expr(
        " AND ".join([*key_conditions, f"{SALT_COLUMN} = _other_salt"])
    )
    salted_df, keys_df = salt_hot_keys(
        df.withColumns(left_keys), list(left_keys), keys_df, list(right_keys)
    )
    joined_df = salted_df.join(
        keys_df.withColumnRenamed(SALT_COLUMN, "_other_salt"), join_condition, how
    )
    return joined_df.drop(*left_keys, *right_keys, SALT_COLUMN, "_other_salt")


def _deduplicate_keys(keys_df: DataFrame, key_cols: Iterable[str]) -> DataFrame:
    return keys_df.groupBy(*key_cols).agg(F.expr("true AS _found"))


def _build_join_conditions(
    left_keys: Iterable[str],
    operator: str,
    keys_df: DataFrame,
    right_keys: Iterable[str],
) -> list[str]:
    return [
        f"{a}{_build_collate_clause(keys_df, b)} {operator} {b}"
        for a, b in zip(left_keys, right_keys, strict=True)
    ]


def _build_key_columns(df: DataFrame, key: Key, prefix: str) -> dict[str, Column]:
    key_parts = normalize_key(key)
    if not key_parts:
        raise ValueError("a lookup needs a key")
    return {
        f"{prefix}{index}": as_expression(df, part)
        for index, part in enumerate(key_parts)
    }


def _build_collate_clause(df: DataFrame, name: str) -> str:
    """Return an explicit ``COLLATE`` clause for a collated column, or an empty string.

    Joining two collated columns without it makes Spark rebuild the sort key for every comparison.
    """
    data_type = df.schema[name].dataType
    is_collated = isinstance(data_type, StringType) and data_type != StringType()
    return f" COLLATE {data_type.collation}" if is_collated else ""
