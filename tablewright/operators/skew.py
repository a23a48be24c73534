"""Skew handling for joins and writes where one key, or null, accounts for many of the rows.

Join skew is mitigated in three ways. If the other side is small, Spark broadcasts it and the
skewed side is not shuffled. Otherwise, hot keys are detected by sampling and salted. Milder skew
is left to adaptive query execution (AQE). AQE alone is not enough: it measures compressed bytes,
so it misses hot keys whose rows are narrow or duplicated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import as_column, quote_identifier, quote_identifiers
from tablewright.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

_SAMPLE_FRACTION = 0.01
# A key is hot if its row count exceeds the average rows per task divided by this factor.
_PARTS_PER_TASK = 2
_MIN_HOT_KEY_SAMPLES = 10
# Predicate pushdown only works for short filters.
_KEYS_PER_FILTER = 64
# Skip sampling for inputs within this multiple of the broadcast threshold; one task can handle them.
_BROADCASTS_PER_TASK = 8


def skew_aware_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key``, mitigating skew in ``left``. Supports inner and all left join types."""
    left, right = salt_hot_keys(left, key, right, key)
    return hide_partitioning(
        left.join(right, [*key, SALT_COLUMN], how).drop(SALT_COLUMN), key
    )


def salt_hot_keys(
    left: DataFrame,
    left_key: Sequence[str],
    right: DataFrame,
    right_key: Sequence[str],
    can_broadcast: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join. Callers must include it in the join key.

    Hot keys get salts starting at 1, in proportion to their row counts, and all other keys get 0.
    Left rows are salted by partition ID, which is stable across task retries, and matching right
    rows are replicated for each salt. Sampling runs eagerly, but only affects how the work is
    distributed, never the join result.
    """
    right = hide_partitioning(right, right_key)
    hot_keys_by_salt_count = defaultdict(list)
    is_broadcast = can_broadcast and _fits_broadcast_threshold(right, 1)
    if not (is_broadcast or _fits_broadcast_threshold(left, _BROADCASTS_PER_TASK)):
        left_hash, right_hash = _build_join_key_hashes(left, left_key, right, right_key)
        for value, n_splits in _find_hot_keys(left, left_hash):
            hot_keys_by_salt_count[1 << (n_splits - 1).bit_length()].append(value)
    if not hot_keys_by_salt_count:
        return left.withColumn(SALT_COLUMN, F.lit(0)), right.withColumn(
            SALT_COLUMN, F.lit(0)
        )

    def get_salt_count(key_expr: Column) -> Column:
        return F.coalesce(
            *(
                F.when(key_expr.isin(values), n)
                for n, values in hot_keys_by_salt_count.items()
            )
        )

    left_salt = F.coalesce(
        1 + F.spark_partition_id() % get_salt_count(left_hash), F.lit(0)
    )
    right_salts = F.coalesce(
        F.sequence(F.lit(1), get_salt_count(right_hash)), F.array(F.lit(0))
    )
    salted_left = hide_partitioning(left, left_key).withColumn(SALT_COLUMN, left_salt)
    return salted_left, right.withColumn(SALT_COLUMN, F.explode(right_salts))


def build_hot_key_filter(stored_df: DataFrame, key: Sequence[str]) -> Column | None:
    """Build a pushdown filter for the hottest keys, if any. Key columns must be non-null."""
    if _fits_broadcast_threshold(stored_df, _BROADCASTS_PER_TASK):
        return None
    hot_keys = _find_hot_keys(stored_df, F.struct(*quote_identifiers(key)))[
        :_KEYS_PER_FILTER
    ]
    predicates = [
        reduce(and_, (as_column(name) == value[name] for name in key))
        for value, _ in hot_keys
    ]
    return reduce(or_, predicates) if predicates else None


def rebalance_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns`` for writing, evaluating the input only once.

    Spark uses shuffle statistics to split skewed partitions to a suitable size. Small inputs are
    still spread across tasks, because file creation dominates their write time.
    """
    if _fits_broadcast_threshold(df, 1):
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(parallelism, *quote_identifiers(columns))
    return df.hint("rebalance", *quote_identifiers(columns))


def hide_partitioning(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hide any existing partitioning on ``key`` from the planner without changing the data.

    Operators on the same key share a shuffle, and AQE does not split a skewed partition in a join
    that shares its shuffle with another operator. This forces a separate shuffle for the next one.
    """
    return df.withColumns(
        {
            name: F.expr(f"least({quote_identifier(name)}, {quote_identifier(name)})")
            for name in key
        }
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a file scan."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _fits_broadcast_threshold(df: DataFrame, multiplier: int) -> bool:
    """Check whether the estimated size is at most ``multiplier`` times the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= multiplier * threshold


def _build_join_key_hashes(
    left: DataFrame, left_key: Sequence[str], right: DataFrame, right_key: Sequence[str]
) -> list[Column]:
    """Build a non-null expression for each side that is equal whenever the join keys are equal.

    Keys are cast to their common types and hashed. Hashing ignores collations, so collated keys
    are wrapped in a struct instead.
    """
    common_schema = (
        left.select(*quote_identifiers(left_key))
        .union(right.select(*quote_identifiers(right_key)))
        .schema
    )
    combine = F.struct if "collate" in common_schema.simpleString() else F.xxhash64
    return [
        combine(
            *(
                as_column(name).cast(f.dataType).alias(f.name)
                for name, f in zip(key_cols, common_schema)
            )
        )
        for key_cols in (left_key, right_key)
    ]


def _find_hot_keys(df: DataFrame, key_expr: Column) -> list[tuple[Column, int]]:
    """Return hot keys as (constant expression, split count) pairs, most frequent first."""
    total_splits = _PARTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sample = df.select(key_expr.alias("value")).sample(_SAMPLE_FRACTION, seed=0)
    top_keys = (
        sample.rollup("value").count().orderBy(F.desc("count")).limit(total_splits)
    )
    counts = dict(top_keys.selectExpr("to_json(struct(value))", "count").collect())
    sample_size = counts.pop("{}", 0)
    return [
        (
            F.from_json(F.lit(key_json), sample.schema)["value"],
            math.ceil(total_splits * count / sample_size),
        )
        for key_json, count in counts.items()
        if count > max(sample_size / total_splits, _MIN_HOT_KEY_SAMPLES)
    ]
