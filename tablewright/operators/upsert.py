"""Upsert a batch into a target table using delete+insert semantics.

Rows are replaced by key, not merged. Every target row whose key occurs in the batch is deleted, and
every batch row is inserted, including duplicates. A non-unique key, such as a date, therefore
replaces all rows with that value. A key with a null component never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.keys import Key, normalize_key
from tablewright.functions.sql import join_identifiers, quote_identifiers
from tablewright.operators.joins import flag_matches, matching, not_matching
from tablewright.operators.rows import get_latest_per_key
from tablewright.operators.skew import hide_partitioning

ACTION_COLUMN = "_effect"
DELETED, KEPT, INSERTED, UPDATED = -1, 0, 1, 2


def get_unaffected_rows(target: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Return the target rows with no match in the batch, or all of them if there is no key."""
    return not_matching(target, batch, key) if normalize_key(key) else target


def upsert(target: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Upsert ``batch`` into ``target``, or append it if there is no key. Columns must match."""
    return get_unaffected_rows(target, batch, key).unionByName(batch)


def label_upsert_actions(target: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Return all target and batch rows with their upsert action in ``ACTION_COLUMN``."""
    if normalize_key(key):
        return label_actions_from_matches(
            flag_matches(target, batch, key, flag=ACTION_COLUMN), batch
        )
    return label_actions_from_matches(
        target.withColumn(ACTION_COLUMN, F.lit(False)), batch
    )


def label_actions_from_matches(
    flagged_target: DataFrame, batch: DataFrame
) -> DataFrame:
    """Like ``label_upsert_actions``, for target rows with a key match flag in ``ACTION_COLUMN``."""
    target = flagged_target.withColumn(
        ACTION_COLUMN, F.expr(f"IF({ACTION_COLUMN}, {DELETED}, {KEPT})")
    )
    return target.unionByName(batch.withColumn(ACTION_COLUMN, F.lit(INSERTED)))


def apply_actions(df: DataFrame) -> DataFrame:
    """Filter out rows labeled ``DELETED`` and drop ``ACTION_COLUMN``, if it is present."""
    return (
        df.where(f"{ACTION_COLUMN} != {DELETED}").drop(ACTION_COLUMN)
        if ACTION_COLUMN in df.columns
        else df
    )


def filter_newer_rows(
    target: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest batch row per key, if newer by ``order_by`` than all matching target rows.

    Upserting only these rows makes loads idempotent and independent of batch order. Only the key
    and ordering columns are read from the target.
    """
    sort_key = f"struct({join_identifiers(order_by)})"
    matched = matching(
        target.select(*quote_identifiers(dict.fromkeys([*key, *order_by]))), batch, key
    )
    max_sort_key = F.expr(f"max({sort_key}) AS _reached")
    watermarks = (
        hide_partitioning(matched, key)
        .groupBy(*quote_identifiers(key))
        .agg(max_sort_key)
    )
    return (
        get_latest_per_key(batch, key, order_by)
        .join(watermarks, list(key), "left")
        .where(f"_reached IS NULL OR {sort_key} > _reached")
        .select(*quote_identifiers(batch.columns))
    )
