"""Jobs that query and audit the SCD Type 2 account history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.values import sum_money
from tablewright.jobs.snapshots.loads import TIMESTAMP_STRATEGY, TRACKED_COLUMNS
from tablewright.operators.history import (
    as_of,
    find_integrity_violations,
    find_undetected_changes,
)
from tablewright.operators.point_in_time import point_in_time_join
from tablewright.sources.tables import read_parquet

MONTH_STARTS = (
    *(datetime(2024, month, 1) for month in range(8, 13)),
    *(datetime(2025, month, 1) for month in range(1, 5)),
)


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Count accounts and sum credit per plan as of each month start, August 2024 to April 2025."""
    return (
        as_of(read_parquet(spark, folder, "account_history"), MONTH_STARTS)
        .groupBy("as_of", "plan_code")
        .agg(
            F.count("*").alias("n_versions"),
            F.count_distinct("account_id").alias("n_accounts"),
            sum_money("credit_limit").alias("total_credit"),
        )
    )


def snapshot_point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fact row to the account plan that was valid at the row's ``updated_at``."""
    facts_df, history_df = (
        read_parquet(spark, folder, t) for t in ("model_batches", "account_history")
    )
    joined_df = point_in_time_join(
        facts_df,
        history_df,
        key=["account_id"],
        time="updated_at",
        columns=["scd_id", "plan_code"],
    )
    return joined_df.select(
        "seq_no", "account_id", "updated_at", "scd_id", "valid_from", "plan_code"
    )


def snapshot_integrity_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with gaps, overlaps or invalid ranges, or without exactly one open version."""
    return find_integrity_violations(
        read_parquet(spark, folder, "account_history"), ["account_id"]
    )


def snapshot_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find open versions whose source row was deleted, or changed with no newer ``updated_at``."""
    history_df, accounts_df = (
        read_parquet(spark, folder, t) for t in ("account_history", "accounts")
    )
    findings_df = find_undetected_changes(
        history_df, accounts_df, TIMESTAMP_STRATEGY, TRACKED_COLUMNS
    )
    return findings_df.select("scd_id", "account_id", "finding", "changed_columns")
