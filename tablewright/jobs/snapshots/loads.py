"""Jobs that write the SCD Type 2 account history."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.jobs.restarts import run_with_crash_and_restart
from tablewright.jobs.workspace import read_daily_extracts, create_job_schema
from tablewright.layout import Layout, month_of
from tablewright.operators.rows import create_report_df
from tablewright.operators.snapshots import (
    SnapshotRun,
    Strategy,
    close_versions,
    insert_versions,
)
from tablewright.scratch import ScratchDir
from tablewright.sinks.snapshots import SnapshotTable
from tablewright.sinks.tables import Table
from tablewright.sinks.target import Audit
from tablewright.sources.feeds import Feed
from tablewright.sources.tables import read_parquet

TIMESTAMP_STRATEGY = Strategy.timestamp("account_id", "updated_at")
TRACKED_COLUMNS = ("account_name", "plan_code", "city", "credit_limit")


def snapshot_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial snapshot, inserting an open version for each account."""
    history = _create_snapshot_table(spark, TIMESTAMP_STRATEGY)
    history.apply(read_parquet(spark, folder, "accounts"))
    return history.read()


def snapshot_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored history, detecting changes by a newer ``updated_at``."""
    history = _load_stored_history(spark, folder, TIMESTAMP_STRATEGY)
    history.apply(_read_tracked_accounts(spark, folder))
    return history.read()


def snapshot_check(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored history as of 1 April 2025, detecting plan and credit limit changes."""
    strategy = Strategy.check("account_id", ["plan_code", "credit_limit"])
    history = _load_stored_history(spark, folder, strategy)
    history.apply(_read_tracked_accounts(spark, folder), run_at=datetime(2025, 4, 1))
    return history.read()


def snapshot_add_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Start tracking email and stop tracking city. Neither schema change creates a new version."""
    history = _load_stored_history(spark, folder, TIMESTAMP_STRATEGY)
    history.apply(read_parquet(spark, folder, "accounts").drop("city", "parent_id"))
    return history.read()


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the change set of a timestamp-strategy snapshot without modifying the history."""
    history_df = read_parquet(spark, folder, "account_history")
    run = SnapshotRun.of(
        history_df, _read_tracked_accounts(spark, folder), TIMESTAMP_STRATEGY
    )
    staging_table = Table(spark, f"{create_job_schema(spark)}.account_changes")
    with ScratchDir(spark) as scratch:
        staging_table.replace(run.changes(scratch))
    return staging_table.read()


def snapshot_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Complete an interrupted snapshot by applying its staged change set."""
    history = _load_stored_history(spark, folder, TIMESTAMP_STRATEGY)
    history.apply_changes(read_parquet(spark, folder, "staged_changes"))
    return history.read()


def snapshot_close_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the history after only the close step of a staged change set."""
    history_df = read_parquet(spark, folder, "account_history")
    return close_versions(history_df, read_parquet(spark, folder, "staged_changes"))


def snapshot_insert_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the history after only the insert step of a staged change set."""
    history_df = read_parquet(spark, folder, "account_history")
    return insert_versions(history_df, read_parquet(spark, folder, "staged_changes"))


def snapshot_timestamp_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history from the daily extracts, detecting changes by a newer ``updated_at``."""
    history_df = _build_history(
        read_daily_extracts(spark, folder), TIMESTAMP_STRATEGY, keep_null_keys=True
    )
    return history_df.selectExpr("scd_id", "* EXCEPT (scd_id)")


def snapshot_check_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history from the daily extracts by comparing all columns, ignoring update times."""
    extracts = _read_account_extracts(spark, folder, *TRACKED_COLUMNS)
    history_df = _build_history(extracts, Strategy.check("account_id"))
    return history_df.selectExpr("scd_id", "* EXCEPT (scd_id)")


def snapshot_custom_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Create a new version only when the credit limit differs by over 10% from the last version."""
    strategy = Strategy(
        key="account_id",
        changed="10 * abs(new.credit_limit - old.credit_limit) > abs(old.credit_limit)",
        version_time="run_at",
    )
    history_df = _build_history(
        _read_account_extracts(spark, folder, "credit_limit"), strategy
    )
    return history_df.select("account_id", "credit_limit", "valid_from", "valid_to")


def snapshot_partitioned_history(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the daily extracts to the stored history without rewriting older partitions.

    The history is partitioned by the month of ``valid_to``. After type widening, each extract
    rewrites only the partitions for open versions and the current month.
    """
    strategy = Strategy.check("account_id", TRACKED_COLUMNS)
    history = _load_stored_history(
        spark, folder, strategy, layout=Layout([month_of("valid_to")])
    )
    history.apply_extracts(read_daily_extracts(spark, folder), latest_by=["seq_no"])
    return history.read()


def snapshot_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash during the last extract of a snapshot series, then restart the series.

    Returns the number of versions opened, closed and left open by each extract.
    """
    table_name = f"{create_job_schema(spark)}.account_history"
    extracts = _read_account_extracts(spark, folder, "plan_code", "city")

    def run_snapshots(audit: Audit | None) -> None:
        history = SnapshotTable(
            spark, table_name, Strategy.check("account_id"), audit=audit
        )
        history.apply_extracts(extracts, latest_by=["seq_no"])

    run_times = [run.value for run in extracts.runs()]
    run_with_crash_and_restart(run_snapshots, at_write=len(run_times))

    events_df = spark.table(table_name).selectExpr(
        "stack(2, 'opened', valid_from, 'closed', valid_to)"
    )
    count_rows = events_df.groupBy(events_df.columns).count().collect()
    counts = Counter({(event, run_at): count for event, run_at, count in count_rows})
    rows, n_open = [], 0
    for run_at in run_times:
        n_opened = counts["opened", run_at]
        n_closed = counts["closed", run_at]
        n_open += n_opened - n_closed
        rows.append((run_at, n_opened, n_closed, n_open))
    return create_report_df(
        spark,
        rows,
        "run_at timestamp_ntz, n_opened bigint, n_closed bigint, n_open bigint",
    )


def write_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log the results of five writes to a history table, from creation to a plan code backfill.

    Each write reports how many rows it inserted and how many it closed or updated. The same
    snapshot is applied twice, and the second run is a no-op.
    """
    history = _create_snapshot_table(spark, TIMESTAMP_STRATEGY)
    accounts_df = _read_tracked_accounts(spark, folder)
    writes = {
        "create": lambda: history.replace(
            read_parquet(spark, folder, "account_history")
        ),
        "change_set": lambda: history.apply_changes(
            read_parquet(spark, folder, "staged_changes")
        ),
        "snapshot": lambda: history.apply(accounts_df),
        "snapshot_again": lambda: history.apply(accounts_df),
        "update": lambda: history.update(
            "plan_code", F.lit("free"), where="plan_code IS NULL"
        ),
    }
    log_schema = (
        "write_name string, write_status string, rows_inserted bigint, rows_updated bigint,"
        " table_rows bigint, open_rows bigint"
    )
    log_table = Table(spark, f"{history.relation.schema}.write_log")
    log_table.create(StructType.fromDDL(log_schema))
    for name, write in writes.items():
        result = write()
        row_counts = (
            history.read().selectExpr("count(*)", "count_if(valid_to IS NULL)").first()
        )
        entry = (
            name,
            result.status,
            result.rows_inserted,
            result.rows_updated,
            *row_counts,
        )
        log_table.append(create_report_df(spark, [entry], log_schema))
    return log_table.read()


def _read_account_extracts(spark: SparkSession, folder: str, *columns: str) -> Feed:
    return read_daily_extracts(
        spark, folder, "run_at", "seq_no", "account_id", *columns
    )


def _read_tracked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    accounts_df = read_parquet(spark, folder, "accounts")
    return accounts_df.select("account_id", *TRACKED_COLUMNS, "updated_at")


def _create_snapshot_table(
    spark: SparkSession, strategy: Strategy, **options
) -> SnapshotTable:
    return SnapshotTable(
        spark, f"{create_job_schema(spark)}.account_history", strategy, **options
    )


def _load_stored_history(
    spark: SparkSession, folder: str, strategy: Strategy, **options
) -> SnapshotTable:
    history = _create_snapshot_table(spark, strategy, **options)
    history.replace(read_parquet(spark, folder, "account_history"))
    return history


def _build_history(
    extracts: Feed, strategy: Strategy, keep_null_keys: bool = False
) -> DataFrame:
    history = _create_snapshot_table(extracts.rows.sparkSession, strategy)
    history.apply_extracts(
        extracts, latest_by=["seq_no"], keep_null_keys=keep_null_keys
    )
    return history.read()
