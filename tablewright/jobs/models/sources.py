"""Read source tables, check their freshness and transfer them over JDBC."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.workspace import read_daily_extracts, register_sources
from tablewright.operators.columns import align_columns
from tablewright.scratch import ScratchDir
from tablewright.sinks.databases import DatabaseTable
from tablewright.sources.jdbc import Database
from tablewright.sources.tables import FreshnessRule, check_freshness, read_parquet

JDBC_URL_SETTING = "spark.tablewright.jdbc.url"
JDBC_SOURCE_URL_SETTING = "spark.tablewright.jdbc.sourceUrl"
JDBC_QUOTE_SETTING = "spark.tablewright.jdbc.quoteMark"


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read paid order entries from a source referenced only by its qualified table name.

    Both the filter and the column projection are pushed down to the Parquet scan.
    """
    source = register_sources(spark, folder, "model_target")["model_target"]
    return (
        spark.table(source)
        .where("row_status = 'paid'")
        .select("id", "account_id", "amount")
    )


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check source freshness as of 2025-04-01: warn after 12 hours, error after 7 days."""
    tables = register_sources(
        spark, folder, "model_target", "model_batches", "accounts"
    ).values()
    thresholds = {"warn_after": timedelta(hours=12), "error_after": timedelta(days=7)}
    rules = [FreshnessRule(table, "updated_at", **thresholds) for table in tables]
    return check_freshness(spark, rules, checked_at=datetime(2025, 4, 1))


def jdbc_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accounts over JDBC and read them back partitioned by ``parent_id``.

    The database is configured by ``spark.tablewright.jdbc.url`` and defaults to an embedded
    database for local runs. Most accounts have a null ``parent_id``, so that skewed partition
    is split further by ``account_id``.
    """
    database, table_name = _resolve_jdbc_table(spark, JDBC_URL_SETTING, "accounts_copy")
    accounts = read_parquet(spark, folder, "accounts")
    database.write(accounts, table_name)
    accounts_copy = database.read(
        spark, table_name, slice_by="parent_id", spread_by="account_id"
    )
    return align_columns(accounts_copy, accounts.schema)


def jdbc_incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Write each extract to a source database in turn, and sync changed rows to a target database.

    The source is configured by ``spark.tablewright.jdbc.sourceUrl``, and the target as in
    ``jdbc_transfer``. In both databases, two column names require quoted identifiers.
    """
    source_db, source_name = _resolve_jdbc_table(
        spark, JDBC_SOURCE_URL_SETTING, "account_extract"
    )
    target_db, target_name = _resolve_jdbc_table(
        spark, JDBC_URL_SETTING, "accounts_synced"
    )
    target = DatabaseTable(spark, target_db, target_name, key="account_id")
    schema = read_parquet(spark, folder, "account_extracts").drop("run_at").schema
    extracts = read_daily_extracts(spark, folder, *schema.names)
    renames = {"city": "from", "credit_limit": "Credit Limit"}
    with ScratchDir(spark) as scratch:
        for extract in extracts.batches(scratch) or [extracts.empty_batch()]:
            source_db.write(extract.rows.withColumnsRenamed(renames), source_name)
            target.sync_from(source_db, source_name, changed_at="updated_at")
    synced = target_db.read(spark, target_name, slice_by="seq_no")
    return align_columns(
        synced.withColumnsRenamed({new: old for old, new in renames.items()}), schema
    )


def _resolve_jdbc_table(
    spark: SparkSession, config_key: str, table: str
) -> tuple[Database, str]:
    """Return the configured database and ``table``, or an embedded one and a unique table name."""
    if url := spark.conf.get(config_key, None):
        return Database(url, quote_mark=spark.conf.get(JDBC_QUOTE_SETTING, None)), table
    return Database.in_process(spark, table), f"{table}_{uuid.uuid4().hex}"
