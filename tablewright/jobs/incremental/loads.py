"""Load the runs of ``model_batches`` into a target table, and return its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.collation import IGNORE_CASE_AND_ACCENTS
from tablewright.functions.keys import Key
from tablewright.jobs.workspace import (
    ENTRY_COLUMNS,
    create_job_schema,
    read_weekly_batches,
)
from tablewright.layout import Layout
from tablewright.operators.joins import not_matching
from tablewright.operators.watermarks import HighWaterMark
from tablewright.sinks.incremental import IncrementalTable
from tablewright.sinks.tables import Table
from tablewright.sources.tables import read_parquet


def create_entries_table(
    spark: SparkSession, folder: str, key: Key, **options
) -> IncrementalTable:
    """Create an incremental table initialized from ``model_target``."""
    entries = IncrementalTable(
        spark, f"{create_job_schema(spark)}.entries", key, **options
    )
    entries.replace(read_parquet(spark, folder, "model_target"))
    return entries


def build_bucket_layout(spark: SparkSession, folder: str, *key: str) -> Layout:
    """Return a layout bucketed by ``key`` for a table initialized from ``model_target``."""
    return Layout.bucketed_for(read_parquet(spark, folder, "model_target"), *key)


def _load_all_runs(spark: SparkSession, folder: str, key: Key, **options) -> DataFrame:
    entries = create_entries_table(spark, folder, key, **options)
    entries.apply_runs(read_weekly_batches(spark, folder))
    return entries.read()


def incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all rows of each run. Existing rows are rewritten only when a column type widens."""
    return _load_all_runs(spark, folder, key=None)


def incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each run by id, replacing all existing rows for the ids in the batch.

    Like any model query, each batch is materialized once before the table is modified.
    """
    return _load_all_runs(
        spark, folder, "id", layout=build_bucket_layout(spark, folder, "id")
    )


def incremental_bucketed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert by id into an existing bucketed table.

    The writer is given no layout. It looks up the bucket spec in the catalog by table name and
    preserves it, even when a type widens, so no run shuffles the existing rows.
    """
    table_name = f"{create_job_schema(spark)}.entries"
    bucketed_table = Table(
        spark, table_name, layout=build_bucket_layout(spark, folder, "id")
    )
    bucketed_table.replace(read_parquet(spark, folder, "model_target"))
    IncrementalTable(spark, table_name, key="id").apply_runs(
        read_weekly_batches(spark, folder)
    )
    return bucketed_table.read()


def incremental_upsert_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert by the composite key ``(account_id, ref_code)``."""
    key = ["account_id", "ref_code"]
    return _load_all_runs(
        spark, folder, key, layout=build_bucket_layout(spark, folder, *key)
    )


def incremental_key_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert by a key expression: the trimmed, lowercased ``ref_code``."""
    key = "lower(trim(ref_code))"
    return _load_all_runs(
        spark, folder, key, layout=build_bucket_layout(spark, folder, key)
    )


def collated_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert by ``(account_id, ref_code)`` using a case- and accent-insensitive collation.

    Codes that collate as equal can hash differently, so the table is bucketed by account only.
    """
    key = ["account_id", "ref_code"]
    layout = build_bucket_layout(spark, folder, "account_id")
    return _load_all_runs(
        spark, folder, key, collation=IGNORE_CASE_AND_ACCENTS, layout=layout
    )


def incremental_replace_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite only the daily partitions for which a run has rows."""
    return _load_all_runs(
        spark, folder, key="date_day", layout=Layout(partition_by=["date_day"])
    )


def incremental_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Create the model's table on the first run, then upsert later runs by id."""
    feed = read_weekly_batches(
        spark, folder, "seq_no", "run_no", "id", "color", "date_day", "amount"
    )
    entries = IncrementalTable(spark, f"{create_job_schema(spark)}.entries", key="id")
    entries.apply_runs(feed)
    return entries.read()


def incremental_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only the rows of each run that are newer than the table's high-water mark."""
    entries = create_entries_table(spark, folder, key="id")
    entries.apply_runs(
        read_weekly_batches(spark, folder),
        wanted=lambda target: HighWaterMark.of(target, "updated_at").is_later(),
    )
    return entries.read()


def incremental_staged_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all source rows as one batch, excluding ids already closed in the target table.

    The batch query reads the table it modifies, so it is materialized once before the write.
    """
    entries = create_entries_table(spark, folder, key="id")
    closed_entries = entries.read().where("row_status = 'closed'")
    entries.apply(
        not_matching(read_parquet(spark, folder, "model_batches"), closed_entries, "id")
    )
    return entries.read()


def incremental_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest row per id by ``updated_at`` and ``seq_no``, ignoring stale late arrivals."""
    table_name = f"{create_job_schema(spark)}.entries"
    entries = IncrementalTable(
        spark, table_name, key="id", latest_by=["updated_at", "seq_no"]
    )
    entries.apply_runs(read_weekly_batches(spark, folder, *ENTRY_COLUMNS, "seq_no"))
    return entries.read()
