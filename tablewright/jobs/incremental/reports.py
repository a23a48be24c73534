"""Run incremental loads and report on the resulting table or the write metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.values import sum_money
from tablewright.jobs.incremental.loads import build_bucket_layout, create_entries_table
from tablewright.jobs.restarts import run_with_crash_and_restart
from tablewright.jobs.workspace import (
    ENTRY_COLUMNS,
    count_and_sum,
    register_sources,
    create_job_schema,
    read_weekly_batches,
)
from tablewright.layout import Layout, without_hidden
from tablewright.operators.columns import report_type_changes
from tablewright.operators.rows import create_report_df
from tablewright.operators.summaries import Summary
from tablewright.operators.watermarks import HighWaterMark, find_full_refresh_drift
from tablewright.sinks.incremental import IncrementalTable
from tablewright.sinks.summaries import SummarizedTable
from tablewright.sinks.tables import Table
from tablewright.sinks.target import Audit
from tablewright.sinks.views import write_view
from tablewright.sources.feeds import Batch
from tablewright.sources.tables import read_parquet

LOOKBACK = timedelta(hours=72)


def incremental_partitioned_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert by id into a table partitioned by day, and summarize each remaining partition.

    An id can move to another day, so a run rewrites the partitions it deletes from as well as
    those it inserts into. ``touched`` indicates whether any run rewrote the partition.
    """
    entries = create_entries_table(
        spark, folder, key="id", layout=Layout(partition_by=["date_day"])
    )
    results = entries.apply_runs(read_weekly_batches(spark, folder)).values()
    layout = entries.relation.describe().layout
    is_touched = layout.is_in(
        {partition for result in results for partition in result.partitions}
    )
    return (
        entries.relation.scan()
        .groupBy("date_day", *layout.partition_by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            sum_money("amount").alias("total_amount"),
        )
        .withColumn("touched", is_touched)
        .transform(without_hidden)
    )


def incremental_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Report a relation's state as a view, after an incremental run, and after a full refresh."""
    relation_name = f"{create_job_schema(spark)}.entries"
    entries = IncrementalTable(spark, relation_name, key="id")

    def capture_state(stage_no: int) -> tuple:
        df = entries.read()
        column_names = ",".join(df.columns)
        return (
            stage_no,
            entries.relation.kind(),
            column_names,
            *count_and_sum(df, "amount"),
        )

    source = register_sources(spark, folder, "model_target")["model_target"]
    write_view(spark, relation_name, f"SELECT * FROM {source}")
    states = [capture_state(1)]
    entries.apply(read_parquet(spark, folder, "model_replica"))
    states.append(capture_state(2))
    entries.apply(read_parquet(spark, folder, "model_batches"), full_refresh=True)
    states.append(capture_state(3))
    return create_report_df(
        spark,
        states,
        "stage_no int, relation_type string, column_names string, n_rows bigint,"
        " total_amount decimal(38,2)",
    )


def incremental_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash in the last run, rerun the load twice, and return totals per run."""
    table_name = f"{create_job_schema(spark)}.entries"
    feed = read_weekly_batches(spark, folder)
    target = read_parquet(spark, folder, "model_target")
    Table(spark, table_name).replace(
        target.withColumn("run_no", F.lit(None).cast("int"))
    )

    def run_load(audit: Audit | None = None) -> None:
        IncrementalTable(spark, table_name, key="id", audit=audit).apply_runs(feed)

    run_with_crash_and_restart(run_load, at_write=len(feed.runs()))
    run_load()
    return (
        spark.table(table_name)
        .groupBy("run_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("id")).alias("n_null_ids"),
            sum_money("amount").alias("total_amount"),
        )
    )


def incremental_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Load runs with a three-day watermark lookback, and count late rows recovered and missed."""
    entries = create_entries_table(spark, folder, key="id")
    feed = read_weekly_batches(spark, folder, *ENTRY_COLUMNS)
    run_metrics = []
    with entries.pending_runs(feed) as batches:
        for batch in batches:
            watermark = HighWaterMark.of(entries.read(), "updated_at")
            within_lookback = watermark.is_within(LOOKBACK)
            n_input, n_recovered = batch.rows.agg(
                F.count("*"), F.count_if(within_lookback & ~watermark.is_later())
            ).collect()[0]
            result = entries.apply(batch.where(within_lookback))
            n_loaded, cutoff = (
                result.rows_inserted,
                watermark.value and watermark.value - LOOKBACK,
            )
            table_rows = entries.read().count()
            run_metrics.append(
                (
                    batch.run.value,
                    cutoff,
                    n_loaded,
                    n_recovered,
                    n_input - n_loaded,
                    table_rows,
                )
            )
    return create_report_df(
        spark,
        run_metrics,
        "run_no int, cutoff timestamp_ntz, n_loaded bigint, n_recovered bigint, n_missed bigint,"
        " table_rows bigint",
    )


def incremental_aggregate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain aggregates per account and day as entries are upserted, and return them."""
    schema = create_job_schema(spark)
    summary = Summary(
        group_by=["account_id", "date_day"],
        aggregates=[
            F.count("*").alias("n_rows"),
            sum_money("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
        ],
        where="account_id IS NOT NULL AND date_day IS NOT NULL",
    )
    entries = SummarizedTable(
        spark,
        f"{schema}.entries",
        "id",
        summary=summary,
        summary_name=f"{schema}.account_days",
        layout=build_bucket_layout(spark, folder, "id"),
    )
    entries.replace(read_parquet(spark, folder, "model_target"))
    entries.apply_runs(read_weekly_batches(spark, folder))
    return entries.summary_table.read()


def incremental_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ids that a high-water mark load misses or leaves stale."""
    target, feed = (
        read_parquet(spark, folder, name) for name in ("model_target", "model_batches")
    )
    return find_full_refresh_drift(
        target, feed, key="id", time="updated_at", run="run_no"
    )


def widen_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Append batches with wider and then narrower types, and report each column's final type."""
    entries = create_entries_table(spark, folder, key=None)
    original_schema = entries.read().schema
    for name in ("model_batches", "model_replica"):
        entries.apply(read_parquet(spark, folder, name))
    return report_type_changes(entries.read(), original_schema)


def write_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report deleted and inserted row counts for each upsert, ending with an empty batch."""
    entries = create_entries_table(spark, folder, key="id")
    feed = read_weekly_batches(spark, folder)

    def upsert_batch(run_no: int | None, batch: DataFrame | Batch) -> tuple:
        result = entries.apply(batch)
        affected_counts = result.rows_deleted, result.rows_inserted
        return run_no, result.status, *affected_counts, entries.read().count()

    with entries.pending_runs(feed) as batches:
        run_metrics = [upsert_batch(batch.run.value, batch) for batch in batches]
    run_metrics.append(upsert_batch(None, feed.rows.limit(0)))
    return create_report_df(
        spark,
        run_metrics,
        "run_no int, write_status string, rows_deleted bigint, rows_inserted bigint,"
        " table_rows bigint",
    )
