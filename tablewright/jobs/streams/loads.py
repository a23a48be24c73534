"""Jobs that replay a stored table as a stream in several batches and return the output.

The streaming query stops after each batch and resumes from its checkpoint for the next one, like
a scheduled job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.values import sum_money
from tablewright.jobs.workspace import (
    ENTRY_COLUMNS,
    STATUSES,
    read_daily_extracts,
    create_job_schema,
    read_weekly_batches,
)
from tablewright.operators.constraints import Check, ForeignKey, NotNull
from tablewright.operators.data_tests import Thresholds
from tablewright.operators.snapshots import Strategy
from tablewright.scratch import ScratchDir
from tablewright.sinks.incremental import IncrementalTable
from tablewright.sinks.quarantine import OUTCOME_COLUMN
from tablewright.sinks.snapshots import SnapshotTable
from tablewright.sinks.tables import Table
from tablewright.sources.feeds import Feed
from tablewright.sources.tables import read_parquet
from tablewright.streaming import sinks
from tablewright.streaming.inbox import LandingZone, run_available_now

DELIVERIES = 3


def stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each row exactly once, dropping duplicates no matter how late they arrive."""
    entries = Table(spark, f"{create_job_schema(spark)}.entries")
    feed = read_weekly_batches(spark, folder, "seq_no", "run_no", *ENTRY_COLUMNS)
    _replay_feed(
        feed, lambda stream_df: sinks.append_deduplicated(stream_df, entries, "seq_no")
    )
    return entries.read()


def stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest record for each id, even when records arrive out of order."""
    entries = IncrementalTable(
        spark, f"{create_job_schema(spark)}.entries", "id", latest_by=["seq_no"]
    )
    target_df = read_parquet(spark, folder, "model_target")
    entries.replace(target_df.withColumn("seq_no", F.lit(None).cast("bigint")))
    feed = read_weekly_batches(spark, folder, "seq_no", "run_no", *ENTRY_COLUMNS)
    _replay_feed(feed, lambda stream_df: sinks.upsert_latest(stream_df, entries))
    return entries.read()


def stream_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an SCD Type 2 history of account plans from a stream of daily extracts."""
    history = SnapshotTable(
        spark, f"{create_job_schema(spark)}.plans", Strategy.check("account_id")
    )
    feed = read_daily_extracts(
        spark, folder, "run_at", "seq_no", "account_id", "plan_code"
    )
    _replay_feed(
        feed,
        lambda stream_df: sinks.snapshot_extracts(
            stream_df, history, "run_at", ["seq_no"]
        ),
    )
    return history.read().select("account_id", "plan_code", "valid_from", "valid_to")


def stream_contract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Route incoming rows to the target or quarantine table, then aggregate by run and outcome."""
    schema = create_job_schema(spark)
    accepted_table = f"{schema}.entries"
    quarantine_table = f"{schema}.quarantine"
    rules = [
        NotNull(["id", "color"], "not_null"),
        Check("id > 0 AND qty > 0", "check"),
        ForeignKey(
            "account_id", read_parquet(spark, folder, "accounts"), name="foreign_key"
        ),
    ]
    feed = read_weekly_batches(spark, folder)
    _replay_feed(
        feed,
        lambda stream_df: sinks.route_by_rules(
            stream_df, rules, accepted_table, quarantine_table
        ),
    )
    return (
        spark.table(accepted_table)
        .withColumn(OUTCOME_COLUMN, F.lit("accepted"))
        .unionByName(spark.table(quarantine_table))
        .groupBy("run_no", OUTCOME_COLUMN)
        .agg(F.count("*").alias("n_rows"), sum_money("amount").alias("total_amount"))
    )


def stream_test_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor invalid statuses per day: warn on any, and report an error above 1% of rows."""
    results_table = f"{create_job_schema(spark)}.status_verdicts"
    status_check = Check(f"row_status IS NOT NULL AND row_status IN {STATUSES}")
    thresholds = Thresholds(warn_if="!= 0", error_if="* 100 > n_rows")
    event_day = F.col("updated_at").cast("date").alias("event_day")

    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        return sinks.monitor_test(
            stream_df, status_check, [event_day], thresholds, results_table
        )

    _replay_feed(
        read_weekly_batches(spark, folder, "row_status", "updated_at"), build_writer
    )
    return spark.table(results_table)


def _replay_feed(
    feed: Feed, build_writer: Callable[[DataFrame], DataStreamWriter]
) -> None:
    spark = feed.rows.sparkSession
    with ScratchDir(spark) as scratch:
        landing_zone = LandingZone(spark, scratch.new_path(), feed.rows.schema)
        checkpoint_path = scratch.new_path()
        for batch in feed.pieces(DELIVERIES):
            landing_zone.deliver(batch)
            run_available_now(build_writer(landing_zone.stream()), checkpoint_path)
