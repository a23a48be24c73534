"""Materialize models and run table-level swaps, reloads and updates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import RelationError
from tablewright.functions.times import shift_timestamp
from tablewright.functions.values import sum_money
from tablewright.jobs.workspace import (
    count_and_sum,
    register_sources,
    create_job_schema,
)
from tablewright.layout import Layout, month_of
from tablewright.operators.rows import create_report_df
from tablewright.operators.skew import skew_aware_join
from tablewright.plans.project import Build, Project
from tablewright.plans.steps import EphemeralModel, TableModel
from tablewright.sinks.incremental import IncrementalTable
from tablewright.sinks.swap import swap_in
from tablewright.sinks.tables import Table
from tablewright.sinks.views import write_view
from tablewright.sources.catalog import list_relations
from tablewright.sources.tables import read_parquet

logger = logging.getLogger(__name__)

# Updates to apply to the order lines, as (column, new value expression, predicate).
LINE_CORRECTIONS = (
    (
        "l_linestatus",
        "'F'",
        "l_linestatus = 'O' AND l_shipdate < TIMESTAMP_NTZ '1995-04-01'",
    ),
    (
        "l_shipdate",
        "TIMESTAMP_NTZ '1999-01-01'",
        "l_shipdate >= TIMESTAMP_NTZ '1998-12-01' AND l_shipdate < TIMESTAMP_NTZ '1999-01-01'",
    ),
    ("l_returnflag", "'N'", "l_returnflag IS NULL"),
)


def table_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize a table of totals per account and color family, with each account's plan."""
    project = Project(
        sources=register_sources(
            spark, folder, "model_batches", "accounts", "color_codes"
        ),
        steps=[TableModel("account_families", _build_account_families)],
    )
    return project.build(spark, create_job_schema(spark)).ref("account_families")


def _build_account_families(build: Build) -> DataFrame:
    totals = (
        skew_aware_join(
            build.ref("model_batches"), build.ref("color_codes"), ["color"], "left"
        )
        .groupBy("account_id", "family")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            sum_money("amount").alias("total_amount"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )
    return totals.join(build.ref("accounts"), "account_id", "left").select(
        "account_id",
        "family",
        "plan_code",
        "n_rows",
        "n_ids",
        "total_amount",
        "last_updated_at",
    )


def view_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Create a view of daily totals, append to its base table, and read the view.

    The append widens the ``amount`` column. The view reflects both the new type and the new rows.
    """
    schema = create_job_schema(spark)
    entries = IncrementalTable(spark, f"{schema}.entries")
    target = read_parquet(spark, folder, "model_target")
    entries.replace(target.select("date_day", "row_status", "amount"))
    view = write_view(
        spark,
        f"{schema}.daily_totals",
        f"""
        SELECT date_day, row_status, count(*) AS n_rows,
               sum(CAST(amount AS decimal(38,2))) AS total_amount
        FROM {entries.relation.sql}
        GROUP BY date_day, row_status
        """,
    )
    entries.apply(read_parquet(spark, folder, "model_batches"))
    return view.read()


def ephemeral_model(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize sales per city from two ephemeral intermediate models."""
    project = Project(
        sources=register_sources(spark, folder, "model_batches", "accounts"),
        steps=[
            EphemeralModel("sales", "SELECT * FROM {model_batches} WHERE amount > 0"),
            EphemeralModel("account_sales", _build_account_sales),
            TableModel("city_sales", _build_city_sales),
        ],
    )
    return project.build(spark, create_job_schema(spark)).ref("city_sales")


def _build_account_sales(build: Build) -> DataFrame:
    return (
        build.ref("sales")
        .groupBy("account_id")
        .agg(sum_money("amount").alias("amount"))
    )


def _build_city_sales(build: Build) -> DataFrame:
    return (
        build.ref("account_sales")
        .join(build.ref("accounts"), "account_id")
        .groupBy("city")
        .agg(
            F.count("*").alias("n_accounts"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
    )


def table_swap(spark: SparkSession, folder: str) -> DataFrame:
    """Swap a live view for a table and then for a partitioned table, reporting each state."""
    schema = create_job_schema(spark)
    source = register_sources(spark, folder, "model_target")["model_target"]
    live_relation = write_view(spark, f"{schema}.entries", f"SELECT * FROM {source}")

    def capture_state() -> tuple:
        totals = count_and_sum(live_relation.read(), "amount")
        return live_relation.kind(), *totals, len(list_relations(spark, schema))

    states = [capture_state()]
    for name, layout in (
        ("model_replica", Layout()),
        ("model_batches", Layout(["run_no"])),
    ):
        staging_table = Table(spark, f"{schema}.entries_next", layout=layout)
        staging_table.replace(read_parquet(spark, folder, name))
        swap_in(staging_table.relation, live_relation)
        states.append(capture_state())
    return create_report_df(
        spark,
        [(stage_no, *state) for stage_no, state in enumerate(states, start=1)],
        "stage_no int, relation_type string, n_rows bigint, total_amount decimal(38,2),"
        " n_relations int",
    )


def truncate_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the entries table and reload it from the replica, keeping the wider column types."""
    replica = read_parquet(spark, folder, "model_replica")
    entries = Table(spark, f"{create_job_schema(spark)}.entries")
    entries.replace(
        read_parquet(spark, folder, "model_batches").select(replica.columns)
    )
    original_schema = entries.read().schema
    entries.truncate()
    truncated = entries.read()
    if truncated.schema != original_schema or not truncated.isEmpty():
        raise RelationError(f"{entries.relation} was not left empty with its columns")
    entries.append(replica.select(replica.columns[::-1]))
    return entries.read()


def update_column(spark: SparkSession, folder: str) -> DataFrame:
    """Mark entries with negative amounts as returned, then add an hour to every ``updated_at``."""
    entries = Table(spark, f"{create_job_schema(spark)}.entries")
    entries.replace(read_parquet(spark, folder, "model_target"))
    entries.update("row_status", F.lit("returned"), where="amount < 0")
    entries.update("updated_at", shift_timestamp("updated_at", 1, "hour"))
    return entries.read()


def update_matching_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Update order lines partitioned by month, rewriting only the affected partitions.

    One update moves all rows of a month to the next, which drops the emptied partition. The
    number of rows and partitions changed by each update is logged.
    """
    lines = Table(
        spark,
        f"{create_job_schema(spark)}.lines",
        layout=Layout([month_of("l_shipdate")]),
    )
    lines.replace(read_parquet(spark, folder, "lineitem"))
    for column, value, predicate in LINE_CORRECTIONS:
        result = lines.update(column, value, predicate)
        logger.info(
            "%s: %d rows in %d months",
            column,
            result.rows_updated,
            len(result.partitions),
        )
    return lines.read()
