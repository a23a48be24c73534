"""Shared job helpers for reading inputs and creating output schemas."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.values import sum_money
from tablewright.relations import create_schema
from tablewright.scratch import generate_temp_path
from tablewright.sources.feeds import Feed
from tablewright.sources.tables import get_parquet_path, read_parquet, register_source

ENTRY_COLUMNS = (
    "id",
    "account_id",
    "ref_code",
    "color",
    "date_day",
    "row_status",
    "qty",
    "amount",
    "updated_at",
    "note",
)
STATUSES = ("placed", "paid", "shipped", "closed", "returned")


def read_weekly_batches(spark: SparkSession, folder: str, *columns: str) -> Feed:
    """Read ``model_batches`` as a feed, optionally selecting only ``columns``."""
    return _build_feed(read_parquet(spark, folder, "model_batches"), "run_no", columns)


def read_daily_extracts(spark: SparkSession, folder: str, *columns: str) -> Feed:
    """Read ``account_extracts`` as a feed, optionally selecting only ``columns``."""
    return _build_feed(
        read_parquet(spark, folder, "account_extracts"), "run_at", columns
    )


def _build_feed(df: DataFrame, run_column: str, columns: Sequence[str]) -> Feed:
    columns = columns or df.columns
    df = df.select(*dict.fromkeys([*columns, run_column]))
    return Feed(df, run_column, store_run=run_column in columns)


def create_job_schema(spark: SparkSession) -> str:
    """Create a unique schema for a job. It is not dropped, because results are read lazily."""
    schema = f"job_{uuid.uuid4().hex}"
    create_schema(spark, schema, generate_temp_path(spark, "tables"))
    return schema


def register_sources(spark: SparkSession, folder: str, *names: str) -> dict[str, str]:
    """Register source tables in a new schema and map each name to its qualified name."""
    schema = create_job_schema(spark)
    for name in names:
        register_source(spark, f"{schema}.{name}", get_parquet_path(folder, name))
    return {name: f"{schema}.{name}" for name in names}


def count_and_sum(df: DataFrame, column: str) -> Row:
    """Return the row count and the sum of a monetary column."""
    return df.agg(F.count("*"), sum_money(column)).collect()[0]
