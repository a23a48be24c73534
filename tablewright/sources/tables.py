"""Read and register existing tables as named sources, and check their freshness."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.sql import quote_identifier, text_literal
from tablewright.functions.times import epoch_micros, resolve_run_time, time_literal
from tablewright.operators.rows import union_all
from tablewright.relations import Relation
from tablewright.scratch import resolve_absolute_path


def get_parquet_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a folder with one Parquet dataset per table."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(get_parquet_path(folder, name))


def register_source(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> None:
    """Register existing files as an external table. They are not copied, and survive a drop."""
    relation = Relation.named(spark, name)
    relation.create_schema()
    spark.catalog.createTable(
        relation.sql, path=resolve_absolute_path(spark, path), source=file_format
    )
    relation.find_partitions()


@dataclass(frozen=True)
class FreshnessRule:
    """Age thresholds for the latest value in a source table's ``loaded_at`` column."""

    table: str
    loaded_at: str
    warn_after: timedelta
    error_after: timedelta


def check_freshness(
    spark: SparkSession,
    rules: Iterable[FreshnessRule],
    checked_at: datetime | None = None,
) -> DataFrame:
    """Report each source's row count, latest timestamp, age in whole seconds and freshness status.

    The status is 'pass', 'warn' or 'error'. A source with no timestamps gets 'error'. Timestamps
    without a time zone are treated as UTC.
    """
    age_micros = epoch_micros(
        time_literal(resolve_run_time(checked_at))
    ) - epoch_micros("max_loaded_at")
    age_seconds = F.floor(age_micros.cast("decimal(20,0)") / 1_000_000).cast("bigint")
    return union_all(
        spark.table(rule.table)
        .selectExpr(
            f"{text_literal(Relation.named(spark, rule.table).name)} AS source_name",
            "count(*) AS n_rows",
            f"max({quote_identifier(rule.loaded_at)}) AS max_loaded_at",
        )
        .withColumn("age_seconds", age_seconds)
        .selectExpr(
            "*",
            f"CASE WHEN (age_seconds > {rule.error_after.total_seconds()}) IS NOT FALSE"
            f" THEN 'error' WHEN age_seconds > {rule.warn_after.total_seconds()} THEN 'warn'"
            " ELSE 'pass' END AS freshness",
        )
        for rule in rules
    )
