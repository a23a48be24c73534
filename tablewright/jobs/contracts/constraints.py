"""Find violations of each constraint type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cascade import find_cascading_orphans
from tablewright.operators.constraints import (
    Check,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Unique,
    find_row_violations,
)
from tablewright.sources.tables import read_parquet


def constraint_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """List NOT NULL violations, one row per incoming record and column."""
    rules = [NotNull(name, name) for name in ("id", "account_id", "color", "date_day")]
    violations_df = find_row_violations(
        read_parquet(spark, folder, "model_batches"), rules, "column_name"
    )
    return violations_df.select("seq_no", "run_no", "column_name")


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """List CHECK violations, one row per incoming record and failed check."""
    rules = [
        Check("id > 0", "id_positive"),
        Check("qty >= 1", "qty_positive"),
        Check("amount >= 0 OR row_status = 'returned'", "refund_only_negative"),
    ]
    violations_df = find_row_violations(
        read_parquet(spark, folder, "model_batches"), rules, "check_name"
    )
    return violations_df.select("seq_no", "id", "check_name")


def constraint_unique(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate reference codes per account, with the distinct id count for each."""
    return Unique(["account_id", "ref_code"]).violations(
        read_parquet(spark, folder, "model_batches"),
        F.count_distinct("id").alias("n_ids"),
    )


def constraint_unique_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicates that would violate a unique prefix index on color and day."""
    rule = Unique(["color(10)", "date_day(20)"], name="color_day_prefix")
    violations_df = rule.violations(
        read_parquet(spark, folder, "model_target"),
        F.count_distinct("color", "date_day").alias("n_full_values"),
    )
    report_df = violations_df.select(F.lit(rule.name).alias("constraint_name"), "*")
    return report_df.withColumnRenamed("date_day_prefix", "day_prefix")


def constraint_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """List ids that are null or duplicated within a run."""
    return PrimaryKey(["run_no", "id"]).violations(
        read_parquet(spark, folder, "model_batches")
    )


def constraint_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """List unknown account ids in incoming records, with the first and last run for each."""
    return ForeignKey("account_id", read_parquet(spark, folder, "accounts")).violations(
        read_parquet(spark, folder, "model_batches"),
        F.min("run_no").alias("first_run_no"),
        F.max("run_no").alias("last_run_no"),
    )


def foreign_key_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """List directly or transitively orphaned accounts with their incoming record counts."""
    orphans_df = find_cascading_orphans(
        read_parquet(spark, folder, "accounts"), "account_id", "parent_id"
    )
    entry_counts_df = (
        read_parquet(spark, folder, "model_batches").groupBy("account_id").count()
    )
    return orphans_df.join(entry_counts_df, "account_id", "left").select(
        "account_id",
        F.col("depth").alias("round_no"),
        F.col("missing").alias("missing_id"),
        F.coalesce("count", F.lit(0)).alias("n_entries"),
    )
