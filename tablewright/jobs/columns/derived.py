"""Derive columns from order entries and audit the derived keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions import keys, text, times
from tablewright.operators import keys as key_audits
from tablewright.sources.tables import read_parquet


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a deterministic surrogate key from each record's id, color, day and update time."""
    row_key = keys.surrogate_key("id", "color", "date_day", "updated_at")
    return read_parquet(spark, folder, "model_batches").select(
        "seq_no", row_key.alias("row_key")
    )


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find surrogate keys shared by distinct combinations of account, color and day."""
    batches_df = read_parquet(spark, folder, "model_batches")
    return key_audits.find_surrogate_key_collisions(
        batches_df, ["account_id", "color", "date_day"]
    )


def collated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Group incoming colors ignoring case and accents, and match them to the lookup table."""
    batches_df, lookup_df = (
        read_parquet(spark, folder, t) for t in ("model_batches", "color_codes")
    )
    return key_audits.group_by_collation(batches_df, lookup_df, "color")


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the sent_at strings as timestamps, returning null for invalid values."""
    return read_parquet(spark, folder, "model_batches").select(
        "seq_no", "sent_at", times.parse_timestamp("sent_at").alias("parsed_at")
    )


def shift_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Shift each entry's update timestamp by time and calendar intervals."""
    entries_df = read_parquet(spark, folder, "model_target").select("id", "updated_at")
    return entries_df.withColumns(
        {
            "plus_default": times.shift_timestamp("updated_at"),
            "minus_minutes": times.shift_timestamp("updated_at", -90, "minute"),
            "plus_days": times.shift_timestamp("updated_at", 7, "day"),
            "plus_month": times.shift_timestamp("updated_at", 1, "month"),
            "minus_year": times.shift_timestamp("updated_at", -1, "year"),
        }
    )


def affix_string(spark: SparkSession, folder: str) -> DataFrame:
    """Add a suffix to each incoming record's color and a prefix to its reference code."""
    return read_parquet(spark, folder, "model_batches").select(
        "seq_no",
        text.affix_string("color", "_updated").alias("appended"),
        text.affix_string("ref_code", "o'ref:", "prepend").alias("prepended"),
    )


def stamp_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Add a fixed load timestamp and date (1 April 2025) to every incoming record."""
    batches_df = read_parquet(spark, folder, "model_batches").select(
        "seq_no", "updated_at"
    )
    return times.add_load_time(batches_df, run_at=datetime(2025, 4, 1, 6, 30))
