"""Load, validate and infer types for the CSV files stored in the ``csv_records`` table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.workspace import create_job_schema
from tablewright.scratch import generate_temp_path
from tablewright.sinks.seeds import load_seed
from tablewright.sinks.tables import Table
from tablewright.sources.seeds import (
    infer_types,
    parse_records,
    cast_records,
    write_files,
)
from tablewright.sources.tables import read_parquet

logger = logging.getLogger(__name__)

SWATCH_TYPES = {
    "id": "bigint",
    "color": "text",
    "active": "boolean",
    "day": "date",
    "seen_at": "timestamp",
    "amount": "decimal(12,2)",
    "code": "text",
    "note": "text",
}

# Type overrides for columns that look numeric but are not, keyed by (dataset, column name).
TYPE_OVERRIDES = {("swatches", "code"): "string"}


def export_dataset(spark: SparkSession, folder: str, dataset: str) -> str:
    """Write a dataset's CSV files to a temporary directory, and return its path."""
    path = generate_temp_path(spark, "seeds")
    write_files(_read_csv_records(spark, folder, dataset), ["file_id"], path)
    return path


def seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the swatch files into a typed table, parsing each file with its own header.

    The loaded and rejected record counts are logged and saved as table properties.
    """
    path = export_dataset(spark, folder, "swatches")
    swatches = Table(spark, f"{create_job_schema(spark)}.swatches")
    result = load_seed(swatches, path, SWATCH_TYPES, infer_others=False)
    counts = {"records_loaded": result.loaded, "records_rejected": result.rejected}
    swatches.relation.set_properties(counts)
    logger.info("%s: %s", swatches.relation, counts)
    return swatches.read()


def seed_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid swatch records, each with its first rejection reason."""
    parsed = parse_records(_read_csv_records(spark, folder, "swatches"), ["file_id"])
    rejected = cast_records(parsed, SWATCH_TYPES).where("reason IS NOT NULL")
    quarantine = Table(spark, f"{create_job_schema(spark)}.rejected_swatches")
    quarantine.replace(rejected.select("file_id", "record_no", "reason", "record_text"))
    return quarantine.read()


def seed_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of every dataset from all values, without sampling."""
    parsed = parse_records(
        read_parquet(spark, folder, "csv_records"), ["dataset", "file_id"]
    )
    column_type = F.col("column_type")
    for (dataset, column_name), override in TYPE_OVERRIDES.items():
        is_overridden = (F.col("dataset") == dataset) & (
            F.col("column_name") == column_name
        )
        column_type = F.when(is_overridden, override).otherwise(column_type)
    return (
        infer_types(parsed, ["dataset"])
        .withColumn("column_type", column_type)
        .drop("position")
    )


def _read_csv_records(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return read_parquet(spark, folder, "csv_records").where(F.col("dataset") == dataset)
