"""Compare ``model_target`` with ``model_replica`` exactly or by sketch, and repair the replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import RelationError
from tablewright.jobs.workspace import create_job_schema
from tablewright.operators import diff, sketches
from tablewright.operators.rows import union_all
from tablewright.scratch import materialize
from tablewright.sinks.tables import Table
from tablewright.sources.tables import read_parquet

COMPARE_COLUMNS = ("id", "color", "date_day")

_DIFF_COLUMN_RENAMES = {
    "n_left": "n_target",
    "n_right": "n_replica",
    "left_fingerprint": "target_fingerprint",
    "right_fingerprint": "replica_fingerprint",
}


def diff_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return target rows missing from the replica, compared on id, color and day."""
    return diff.find_missing_rows(
        *_read_target_and_replica(spark, folder), COMPARE_COLUMNS
    )


def diff_symmetric(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symmetric difference of the two tables, ignoring the ``note`` column."""
    target, replica = _read_target_and_replica(spark, folder)
    return diff.symmetric_difference(
        target.drop("note"), replica, sides=("target", "replica")
    )


def diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the mismatched rows, once over all columns and once over id, color and day."""
    tables = _read_target_and_replica(spark, folder)
    comparisons = {"all_columns": None, "chosen_columns": COMPARE_COLUMNS}
    return union_all(
        diff.diff_summary(*tables, columns).select(F.lit(name).alias("comparison"), "*")
        for name, columns in comparisons.items()
    )


def diff_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the tables, using null-safe equality."""
    return diff.multiset_difference(
        *_read_target_and_replica(spark, folder)
    ).withColumnsRenamed(_DIFF_COLUMN_RENAMES)


def diff_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report the differences for each id, including which columns changed."""
    return diff.diff_by_key(
        *_read_target_and_replica(spark, folder), ["id"]
    ).withColumnsRenamed(_DIFF_COLUMN_RENAMES)


def collated_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return target rows missing from the replica, flagging collation-only differences."""
    return diff.find_collation_differences(
        *_read_target_and_replica(spark, folder), ["id", "ref_code", "color"]
    )


def diff_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many distinct rows differ, using one sketch per table."""
    return sketches.estimate_drift(
        *_read_target_and_replica(spark, folder)
    ).withColumnsRenamed(_DIFF_COLUMN_RENAMES)


def diff_day_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which the tables differ by comparing per-day fingerprints."""
    comparison = sketches.compare_fingerprints(
        *_read_target_and_replica(spark, folder), ["date_day"]
    )
    return comparison.withColumnsRenamed(_DIFF_COLUMN_RENAMES)


def replica_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair only the out-of-sync ids in a persisted copy of the replica, and return them."""
    target, replica = _read_target_and_replica(spark, folder)
    replica_table = Table(spark, f"{create_job_schema(spark)}.replica")
    replica_table.replace(replica)
    repairs = materialize(
        diff.find_keys_to_repair(target, replica_table.read(), ["id"])
    )
    replica_table.replace(
        diff.replace_keys(target, replica_table.read(), repairs.select("id"))
    )
    if not diff.multiset_difference(target, replica_table.read()).isEmpty():
        raise RelationError(f"{replica_table.relation} still differs from its original")
    return repairs


def _read_target_and_replica(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_parquet(spark, folder, "model_target"), read_parquet(
        spark, folder, "model_replica"
    )
