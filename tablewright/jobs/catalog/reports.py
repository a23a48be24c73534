"""Reports on a database catalog dump or the live Spark session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.workspace import create_job_schema
from tablewright.operators import catalog
from tablewright.sinks.tables import Table
from tablewright.sinks.views import write_view
from tablewright.sources.catalog import read_live_catalog
from tablewright.sources.tables import read_parquet


def catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the catalog dumps into a table with one row per column of each user relation."""
    dumps = (
        read_parquet(spark, folder, name)
        for name in ("catalog_relations", "catalog_columns")
    )
    report_table = Table(spark, f"{create_job_schema(spark)}.catalog")
    report_table.replace(catalog.build_catalog_report(*dumps))
    return report_table.read()


def catalog_live_report(spark: SparkSession, folder: str) -> DataFrame:
    """Create two tables and a view, then report their columns from the session catalog."""
    schema = create_job_schema(spark)
    Table(spark, f"{schema}.entries").replace(
        read_parquet(spark, folder, "model_target")
    )
    Table(spark, f"{schema}.owners").replace(read_parquet(spark, folder, "accounts"))
    write_view(
        spark,
        f"{schema}.owner_plans",
        f"SELECT account_id, plan_code FROM {schema}.owners",
    )
    return read_live_catalog(spark, [schema.upper()])


def contract_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List missing columns, extra columns and type mismatches in each tenant's tables."""
    contract_df = read_parquet(spark, folder, "contract_columns")
    return catalog.detect_schema_drift(
        read_parquet(spark, folder, "catalog_columns"), contract_df
    )


def drop_cascade_views(spark: SparkSession, folder: str) -> DataFrame:
    """For each relation, list the dependent views that would break if it were dropped."""
    return catalog.find_dependent_views(
        read_parquet(spark, folder, "catalog_relations")
    )
