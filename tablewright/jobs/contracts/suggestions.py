"""Suggest contract rules for a table that has none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.profiling import suggest_rules, build_suggestion_report
from tablewright.sources.tables import read_parquet


def contract_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest type, key, not-null, check, accepted-value and foreign key rules for the entries.

    Each suggestion includes the exact number of rows that currently violate it.
    """
    parent_dfs = {
        name: read_parquet(spark, folder, name) for name in ("accounts", "color_codes")
    }
    suggestions = suggest_rules(read_parquet(spark, folder, "model_target"), parent_dfs)
    return build_suggestion_report(spark, suggestions)
