"""Operators for catalog metadata: dumps of a server's relations and columns, of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.types import type_family_from_name
from tablewright.operators.cascade import find_shortest_paths
from tablewright.operators.joins import flag_matches, matching
from tablewright.operators.skew import skew_aware_join

# Built-in schemas managed by the database server.
SYSTEM_SCHEMAS = ("information_schema", "performance_schema", "sys")

_RELATION_KEY = ["table_schema", "table_name"]


def build_catalog_report(
    relations: DataFrame, columns: DataFrame, schemas: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per column for each relation present in both inputs.

    The inputs follow the SQL standard's information schema layout. ``schemas`` filters by schema
    name, case-insensitively. System schemas are always excluded.
    """
    schema_name = F.lower("table_schema")
    schema_filter = ~schema_name.isin(*SYSTEM_SCHEMAS)
    if schemas is not None:
        schema_filter &= schema_name.isin([name.lower() for name in schemas])
    return skew_aware_join(
        columns, relations.where(schema_filter), _RELATION_KEY, "inner"
    ).selectExpr(
        "string(NULL) AS table_database",
        *_RELATION_KEY,
        "CASE table_type WHEN 'BASE TABLE' THEN 'table' WHEN 'VIEW' THEN 'view'"
        " ELSE table_type END AS table_type",
        "string(NULL) AS table_comment",
        "string(NULL) AS table_owner",
        "column_name",
        "int(ordinal_position) AS column_index",
        "data_type AS column_type",
        "string(NULL) AS column_comment",
    )


def find_dependent_views(relations: DataFrame) -> DataFrame:
    """Return every direct or transitive ``dependent_view`` of each relation that views reference.

    ``depth`` is 1 for a direct dependency. ``already_missing`` flags relations that do not exist.
    """
    dependencies = relations.where("table_type = 'VIEW'").selectExpr(
        "table_schema", "explode(reads_from) AS source", "table_name AS target"
    )
    paths = find_shortest_paths(dependencies, ["table_schema"]).selectExpr(
        "table_schema", "source AS table_name", "target AS dependent_view", "depth"
    )
    flagged = flag_matches(paths, relations, _RELATION_KEY, flag="present")
    return flagged.withColumn("already_missing", F.expr("NOT present")).drop("present")


def detect_schema_drift(columns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the columns where a relation differs from the contract of its same-named model.

    ``contracts`` has ``model_name``, ``column_name`` and ``data_type``. Column names are matched
    case-insensitively and types are compared by family. ``problem`` is 'missing_column',
    'extra_column', 'untyped' or 'wrong_type'.
    """
    declared = contracts.selectExpr(
        "model_name AS table_name",
        "lower(column_name) AS column_name",
        "data_type AS declared_type",
        "true AS is_declared",
    )
    actual = matching(columns, declared, "table_name").selectExpr(
        *_RELATION_KEY,
        "lower(column_name) AS column_name",
        "data_type AS actual_type",
        "true AS is_present",
    )
    expected = actual.select(*_RELATION_KEY).distinct().join(declared, "table_name")
    drift_type = (
        F.when(F.isnull("is_present"), "missing_column")
        .when(F.isnull("is_declared"), "extra_column")
        .when(F.isnull("declared_type"), "untyped")
        .when(
            type_family_from_name("declared_type")
            != type_family_from_name("actual_type"),
            "wrong_type",
        )
    )
    return (
        expected.join(actual, [*_RELATION_KEY, "column_name"], "full")
        .select(
            *_RELATION_KEY,
            "column_name",
            drift_type.alias("problem"),
            "declared_type",
            "actual_type",
        )
        .where("problem IS NOT NULL")
    )
