"""Read the session catalog in the metadata dump format used by ``operators.catalog``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.sql import quote_identifier
from tablewright.operators.catalog import build_catalog_report
from tablewright.operators.rows import create_report_df
from tablewright.relations import Relation


def list_relations(spark: SparkSession, schema: str) -> list[Relation]:
    """List the persistent tables and views in a schema. The schema name is case-insensitive."""
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(schema.lower())}").collect()
    return [
        Relation(spark, row.namespace, row.tableName)
        for row in tables
        if not row.isTemporary
    ]


def read_live_catalog(spark: SparkSession, schemas: Sequence[str]) -> DataFrame:
    """Return one row per column of each persistent table and view in ``schemas``. Reads no data."""
    relations, columns = [], []
    for schema in dict.fromkeys(name.lower() for name in schemas):
        for relation in list_relations(spark, schema):
            table_key = relation.schema, relation.name
            relations.append(
                (*table_key, "VIEW" if relation.kind() == "view" else "BASE TABLE")
            )
            fields = relation.read().dtypes
            columns += [
                (*table_key, *field, pos) for pos, field in enumerate(fields, start=1)
            ]
    key_ddl = "table_schema string, table_name string"
    return build_catalog_report(
        create_report_df(spark, relations, f"{key_ddl}, table_type string"),
        create_report_df(
            spark,
            columns,
            f"{key_ddl}, column_name string, data_type string, ordinal_position int",
        ),
    )
