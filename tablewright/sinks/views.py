"""Persistent views."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablewright.functions.sql import join_identifiers
from tablewright.operators.contracts import Contract
from tablewright.relations import RelationMetadata, Relation
from tablewright.sinks.swap import execute_swap
from tablewright.sinks.target import STAGING_SUFFIX, Target


def write_view(
    spark: SparkSession, name: str, query: str, contract: Contract | None = None
) -> Relation:
    """Create a view from the SQL ``query``, replacing any table or view with the same name.

    A contract defines the view's columns, but its constraints are not enforced, since a view
    stores no data. The view's column types evolve when its source types widen.
    """
    if contract:
        contract.schema_for(spark.sql(query))
        query = f"SELECT {join_identifiers(contract.names)} FROM (\n{query}\n)"
    view = Relation.named(spark, name)
    view.create_schema()
    target = Target.open(view)
    new_view = view.sibling(STAGING_SUFFIX) if target.is_table else view
    spark.sql(
        f"CREATE OR REPLACE VIEW {new_view.sql} WITH SCHEMA TYPE EVOLUTION AS {query}"
    )
    if target.is_table:
        execute_swap(new_view, RelationMetadata("view"), view, target.description)
    return view
