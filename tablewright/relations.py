"""Read, inspect and run DDL on catalog tables and views."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.sql import join_identifiers, quote_identifier, text_literal
from tablewright.layout import Layout, is_hidden, plan_partition_reads
from tablewright.operators.rows import union_all

# With this table option, an overwrite replaces only the partitions present in the incoming data.
_DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}

# During a partition overwrite, a backup table with this suffix holds the previous rows, and the
# table property lists the affected partitions.
DISPLACED_SUFFIX = "__displaced"
DISPLACED_PARTITIONS_PROPERTY = "tablewright.displaced_partitions"
# Metadata the catalog does not preserve: it moves partition columns last and records only the
# physical bucket columns.
_COLUMN_ORDER_PROPERTY = "tablewright.column_order"
_BUCKET_KEY_PROPERTY = "tablewright.bucket_key"


@dataclass(frozen=True)
class RelationMetadata:
    """Catalog metadata for a relation. ``kind`` is 'table' or 'view'."""

    kind: str
    layout: Layout = Layout()
    properties: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    comment: str | None = None
    external: bool = False


@dataclass(frozen=True)
class Relation:
    """A reference to the table or view ``schema.name``, which may not exist."""

    spark: SparkSession
    schema: str
    name: str

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Relation:
        """Parse ``"schema.name"`` or ``"name"``, defaulting to the session's current schema."""
        parts = [part.strip("`") for part in name.split(".")]
        if len(parts) > 2 or not all(parts):
            raise ValueError(
                f"a relation is named 'schema.name' or 'name', not {name!r}"
            )
        schema = parts[0] if len(parts) == 2 else spark.catalog.currentDatabase()
        return cls(spark, schema, parts[-1])

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def sql(self) -> str:
        """The quoted, schema-qualified name."""
        return f"{quote_identifier(self.schema)}.{quote_identifier(self.name)}"

    def sibling(self, suffix: str) -> Relation:
        """Return a relation in the same schema with ``suffix`` appended to the name."""
        return replace(self, name=self.name + suffix)

    def scan(self) -> DataFrame:
        """Read the rows as stored, including any hidden columns."""
        return self.spark.table(self.sql)

    def read(self) -> DataFrame:
        """Read the rows as of the last completed write, in their original column order."""
        df, properties = self.scan(), self.properties()
        if partitions := displaced_partitions(properties):
            unchanged = df.where(~self.describe().layout.is_in(partitions))
            df = unchanged.unionByName(self.sibling(DISPLACED_SUFFIX).scan())
        visible_columns = _get_visible_column_names(df, properties)
        if visible_columns == df.columns:
            return df
        partition_reads = plan_partition_reads(df.schema, visible_columns)
        return union_all(
            df.where(predicate).selectExpr(*columns)
            for predicate, columns in partition_reads
        )

    def readable_sql(self) -> str:
        """Return SQL for a view's ``FROM`` clause that exposes the same columns as ``read``."""
        df = self.scan()
        visible_columns = _get_visible_column_names(df, self.properties())
        if visible_columns == df.columns:
            return self.sql
        selects = [
            f"SELECT {', '.join(columns)} FROM {self.sql} WHERE {predicate}"
            for predicate, columns in plan_partition_reads(df.schema, visible_columns)
        ]
        return f"({' UNION ALL '.join(selects)})"

    def properties(self) -> dict[str, str]:
        """Return the properties of an existing relation.

        Uses the JVM catalog because SQL output redacts properties containing words such as "url".
        """
        session_state = self.spark._jsparkSession.sessionState()
        identifier = session_state.sqlParser().parseTableIdentifier(self.sql)
        entries = (
            session_state.catalog()
            .getTempViewOrPermanentTableMetadata(identifier)
            .properties()
            .toList()
        )
        return {
            entry._1(): entry._2()
            for entry in map(entries.apply, range(entries.size()))
        }

    def exists(self) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.sql)

    def kind(self) -> str | None:
        """Return 'table', 'view', or ``None`` if the relation does not exist."""
        if not self.exists():
            return None
        return (
            "view"
            if self.spark.catalog.getTable(self.sql).tableType == "VIEW"
            else "table"
        )

    def describe(self) -> RelationMetadata | None:
        """Return the catalog metadata, or ``None`` if the relation does not exist."""
        if not self.exists():
            return None
        statement = f"DESCRIBE TABLE EXTENDED {self.sql} AS JSON"
        entry = json.loads(self.spark.sql(statement).collect()[0][0])
        properties = self.properties() if "table_properties" in entry else {}
        bucket_by = json.loads(properties.get(_BUCKET_KEY_PROPERTY, "[]")) or entry.get(
            "bucket_columns", ()
        )
        return RelationMetadata(
            kind="view" if entry["type"] == "VIEW" else "table",
            layout=Layout(
                tuple(entry.get("partition_columns", ())),
                tuple(bucket_by),
                entry.get("num_buckets", 0),
            ),
            properties=properties,
            options=entry.get("storage_properties", {}),
            comment=entry.get("comment"),
            external=entry["type"] == "EXTERNAL",
        )

    def create_schema(self) -> None:
        """Create the relation's schema if it does not exist."""
        if not self.spark.catalog.databaseExists(quote_identifier(self.schema)):
            create_schema(self.spark, self.schema)

    def create_table(self, schema: StructType, metadata: RelationMetadata) -> None:
        """Create an empty Parquet table with a resolved layout."""
        layout = metadata.layout
        properties = dict(metadata.properties)
        columns_ddl = layout.with_hidden_fields(schema).toDDL()
        clauses = [f"CREATE TABLE {self.sql} ({columns_ddl}) USING parquet"]
        if layout.partition_by:
            clauses.append(f"OPTIONS {_format_properties(_DYNAMIC_OVERWRITE)}")
            clauses.append(f"PARTITIONED BY ({join_identifiers(layout.partition_by)})")
            properties[_COLUMN_ORDER_PROPERTY] = json.dumps(schema.names)
        if layout.bucket_by:
            bucket_columns = join_identifiers(layout.bucket_columns(schema.names))
            clauses.append(
                f"CLUSTERED BY ({bucket_columns}) INTO {layout.buckets} BUCKETS"
            )
            properties[_BUCKET_KEY_PROPERTY] = json.dumps(list(layout.bucket_by))
        if metadata.comment:
            clauses.append(f"COMMENT {text_literal(metadata.comment)}")
        if properties:
            clauses.append(f"TBLPROPERTIES {_format_properties(properties)}")
        self.spark.sql(" ".join(clauses))

    def drop(self, kind: str | None = None) -> None:
        """Drop the table or view if it exists. Pass ``kind`` to skip the catalog lookup."""
        if kind := kind or self.kind():
            self.spark.sql(f"DROP {kind} {self.sql}")

    def truncate(self) -> None:
        """Remove all rows."""
        self.spark.sql(f"TRUNCATE TABLE {self.sql}")

    def rename(self, target: Relation, metadata: RelationMetadata) -> None:
        """Rename the relation to ``target``, which must not exist. No data is rewritten."""
        self.spark.sql(f"ALTER {metadata.kind} {self.sql} RENAME TO {target.sql}")
        if not metadata.external:
            target.find_partitions(metadata)

    def find_partitions(self, metadata: RelationMetadata | None = None) -> None:
        """Sync the catalog's partition metadata with the table directory.

        A rename moves the directory but leaves partition locations stale. Without a sync, the table
        would read as empty, and dropping it would delete the partitions of any table that reused
        its old name.
        """
        if (metadata or self.describe()).layout.partition_by:
            self.spark.sql(f"REPAIR TABLE {self.sql} SYNC PARTITIONS")

    def drop_partitions(self, partitions: Collection[Row]) -> None:
        """Drop partitions, each specified as a row of string partition values."""
        if partitions:
            self._alter(
                f"DROP IF EXISTS {', '.join(map(_format_partition_spec, partitions))}"
            )

    def overwrite_dynamically(self, metadata: RelationMetadata) -> None:
        """Enable dynamic partition overwrite on a table not created by ``create_table``."""
        if not _DYNAMIC_OVERWRITE.items() <= metadata.options.items():
            self._alter(f"SET SERDEPROPERTIES {_format_properties(_DYNAMIC_OVERWRITE)}")
            self.spark.catalog.refreshTable(self.sql)

    def set_properties(self, properties: Mapping[str, object]) -> None:
        """Set table properties in a single statement."""
        if properties:
            self._alter(f"SET TBLPROPERTIES {_format_properties(properties)}")

    def unset_properties(self, keys: Sequence[str]) -> None:
        """Remove table properties."""
        self._alter(
            f"UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(text_literal, keys))})"
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql} {clause}")


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist, at ``location`` or in the default warehouse."""
    location_clause = f" LOCATION {text_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)}{location_clause}"
    )


def displaced_partitions(properties: Mapping[str, str]) -> list[Row]:
    """Return the partitions whose overwrite has started but not completed."""
    return [
        Row(**values)
        for values in json.loads(properties.get(DISPLACED_PARTITIONS_PROPERTY, "[]"))
    ]


def _get_visible_column_names(
    df: DataFrame, properties: Mapping[str, str]
) -> list[str]:
    names = dict.fromkeys(
        [*json.loads(properties.get(_COLUMN_ORDER_PROPERTY, "[]")), *df.columns]
    )
    return [name for name in names if name in df.columns and not is_hidden(name)]


def _format_partition_spec(values: Row) -> str:
    pairs = (
        f"{quote_identifier(name)} = {'NULL' if value is None else text_literal(value)}"
        for name, value in values.asDict().items()
    )
    return f"PARTITION ({', '.join(pairs)})"


def _format_properties(properties: Mapping[str, object]) -> str:
    pairs = (
        f"{text_literal(key)} = {text_literal(value)}"
        for key, value in properties.items()
    )
    return f"({', '.join(pairs)})"
