"""Table partitioning and bucketing.

Integer, date and boolean columns are used directly as partition columns. Other types cannot be:
Spark reads an empty-string partition value back as null, and file systems restrict the length,
case and characters of directory names. Such a column stays in the data files, and the table gets
a *hidden partition column* derived from it. The suffix of the hidden column's name identifies the
transform, so the layout can be recovered from the catalog alone. Likewise, a table bucketed by an
expression gets a hidden column containing the expression's hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablewright.errors import ColumnMismatch
from tablewright.functions.sql import (
    all_not_null_sql,
    as_sql,
    join_identifiers,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from tablewright.operators.skew import estimate_size_bytes, rebalance_by

_IDENTITY_SUFFIX = "__folder"
_NULL_PARTITION_VALUE = "_null"
_KEY_BUCKET_COLUMN = "key__bucket"
_BUCKET_BYTES = 256 << 20

# SQL templates that derive partition values, keyed by the hidden partition column's suffix.
_PARTITION_TRANSFORMS = {
    _IDENTITY_SUFFIX: (
        r"IF(string({0}) RLIKE '^[0-9a-z-]{{1,40}}\\z', string({0}), '_' || md5(string({0})))"
    ),
    "__day_folder": "string(date({0}))",
    "__month_folder": "string(trunc(date({0}), 'month'))",
}
_DIRECT_PARTITION_TYPES = (IntegralType, DateType, BooleanType)


def day_of(column: str) -> str:
    """Return a ``Layout.partition_by`` entry for the day of a timestamp column."""
    return f"{column}__day_folder"


def month_of(column: str) -> str:
    """Return a ``Layout.partition_by`` entry for the month of a date or timestamp column."""
    return f"{column}__month_folder"


def folder_source(name: str) -> str:
    """Return the source column of a hidden partition column, or ``name`` for any other column."""
    suffix = next(
        (suffix for suffix in _PARTITION_TRANSFORMS if name.endswith(suffix)), ""
    )
    return name.removesuffix(suffix)


def is_hidden(name: str) -> bool:
    """Return whether ``name`` is a hidden partition or bucket column."""
    return name == _KEY_BUCKET_COLUMN or folder_source(name) != name


def without_hidden(rows: DataFrame) -> DataFrame:
    """Drop the hidden partition and bucket columns."""
    hidden_columns = list(filter(is_hidden, rows.columns))
    return rows.drop(*hidden_columns) if hidden_columns else rows


def plan_partition_reads(
    schema: StructType, columns: Sequence[str]
) -> list[tuple[str, list[str]]]:
    """Return disjoint SQL predicates over a table, each with select expressions for ``columns``.

    Where string partition values are not hashed, the source columns are read from those values.
    A filter on a source column then becomes a partition filter, enabling partition pruning.
    """
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    partition_columns = {
        name: quote_identifier(name + _IDENTITY_SUFFIX)
        for name in string_columns
        if name + _IDENTITY_SUFFIX in schema.names
    }
    if not partition_columns:
        return [("true", quote_identifiers(columns))]
    unhashed_predicate = " AND ".join(
        f"({c} = '{_NULL_PARTITION_VALUE}' OR left({c}, 1) != '_')"
        for c in partition_columns.values()
    )
    select_exprs = [
        (
            f"nullif({partition_columns[name]}, '{_NULL_PARTITION_VALUE}') AS {quote_identifier(name)}"
            if name in partition_columns
            else quote_identifier(name)
        )
        for name in columns
    ]
    return [
        (f"NOT ({unhashed_predicate})", quote_identifiers(columns)),
        (unhashed_predicate, select_exprs),
    ]


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and bucketing specification.

    Attributes:
        partition_by: Low-cardinality columns, such as a date. A keyed write then rewrites only
            the affected partitions.
        bucket_by: High-cardinality columns or SQL expressions. A write whose key includes them
            never shuffles the existing rows.
        buckets: The number of buckets.
        gather: Whether to shuffle rows by partition and bucket before writing. The shuffle is
            unnecessary if each write targets a single partition.
    """

    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    gather: bool = True

    def __post_init__(self) -> None:
        if bool(self.bucket_by) != (self.buckets > 0):
            raise ValueError("bucket_by and a positive number of buckets go together")

    @classmethod
    def bucketed_for(cls, rows: DataFrame, *key: str) -> Layout:
        """Return a layout bucketed by ``key``, sized for ``rows``, with at least one bucket per core."""
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            bucket_by=key,
            buckets=max(cores, estimate_size_bytes(rows) // _BUCKET_BYTES),
        )

    def resolve(self, schema: StructType) -> Layout:
        """Return a copy that uses hidden partition columns for unsupported partition types."""
        column_types = {field.name.lower(): field.dataType for field in schema}

        def resolve_partition_column(name: str) -> str:
            source = folder_source(name)
            if source.lower() not in column_types:
                raise ColumnMismatch(missing=[source])
            is_partitionable = source != name or isinstance(
                column_types[name.lower()], _DIRECT_PARTITION_TYPES
            )
            return name if is_partitionable else name + _IDENTITY_SUFFIX

        return replace(
            self, partition_by=tuple(map(resolve_partition_column, self.partition_by))
        )

    @property
    def folder_columns(self) -> list[str]:
        """The hidden partition columns of this resolved layout."""
        return [name for name in self.partition_by if folder_source(name) != name]

    def bucket_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the bucket keys if all are in ``columns``, otherwise the hidden hash column."""
        keys_are_columns = {key.lower() for key in self.bucket_by} <= {
            name.lower() for name in columns
        }
        return list(self.bucket_by) if keys_are_columns else [_KEY_BUCKET_COLUMN]

    def with_hidden_fields(self, schema: StructType) -> StructType:
        """Return ``schema`` with the hidden columns of this resolved layout appended."""
        hidden_fields = [
            StructField(name, StringType()) for name in self.folder_columns
        ]
        if _KEY_BUCKET_COLUMN in self.bucket_columns(schema.names):
            hidden_fields.append(StructField(_KEY_BUCKET_COLUMN, LongType()))
        return StructType([*schema, *hidden_fields])

    def with_hidden(self, rows: DataFrame) -> DataFrame:
        """Add any hidden columns of this resolved layout that are missing from ``rows``."""
        hidden_exprs = {}
        for name in self.folder_columns:
            source = folder_source(name)
            transform_sql = _PARTITION_TRANSFORMS[name.removeprefix(source)].format(
                quote_identifier(source)
            )
            hidden_exprs[name] = f"coalesce({transform_sql}, '{_NULL_PARTITION_VALUE}')"
        if _KEY_BUCKET_COLUMN in self.bucket_columns(rows.columns):
            key_exprs = [as_sql(rows, key) for key in self.bucket_by]
            hidden_exprs[_KEY_BUCKET_COLUMN] = (
                f"IF({all_not_null_sql(key_exprs)}, xxhash64({', '.join(key_exprs)}), NULL)"
            )
        missing_columns = {
            name: F.expr(sql)
            for name, sql in hidden_exprs.items()
            if name not in rows.columns
        }
        return rows.withColumns(missing_columns) if missing_columns else rows

    def partition(self) -> Column:
        """Return partition values as a struct of strings. Requires the hidden partition columns."""
        string_exprs = (
            f"string({name}) AS {name}" for name in quote_identifiers(self.partition_by)
        )
        return F.expr(f"struct({', '.join(string_exprs)})")

    def has_partition_per_value_of(self, columns: Sequence[str]) -> bool:
        """Return whether this resolved layout is identity-partitioned by exactly ``columns``."""
        return {
            name.removesuffix(_IDENTITY_SUFFIX) for name in self.partition_by
        } == set(columns)

    def is_null(self) -> Column:
        """Return a filter for the partition whose source columns are all null."""
        return self.is_in(
            [
                [
                    _NULL_PARTITION_VALUE if is_hidden(name) else None
                    for name in self.partition_by
                ]
            ]
        )

    def rows_per_partition(self, rows: DataFrame) -> dict[Row, int]:
        """Collect row counts per partition. The result is no larger than the catalog's listing."""
        grouped = self.with_hidden(rows).groupBy(*quote_identifiers(self.partition_by))
        counts_df = grouped.agg(F.expr("count(*) AS _rows")).select(
            self.partition(), "_rows"
        )
        return dict(counts_df.collect())

    def is_in(self, partitions: Iterable[Sequence[str | None]]) -> Column:
        """Return a filter for ``partitions`` that lets Spark prune all other partitions."""

        def to_array_sql(values: Iterable[str]) -> str:
            return f"array({', '.join(values)})"

        partition_sql = to_array_sql(
            f"string({name})" for name in quote_identifiers(self.partition_by)
        )
        partition_literals = [
            to_array_sql(
                "string(NULL)" if value is None else text_literal(value)
                for value in partition
            )
            for partition in partitions
        ]
        return F.expr(
            f"{partition_sql} IN ({', '.join(partition_literals)})"
            if partition_literals
            else "false"
        )

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition and bucket to avoid writing many small files.

        A skewed partition or bucket, such as the one for nulls, is split across multiple tasks.
        """
        if self.gather and self.bucket_by:
            bucket_sql = f"pmod(hash({join_identifiers(self.bucket_columns(rows.columns))}), {self.buckets})"
            bucketed_df = rows.withColumn("_bucket", F.expr(bucket_sql))
            return rebalance_by(bucketed_df, [*self.partition_by, "_bucket"]).drop(
                "_bucket"
            )
        return (
            rebalance_by(rows, self.partition_by)
            if self.gather and self.partition_by
            else rows
        )
