"""Align DataFrames to a target schema and evolve schemas to fit incoming data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, StringType, StructField, StructType, VarcharType

from tablewright.errors import ColumnMismatch
from tablewright.functions.sql import (
    Expression,
    as_column,
    as_expression,
    quote_identifier,
    text_literal,
)
from tablewright.functions.types import declared_schema, wider_type


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ColumnMismatch`` if any of ``names`` is missing from ``df`` (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise ColumnMismatch(missing=missing)


def widen_schema(
    target_df: DataFrame, source_df: DataFrame, *, add_new: bool = False
) -> StructType:
    """Return the target schema with each type widened to fit the source column of the same name.

    Column order is preserved and types are never narrowed. With ``add_new``, source-only columns
    are appended.
    """
    unmatched_fields = {
        field.name.lower(): field for field in declared_schema(source_df)
    }
    fields = []
    for field in declared_schema(target_df):
        source_field = unmatched_fields.pop(field.name.lower(), field)
        data_type = wider_type(field.dataType, source_field.dataType)
        fields.append(StructField(field.name, data_type, metadata=field.metadata))
    return StructType(fields + list(unmatched_fields.values()) if add_new else fields)


def align_columns(
    df: DataFrame, schema: StructType, *, fill_missing: bool = False
) -> DataFrame:
    """Rename, reorder and cast the columns of ``df`` to match ``schema``.

    Columns are matched by name, ignoring case, and extra columns are dropped. Missing columns
    raise ``ColumnMismatch``, or are filled with nulls if ``fill_missing`` is set.
    """
    if not fill_missing:
        require_columns(df, schema.names)
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in schema:
        source_field = source_fields.get(field.name.lower())
        has_length_limit = isinstance(field.dataType, (VarcharType, CharType))
        data_type = StringType() if has_length_limit else field.dataType
        if source_field and (source_field.name, source_field.dataType) == (
            field.name,
            data_type,
        ):
            columns.append(quote_identifier(field.name))
        else:
            value = as_column(source_field.name) if source_field else F.lit(None)
            columns.append(value.cast(data_type).alias(field.name))
    is_aligned = (
        all(isinstance(column, str) for column in columns)
        and schema.names == df.columns
    )
    return df if is_aligned else df.select(*columns)


def update_column(
    df: DataFrame, name: str, value: Expression, where: Expression | None = None
) -> DataFrame:
    """Set a column to ``value``, preserving its type, optionally only on rows matching ``where``."""
    require_columns(df, [name])
    field = next(field for field in df.schema if field.name.lower() == name.lower())
    updated_col = as_expression(df, value).cast(field.dataType)
    if where is not None:
        updated_col = F.when(as_expression(df, where), updated_col).otherwise(
            as_column(field.name)
        )
    return df.withColumn(field.name, updated_col)


def report_type_changes(df: DataFrame, old_schema: StructType) -> DataFrame:
    """Return one row per column with its old type, new type and non-null count, in a single scan.

    ``n_too_wide`` counts the values that cannot be cast to the old type.
    """
    new_types, stack_args = dict(df.dtypes), []
    for field in old_schema:
        column = quote_identifier(field.name)
        old_type = field.dataType.simpleString()
        cast_sql = (
            column
            if old_type == new_types[field.name]
            else f"try_cast({column} AS {old_type})"
        )
        stack_args += map(text_literal, (field.name, old_type, new_types[field.name]))
        stack_args += f"count({column})", f"count({column}) - count({cast_sql})"
    return df.selectExpr(
        f"stack({len(old_schema)}, {', '.join(stack_args)})"
        " AS (column_name, type_before, type_after, n_values, n_too_wide)"
    )
