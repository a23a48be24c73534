"""Column type families, contract type aliases and lossless type widening."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    CharType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tablewright.functions.sql import as_column

# Maps SQL database type names to type families. Any type name not listed here is treated as its
# own family.
TYPE_FAMILIES = {
    "int": "integer",
    "bigint": "integer",
    "integer signed": "integer",
    "integer unsigned": "integer",
    "string": "text",
    "varchar": "text",
    "timestamp": "datetime",
}

# Maps SQL database type names that Spark does not support to compatible Spark types.
SPARK_TYPE_ALIASES = {
    "text": "string",
    "tinytext": "string",
    "mediumtext": "string",
    "longtext": "string",
    "varchar": "string",
    "json": "string",
    "time": "string",
    "blob": "binary",
    "datetime": "timestamp_ntz",
    "bool": "boolean",
    "mediumint": "int",
    "integer signed": "int",
    "tinyint unsigned": "smallint",
    "smallint unsigned": "int",
    "int unsigned": "bigint",
    "integer unsigned": "bigint",
    "bigint unsigned": "decimal(20,0)",
}

# Decimal precision required by each integer type.
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}
_MAX_DECIMAL_PRECISION = 38

_SPARK_FAMILIES = (
    (IntegralType, "integer"),
    (DecimalType, "decimal"),
    ((FloatType, DoubleType), "float"),
    ((StringType, VarcharType, CharType), "text"),
    ((TimestampType, TimestampNTZType), "datetime"),
)

# Spark exposes char and varchar as string and stores the declared type under this metadata key.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def type_family_from_name(type_name_column: str | Column) -> Column:
    """Map each type name in a string column to its type family."""
    lowercase_name = F.lower(as_column(type_name_column))
    family_map = F.create_map(
        *[F.lit(text) for pair in TYPE_FAMILIES.items() for text in pair]
    )
    return F.coalesce(F.try_element_at(family_map, lowercase_name), lowercase_name)


def type_family(data_type: DataType) -> str:
    """Return the family of a Spark type, ignoring width, length and time zone."""
    for types, family in _SPARK_FAMILIES:
        if isinstance(data_type, types):
            return family
    return data_type.simpleString()


def parse_spark_type(type_name: str) -> DataType:
    """Parse a Spark or SQL database type name into a Spark type."""
    normalized_name = re.sub(r"\s+", " ", type_name.strip())
    return DataType.fromDDL(
        SPARK_TYPE_ALIASES.get(normalized_name.lower(), normalized_name)
    )


def declared_schema(df: DataFrame) -> StructType:
    """Return the table schema for ``df``, with char/varchar lengths and all columns nullable."""
    fields = []
    for field in df.schema.toNullable():
        char_varchar_ddl = field.metadata.get(_CHAR_VARCHAR_METADATA_KEY)
        data_type = (
            DataType.fromDDL(char_varchar_ddl) if char_varchar_ddl else field.dataType
        )
        metadata = (
            {"comment": field.metadata["comment"]}
            if "comment" in field.metadata
            else {}
        )
        fields.append(StructField(field.name, data_type, metadata=metadata))
    return StructType(fields)


def wider_type(existing: DataType, incoming: DataType) -> DataType:
    """Return a lossless common type for both inputs, or ``existing`` if there is none."""
    if isinstance(existing, IntegralType) and isinstance(incoming, IntegralType):
        return max(existing, incoming, key=_integer_digits_and_scale)
    exact_numeric_types = (IntegralType, DecimalType)
    if isinstance(existing, exact_numeric_types) and isinstance(
        incoming, exact_numeric_types
    ):
        int_digits, scale = map(
            max,
            _integer_digits_and_scale(existing),
            _integer_digits_and_scale(incoming),
        )
        if (int_digits, scale) != _integer_digits_and_scale(
            existing
        ) and int_digits + scale <= _MAX_DECIMAL_PRECISION:
            return DecimalType(int_digits + scale, scale)
    if isinstance(existing, FloatType) and isinstance(incoming, DoubleType):
        return incoming
    bounded_string_types = (VarcharType, CharType)
    if isinstance(existing, bounded_string_types) and isinstance(incoming, StringType):
        return StringType()
    if isinstance(existing, bounded_string_types) and isinstance(
        incoming, bounded_string_types
    ):
        return (
            VarcharType(incoming.length)
            if incoming.length > existing.length
            else existing
        )
    return existing


def _integer_digits_and_scale(data_type: DataType) -> tuple[int, int]:
    """Return the number of digits before and after the decimal point."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return _INTEGER_DIGITS[type(data_type)], 0
