"""Lossless serialization of values such as progress markers, and exact monetary sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from tablewright.functions.sql import quote_identifier


def to_lossless_string(value: Column, data_type: DataType) -> Column:
    """Serialize to a string that round-trips in any session. Timestamps keep their UTC offset."""
    if isinstance(data_type, TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    return value.cast("string")


def sum_money(column_name: str) -> Column:
    """Sum a monetary column exactly as ``decimal(38,2)``. Return null if it has no values."""
    return F.expr(f"sum(CAST({quote_identifier(column_name)} AS decimal(38,2)))")
