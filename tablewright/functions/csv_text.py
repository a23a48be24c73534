"""Strict parsing of RFC 4180 records and typed fields.

Spark's CSV reader repairs malformed quoting, and its casts trim and round. In manually maintained
files, such errors should be reported rather than silently corrected. The patterns use possessive
quantifiers, so they run in linear time and cannot overflow the stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    TimestampType,
    VarcharType,
)

from tablewright.functions.times import TIME_PATTERN, DATE_PATTERN
from tablewright.functions.types import type_family

_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_UNFINISHED_RECORD = rf'(?:{_FIELD},)*+"[^"]*+(?:""[^"]*+)*+'

# Required value format for each type family.
VALUE_PATTERNS = {
    "integer": r"-?\d{1,18}",
    "float": r"-?\d++(\.\d++)?",
    "boolean": r"(?i:true|false)",
    "date": DATE_PATTERN,
    "datetime": f"{DATE_PATTERN} {TIME_PATTERN}",
}


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text`` is a valid record prefix ending in an unterminated quoted field."""
    return text.rlike(rf"\A{_UNFINISHED_RECORD}\z")


def is_well_quoted(record: Column) -> Column:
    """Check whether the record's quotes and line breaks conform to RFC 4180."""
    return record.rlike(rf"\A{_RECORD}\z")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.rlike(r'\A[^"\r\n]*+\z'), F.split(record, ",")).when(
        is_well_quoted(record), F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def join_fields(fields: Column) -> Column:
    """Join ``fields`` into a CSV record, quoting every field."""
    escaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('"'), F.lit('""'))
    )
    return F.concat(F.lit('"'), F.array_join(escaped, '","'), F.lit('"'))


def parse_header(record: Column) -> Column:
    """Return the header's column names, or null if it is malformed or has duplicate names."""
    names = split_fields(record)
    return F.when(F.size(F.array_distinct(names)) == F.size(names), names)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless the entire string is valid."""
    pattern = _get_value_pattern(data_type)
    value = cast_value(text, data_type)
    return value if pattern is None else F.when(text.rlike(rf"\A{pattern}\z"), value)


def cast_value(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` without format validation. Timestamps are read as UTC in any session zone."""
    if isinstance(data_type, TimestampType):
        text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return text if type_family(data_type) == "text" else text.try_cast(data_type)


def _get_value_pattern(data_type: DataType) -> str | None:
    if isinstance(data_type, DecimalType):
        int_digits = max(data_type.precision - data_type.scale, 1)
        fraction_pattern = rf"(\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        return rf"-?\d{{1,{int_digits}}}{fraction_pattern}"
    if isinstance(data_type, (VarcharType, CharType)):
        return rf"(?s:.{{0,{data_type.length}}})"
    return VALUE_PATTERNS.get(type_family(data_type))
