"""Collation-aware keys that compare strings as a SQL database would."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.keys import Key, normalize_key
from tablewright.functions.sql import Expression, as_expression

# Primary strength of the default Unicode collation: case, accents and Unicode normalization form
# are ignored, while punctuation and spaces are significant.
IGNORE_CASE_AND_ACCENTS = "UNICODE_CI_AI"


def collated_key(df: DataFrame, key: Key, collation: str | None) -> list[Expression]:
    """Return the key expressions with ``collation``, if given, applied to those of string type."""
    key_parts = normalize_key(key)
    if collation is None:
        return key_parts
    key_columns = [as_expression(df, part) for part in key_parts]
    return [
        F.collate(column, collation) if isinstance(field.dataType, StringType) else part
        for part, column, field in zip(
            key_parts, key_columns, df.select(*key_columns).schema
        )
    ]
