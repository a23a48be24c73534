"""Key normalization, surrogate keys and row hashes."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.sql import Expression, as_column, quote_identifier

Key = Expression | Sequence[Expression] | None

_NAME_LIST_PATTERN = re.compile(r"\w+(\s*,\s*\w+)+")


def normalize_key(key: Key) -> list[Expression]:
    """Normalize a key to a list of column names, SQL expressions or ``Column`` objects.

    ``None``, an empty string and an empty list all mean "no key". ``"a, b"`` means ``["a", "b"]``.
    """
    if isinstance(key, Column):
        return [key]
    if not isinstance(key, str):
        return list(key or ())
    text = key.strip()
    if _NAME_LIST_PATTERN.fullmatch(text):
        return [name.strip() for name in text.split(",")]
    return [text] if text else []


def surrogate_key(*columns: str | Column) -> Column:
    """Return the MD5 hex digest of the values cast to strings and joined by ``|``.

    Nulls become empty strings and timestamps are truncated to seconds. Delimiters are not escaped,
    so distinct values can collide; ``operators.keys.find_surrogate_key_collisions`` detects this.
    """
    return F.md5(
        F.concat_ws("|", *[_to_key_string(as_column(column)) for column in columns])
    )


def _to_key_string(value: Column) -> Column:
    text = value.cast("string")
    is_timestamp = F.startswith(F.typeof(value), F.lit("timestamp"))
    return F.coalesce(
        F.when(is_timestamp, F.substring_index(text, ".", 1)).otherwise(text), F.lit("")
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to the position of nulls."""
    hash_args = ", ".join(
        f"{quote_identifier(name)} IS NULL, {quote_identifier(name)}"
        for name in columns
    )
    return F.expr(f"xxhash64({hash_args})")
