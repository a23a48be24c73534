"""String column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.sql import as_column, quote_identifier, text_literal


def affix_string(text: str | Column, literal: str, location: str = "append") -> Column:
    """Append or prepend ``literal`` to ``text``, preserving nulls."""
    if location not in ("append", "prepend"):
        raise ValueError(f"location must be 'append' or 'prepend', not {location!r}")
    parts = [as_column(text), F.lit(literal)]
    return F.concat(*(parts if location == "append" else reversed(parts)))


def differing_columns(left: str, right: str, columns: Iterable[str]) -> Column:
    """Return sorted, comma-separated names of columns that differ in two structs or aliased rows.

    Uses null-safe equality. Returns an empty string if no columns differ.
    """
    diff_exprs = [
        f"IF({left}.{quote_identifier(name)} <=> {right}.{quote_identifier(name)}, NULL, {text_literal(name)})"
        for name in sorted(columns)
    ]
    return F.concat_ws(",", *map(F.expr, diff_exprs))
