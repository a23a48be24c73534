"""Helpers for building Spark SQL identifiers, literals and expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expression = str | Column


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so reserved words, spaces and dots are safe."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as an identifier."""
    return [quote_identifier(name) for name in names]


def join_identifiers(names: Iterable[str]) -> str:
    """Quote the identifiers and join them with commas."""
    return ", ".join(quote_identifiers(names))


def text_literal(value: object) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: str | Column) -> Column:
    """Convert an unquoted column name to a ``Column``. A ``Column`` is returned unchanged."""
    return F.expr(quote_identifier(column)) if isinstance(column, str) else column


def as_sql(df: DataFrame, expr: str) -> str:
    """Quote ``expr`` if it names a column of ``df``; otherwise parenthesize it as SQL."""
    is_column_name = expr.lower() in (name.lower() for name in df.columns)
    return quote_identifier(expr) if is_column_name else f"({expr})"


def as_expression(df: DataFrame, expr: Expression) -> Column:
    """Convert a column name, SQL expression or ``Column`` to a ``Column`` over ``df``."""
    return F.expr(as_sql(df, expr)) if isinstance(expr, str) else expr


def all_not_null_sql(expressions: Iterable[str]) -> str:
    """Build a SQL predicate that is true when all ``expressions`` are non-null."""
    return (
        "("
        + " AND ".join(f"{expression} IS NOT NULL" for expression in expressions)
        + ")"
    )
