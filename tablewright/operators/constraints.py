"""Table constraints and the queries that detect violations.

Parquet tables do not enforce constraints, so each one is validated with a query. All follow SQL
semantics: a check that evaluates to null passes, and a key containing a null is neither a
duplicate nor an orphan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConstraintViolation
from tablewright.functions.collation import collated_key
from tablewright.functions.keys import normalize_key
from tablewright.functions.sql import (
    all_not_null_sql,
    as_column,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from tablewright.operators.joins import flag_matches, matching, not_matching
from tablewright.operators.rows import union_all

# Matches a column name followed by a prefix length, e.g. "color(10)".
_PREFIX_KEY_PATTERN = re.compile(r"(?P<name>.+?)\s*\((?P<length>\d+)\)")
_ROW_COUNT_EXPR = "count(*) AS n_rows"


@dataclass
class NotNull:
    """Requires all ``columns`` to be non-null."""

    columns: str | Sequence[str]
    name: str = ""

    def __post_init__(self) -> None:
        self.columns = normalize_key(self.columns)
        self.name = self.name or f"not null ({', '.join(self.columns)})"

    @property
    def broken(self) -> str:
        """SQL predicate that is true for violating rows and false otherwise (never null)."""
        return f"NOT {all_not_null_sql(quote_identifiers(self.columns))}"


@dataclass
class Check:
    """Requires the SQL ``expression`` to evaluate to true or null."""

    expression: str
    name: str = ""

    def __post_init__(self) -> None:
        self.name = self.name or f"check ({self.expression})"

    @property
    def broken(self) -> str:
        """SQL predicate that is true for violating rows and false otherwise (never null)."""
        return f"(({self.expression}) IS FALSE)"


@dataclass
class Unique:
    """Requires ``columns`` to form a unique key. ``"color(10)"`` compares a 10-character prefix."""

    columns: str | Sequence[str]
    name: str = ""
    collation: str | None = None

    def __post_init__(self) -> None:
        self.columns = normalize_key(self.columns)
        self.name = self.name or f"unique ({', '.join(self.columns)})"

    def key(self, df: DataFrame) -> dict[str, Column]:
        """Map each key column name in the ``violations`` output to its expression."""
        key_exprs = {}
        for column in self.columns:
            if prefix_match := _PREFIX_KEY_PATTERN.fullmatch(column):
                name, length = prefix_match.group("name", "length")
                key_exprs[f"{name}_prefix"] = F.substring(
                    as_column(name), 1, int(length)
                )
            else:
                key_exprs[column] = as_column(column)
        return dict(
            zip(key_exprs, collated_key(df, list(key_exprs.values()), self.collation))
        )

    def violations(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return one row per duplicate key, with ``n_rows`` and any ``extra_aggs``."""
        key_exprs = self.key(df)
        return (
            df.withColumns(key_exprs)
            .where(all_not_null_sql(quote_identifiers(key_exprs)))
            .groupBy(*quote_identifiers(key_exprs))
            .agg(F.expr(_ROW_COUNT_EXPR), *extra_aggs)
            .where("n_rows > 1")
        )


@dataclass
class PrimaryKey:
    """Requires ``columns`` to form a unique, non-null key."""

    columns: str | Sequence[str]
    name: str = ""

    def __post_init__(self) -> None:
        self.columns = normalize_key(self.columns)
        self.name = self.name or f"primary key ({', '.join(self.columns)})"

    @property
    def not_null(self) -> NotNull:
        """The implied not-null constraint, whose violations are counted per row."""
        return NotNull(self.columns, f"{self.name}: null")

    @property
    def unique(self) -> Unique:
        """The implied unique constraint, whose violations are counted per key."""
        return Unique(self.columns, f"{self.name}: repeated")

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each invalid key with its ``problem`` ('null_key' or 'repeated') and ``n_rows``."""
        key_cols = quote_identifiers(self.columns)
        is_null = self.not_null.broken
        return (
            df.groupBy(*key_cols)
            .agg(F.expr(_ROW_COUNT_EXPR))
            .where(f"{is_null} OR n_rows > 1")
            .selectExpr(
                *key_cols, f"IF({is_null}, 'null_key', 'repeated') AS problem", "n_rows"
            )
        )


@dataclass
class ForeignKey:
    """Requires the values of ``columns`` to exist in ``parent``, a DataFrame or table name.

    Violations are reported, but only block a write if ``enforced`` is set.
    """

    columns: str | Sequence[str]
    parent: DataFrame | str
    parent_columns: str | Sequence[str] = ()
    name: str = ""
    enforced: bool = False

    def __post_init__(self) -> None:
        self.columns = normalize_key(self.columns)
        self.parent_columns = normalize_key(self.parent_columns) or self.columns
        self.name = self.name or f"foreign key ({', '.join(self.columns)})"

    def violations(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return one row per orphaned key, with ``n_rows`` and any ``extra_aggs``."""
        grouped = df.where(self._is_set).groupBy(*quote_identifiers(self.columns))
        parent_keys_df = (
            self._parent_rows(df)
            .select(*quote_identifiers(self.parent_columns))
            .toDF(*self.columns)
        )
        return grouped.agg(F.expr(_ROW_COUNT_EXPR), *extra_aggs).join(
            parent_keys_df.distinct(), self.columns, "left_anti"
        )

    def orphans(self, df: DataFrame) -> DataFrame:
        """Return the full rows whose non-null key has no match in the parent."""
        non_null_df = df.where(self._is_set)
        return not_matching(
            non_null_df, self._parent_rows(df), self.columns, self.parent_columns
        )

    def flag_orphans(self, df: DataFrame, flag: str) -> DataFrame:
        """Add a boolean column ``flag`` that is true for orphaned rows."""
        parent_df = self._parent_rows(df)
        flagged_df = flag_matches(
            df, parent_df, self.columns, self.parent_columns, flag=flag
        )
        return flagged_df.withColumn(
            flag, F.expr(f"{self._is_set} AND NOT {quote_identifier(flag)}")
        )

    @property
    def _is_set(self) -> str:
        return all_not_null_sql(quote_identifiers(self.columns))

    def _parent_rows(self, df: DataFrame) -> DataFrame:
        return (
            df.sparkSession.table(self.parent)
            if isinstance(self.parent, str)
            else self.parent
        )


@dataclass(frozen=True)
class Neighbours:
    """Valid rows that remain in the table and share no ``disjoint_key`` value with the new rows."""

    rows: DataFrame
    disjoint_key: Sequence[str] = ()

    def rivals(self, new_df: DataFrame, unique: Unique) -> DataFrame:
        """Return the existing rows whose unique key also appears in ``new_df``.

        This avoids aggregating a large table to validate a small batch.
        """
        if (
            self.disjoint_key
            and {*self.disjoint_key} <= {*unique.columns}
            and not unique.collation
        ):
            return self.rows.limit(0)
        return matching(self.rows, new_df, list(unique.key(new_df).values()))


RowRule = NotNull | Check
Constraint = NotNull | Check | Unique | PrimaryKey | ForeignKey


def find_row_violations(
    df: DataFrame, rules: Sequence[RowRule], label_col: str = "rule"
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``label_col``."""
    labels_sql = ", ".join(
        f"IF({rule.broken}, {text_literal(rule.name)}, NULL)" for rule in rules
    )
    return (
        df.where(" OR ".join(rule.broken for rule in rules))
        .withColumn(label_col, F.expr(f"explode(array({labels_sql}))"))
        .where(f"{quote_identifier(label_col)} IS NOT NULL")
    )


def label_first_violation(
    df: DataFrame, rules: Sequence[RowRule | ForeignKey], label_col: str = "rule"
) -> DataFrame:
    """Add ``label_col`` with the name of each row's first violated rule, or null if it is valid."""
    flag_cols, label_exprs = [], []
    for rule in rules:
        if isinstance(rule, ForeignKey):
            violation_sql = f"_orphan{len(flag_cols)}"
            flag_cols.append(violation_sql)
            df = rule.flag_orphans(df, violation_sql)
        else:
            violation_sql = rule.broken
        label_exprs.append(
            F.expr(f"IF({violation_sql}, {text_literal(rule.name)}, NULL)")
        )
    return df.withColumn(
        label_col, F.coalesce(*label_exprs, F.expr("string(NULL)"))
    ).drop(*flag_cols)


def count_violations(
    df: DataFrame, constraints: Sequence[Constraint], existing: Neighbours | None = None
) -> dict[str, int]:
    """Count violations by constraint name: duplicate keys for uniqueness, rows otherwise.

    Uniqueness is checked across ``df`` and the ``existing`` rows. All counts run as a single
    query, in which the row-level rules share one scan.
    """
    rules = [
        rule for constraint in constraints for rule in _expand_constraint(constraint)
    ]
    count_dfs = []
    if row_rules := [rule for rule in rules if isinstance(rule, RowRule)]:
        pairs = [
            f"{text_literal(rule.name)}, count_if({rule.broken})" for rule in row_rules
        ]
        count_dfs.append(
            df.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (name, n)")
        )
    for rule in rules:
        name = f"{text_literal(rule.name)} AS name"
        if isinstance(rule, Unique):
            combined_df = df.unionByName(existing.rivals(df, rule)) if existing else df
            count_dfs.append(
                rule.violations(combined_df).selectExpr(name, "count(*) AS n")
            )
        elif isinstance(rule, ForeignKey):
            count_dfs.append(
                rule.violations(df).selectExpr(name, "coalesce(sum(n_rows), 0) AS n")
            )
    totals = dict.fromkeys((rule.name for rule in rules), 0)
    for name, count in union_all(count_dfs).collect() if count_dfs else ():
        totals[name] += count
    return totals


def enforce(
    df: DataFrame, constraints: Sequence[Constraint], existing: Neighbours | None = None
) -> None:
    """Raise ``ConstraintViolation`` if ``df`` violates any enforced constraint."""
    enforced_constraints = [
        c for c in constraints if not isinstance(c, ForeignKey) or c.enforced
    ]
    counts = count_violations(df, enforced_constraints, existing)
    if any(counts.values()):
        raise ConstraintViolation(counts)


def _expand_constraint(constraint: Constraint) -> list[Constraint]:
    if isinstance(constraint, PrimaryKey):
        return [constraint.not_null, constraint.unique]
    return [constraint]
