"""Profile a table's possibly dirty data to suggest a contract and data tests.

Value counts for all columns are computed in one shuffle. All single-column suggestions are derived
from those counts, so they are exact. Only a few statistics per column and the accepted values of
categorical columns are collected to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tablewright.functions.csv_text import parse_value
from tablewright.functions.sql import (
    all_not_null_sql,
    join_identifiers,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from tablewright.functions.times import DATE_PATTERN
from tablewright.functions.types import type_family
from tablewright.operators.constraints import Check, NotNull, Unique
from tablewright.operators.contracts import Contract, ContractColumn
from tablewright.operators.data_tests import KINDS, ColumnTest, Thresholds
from tablewright.operators.rows import create_report_df, union_all
from tablewright.operators.sketches import screen_uniqueness
from tablewright.scratch import ScratchDir, materialize

# Measures and timestamps are often unique by chance, so only these families are key candidates.
_KEY_FAMILIES = ("integer", "text", "date")
_NUMBER_FAMILIES = ("integer", "decimal", "float")
# Small integers match almost any ID range. A column named differently from the parent key must
# reference at least this fraction of the parent's keys to count as a foreign key.
_PARENT_COVERAGE = 0.25


@dataclass(frozen=True)
class RareValues:
    """A column's rare values as ``rows`` of ``value`` and count ``n``, fetched on iteration."""

    rows: DataFrame

    def __iter__(self) -> Iterator[str]:
        return (row.value for row in self.rows.orderBy("value").toLocalIterator())

    def __len__(self) -> int:
        return self.rows.count()


@dataclass(frozen=True)
class RuleSuggestion:
    """A data quality rule that nearly all rows satisfy.

    Attributes:
        kind: 'data_type', 'not_null', 'unique', 'check', 'accepted_values' or 'relationships'.
            'rare_values' is informational and lists the values excluded from 'accepted_values'.
        columns: Columns the rule applies to.
        n_checked: Number of rows the rule applies to.
        n_violations: Number of rows that must be removed for the rule to pass.
        detail: The data type, check SQL, values, or parent table and column.
    """

    kind: str
    columns: Sequence[str]
    n_checked: int
    n_violations: int
    detail: Sequence[str] | RareValues = ()


def suggest_rules(
    df: DataFrame,
    parents: Mapping[str, DataFrame] | None = None,
    tolerance: float = 0.1,
) -> list[RuleSuggestion]:
    """Suggest rules whose violation rate is at most ``tolerance``.

    ``parents`` maps names to tables that ``df`` may reference. A string column is categorical if
    its frequent values cover at least ``1 - tolerance`` of its rows. A value is rare if it occurs
    only once, or if its count is below ``tolerance ** 2`` times the row-weighted mean value count
    and the more frequent values provide enough coverage without it.
    """
    with ScratchDir(df.sparkSession) as scratch:
        value_counts = scratch.materialize(_count_values(df))
        n_rows = df.count()
        profiles = _profile_columns(value_counts)
        profiles.sort(key=lambda profile: df.columns.index(profile.name))
        candidates = [
            *(
                RuleSuggestion("data_type", (name,), n_rows, 0, (dtype,))
                for name, dtype in df.dtypes
            ),
            *itertools.chain.from_iterable(
                _suggest_column_rules(p, tolerance) for p in profiles
            ),
            *_suggest_accepted_values(value_counts, profiles, tolerance),
            *_suggest_composite_keys(df, profiles, tolerance),
            *_suggest_relationships(value_counts, profiles, parents or {}, tolerance),
        ]
    return [
        s
        for s in candidates
        if s.n_checked and s.n_violations <= tolerance * s.n_checked
    ]


def build_suggestion_report(
    spark: SparkSession, suggestions: Sequence[RuleSuggestion]
) -> DataFrame:
    """Build a report that advises 'enforce' for rules without violations and 'warn' otherwise.

    Each rare value gets its own row, with its row count in ``n_violations``.
    """
    rules_df = create_report_df(
        spark,
        [
            (
                s.kind,
                ",".join(s.columns),
                ",".join(s.detail),
                s.n_checked,
                s.n_violations,
            )
            for s in suggestions
            if not isinstance(s.detail, RareValues)
        ],
        "rule string, column_names string, detail string, n_checked bigint, n_violations bigint",
    )
    rare_value_dfs = (
        s.detail.rows.select(
            F.lit(s.kind), F.lit(s.columns[0]), "value", F.lit(s.n_checked), "n"
        )
        for s in suggestions
        if isinstance(s.detail, RareValues)
    )
    return union_all(
        [rules_df, *(df.toDF(*rules_df.columns) for df in rare_value_dfs)]
    ).selectExpr(
        "*",
        "1 - n_violations / n_checked AS confidence",
        "IF(n_violations = 0, 'enforce', 'warn') AS advice",
    )


def build_suggested_contract(suggestions: Sequence[RuleSuggestion]) -> Contract:
    """Build a contract from the schema and the suggested constraints that have no violations."""
    constraint_builders = {
        "not_null": lambda s: NotNull(s.columns),
        "unique": lambda s: Unique(s.columns),
        "check": lambda s: Check(s.detail[0]),
    }
    return Contract(
        [
            ContractColumn(*s.columns, *s.detail)
            for s in suggestions
            if s.kind == "data_type"
        ],
        [
            constraint_builders[s.kind](s)
            for s in suggestions
            if s.kind in constraint_builders and not s.n_violations
        ],
    )


def build_suggested_tests(
    table: str, suggestions: Sequence[RuleSuggestion]
) -> list[ColumnTest]:
    """Convert applicable suggestions to column tests. Currently failing tests are warn-only."""
    tests = []
    for s in suggestions:
        if s.kind in KINDS and len(s.columns) == 1:
            is_relationship = s.kind == "relationships"
            options = (
                dict(zip(("to", "field"), s.detail))
                if is_relationship
                else {"values": s.detail}
            )
            thresholds = Thresholds(error_if=None) if s.n_violations else Thresholds()
            tests.append(
                ColumnTest(
                    s.kind, table, s.columns[0], thresholds=thresholds, **options
                )
            )
    return tests


def _count_values(df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{text_literal(f.name)}, {text_literal(type_family(f.dataType))}, string({quote_identifier(f.name)})"
        for f in df.schema
    )
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (name, family, value)"
    )
    return unpivoted.groupBy("name", "family", "value").agg(F.expr("count(*) AS n"))


def _profile_columns(value_counts: DataFrame) -> list[Row]:
    conditions = {
        "n_values": "value IS NOT NULL",
        "n_nulls": "value IS NULL",
        "n_negative": "number < 0",
        "n_zero": "number = 0",
        "n_dates": "day IS NOT NULL",
    }
    numeric_value = F.when(
        F.col("family").isin(*_NUMBER_FAMILIES), F.col("value").try_cast("double")
    )
    return (
        value_counts.withColumns(
            {"number": numeric_value, "day": parse_value(F.col("value"), DateType())}
        )
        .groupBy("name", "family")
        .agg(
            *(
                F.expr(f"sum(IF({sql}, n, 0)) AS {name}")
                for name, sql in conditions.items()
            ),
            F.expr("count(value) AS n_distinct"),
        )
        .collect()
    )


def _suggest_column_rules(profile: Row, tolerance: float) -> Iterator[RuleSuggestion]:
    def build_rule(kind: str, n_violations: int, *detail: str) -> RuleSuggestion:
        return RuleSuggestion(
            kind, (profile.name,), profile.n_values, n_violations, detail
        )

    column = quote_identifier(profile.name)
    n_values = profile.n_values
    yield RuleSuggestion(
        "not_null", (profile.name,), n_values + profile.n_nulls, profile.n_nulls
    )
    if _is_key_candidate(profile, tolerance):
        yield build_rule("unique", n_values - profile.n_distinct)
    if profile.family in _NUMBER_FAMILIES:
        if profile.n_negative + profile.n_zero <= tolerance * n_values:
            yield build_rule(
                "check", profile.n_negative + profile.n_zero, f"{column} > 0"
            )
        else:
            yield build_rule("check", profile.n_negative, f"{column} >= 0")
    if profile.family == "text":
        date_regex = text_literal(rf"\A{DATE_PATTERN}\z")
        is_valid_date = f"({column} IS NULL OR try_cast({column} AS date) IS NOT NULL)"
        yield build_rule(
            "check",
            n_values - profile.n_dates,
            f"{column} RLIKE {date_regex} AND {is_valid_date}",
        )


def _suggest_accepted_values(
    value_counts: DataFrame, profiles: Sequence[Row], tolerance: float
) -> Iterator[RuleSuggestion]:
    """Classify categorical values as accepted or rare. Dates are open-ended, so are skipped."""
    text_cols = [
        p.name for p in profiles if p.family == "text" and 2 * p.n_dates < p.n_values
    ]
    text_counts = value_counts.where(
        F.col("name").isin(text_cols) & F.isnotnull("value")
    )
    categorical_cols = sorted(
        _find_categorical_columns(text_counts, tolerance).collect(),
        key=lambda c: text_cols.index(c.name),
    )
    if not categorical_cols:
        return
    min_counts = F.create_map(
        *(F.lit(item) for c in categorical_cols for item in (c.name, c.least))
    )
    is_frequent = F.col("n") >= F.try_element_at(min_counts, "name")
    accepted_values = {column.name: [] for column in categorical_cols}
    for name, value in text_counts.where(is_frequent).select("name", "value").collect():
        accepted_values[name].append(value)
    rare_df = materialize(text_counts.where(~is_frequent))
    for name, n_values, n_rare, _ in categorical_cols:
        yield RuleSuggestion(
            "accepted_values", (name,), n_values, n_rare, sorted(accepted_values[name])
        )
        if n_rare:
            rare_values = RareValues(
                rare_df.where(F.col("name") == name).select("value", "n")
            )
            yield RuleSuggestion("rare_values", (name,), n_values, n_rare, rare_values)


def _find_categorical_columns(value_counts: DataFrame, tolerance: float) -> DataFrame:
    """Find columns covered by frequent values. ``least`` is the minimum count of such a value."""
    column_window = Window.partitionBy("name")
    n = F.col("n")
    histogram = value_counts.groupBy("name", "n").agg(F.sum("n").alias("n_rows"))
    histogram = histogram.withColumns(
        {
            "n_values": F.sum("n_rows").over(column_window),
            "n_rare": F.sum("n_rows").over(column_window.orderBy("n"))
            - F.col("n_rows"),
            "squares": F.sum(n.cast("double") * F.col("n_rows")).over(column_window),
        }
    )
    max_rare_rows = tolerance * F.col("n_values")
    weighted_mean_count = F.col("squares") / F.col("n_values")
    is_needed_for_coverage = F.col("n_rare") + F.col("n_rows") > max_rare_rows
    return (
        histogram.where(
            (n > 1)
            & ((n >= tolerance**2 * weighted_mean_count) | is_needed_for_coverage)
        )
        .groupBy("name", "n_values")
        .agg(F.min("n_rare").alias("n_rare"), F.min("n").alias("least"))
        .where(F.col("n_rare") <= max_rare_rows)
    )


def _is_key_candidate(profile: Row, tolerance: float) -> bool:
    is_mostly_non_null = profile.n_nulls <= tolerance * (
        profile.n_values + profile.n_nulls
    )
    return is_mostly_non_null and profile.family in _KEY_FAMILIES


def _suggest_composite_keys(
    df: DataFrame, profiles: Sequence[Row], tolerance: float
) -> list[RuleSuggestion]:
    """Suggest key pairs of non-unique columns, pre-filtering with sketches before exact counts."""
    non_unique = (p for p in profiles if p.n_distinct < (1 - tolerance) * p.n_values)
    candidates = [
        profile for profile in non_unique if _is_key_candidate(profile, tolerance)
    ]
    pairs = {
        f"pair{i}": (a.name, b.name)
        for i, (a, b) in enumerate(itertools.combinations(candidates, 2))
        if a.n_distinct * b.n_distinct >= (1 - 3 * tolerance) * a.n_values
    }
    if not pairs:
        return []
    pairs_df = df.selectExpr(
        *(
            f"IF({all_not_null_sql(quote_identifiers(pair))}, struct({join_identifiers(pair)}), NULL) AS {alias}"
            for alias, pair in pairs.items()
        )
    )
    suggestions = []
    for stats in sorted(screen_uniqueness(pairs_df, list(pairs)).collect()):
        if stats.approx_distinct >= 0.95 * (1 - tolerance) * stats.n_values:
            pair = pairs[stats.column_name]
            n_duplicates = (
                Unique(pair)
                .violations(df)
                .agg(F.expr("sum(n_rows - 1)"))
                .collect()[0][0]
            )
            suggestions.append(
                RuleSuggestion("unique", pair, stats.n_values, n_duplicates or 0)
            )
    return suggestions


def _suggest_relationships(
    value_counts: DataFrame,
    profiles: Sequence[Row],
    parents: Mapping[str, DataFrame],
    tolerance: float,
) -> list[RuleSuggestion]:
    """Suggest a foreign key per column, to the near-unique parent column with the most matches."""
    if not parents:
        return []
    parent_values = union_all(
        _count_values(parent_df).selectExpr(
            f"{text_literal(name)} AS parent",
            "name AS field",
            "family",
            "value",
            "n AS n_parent",
        )
        for name, parent_df in parents.items()
    ).where(F.col("family").isin(*_KEY_FAMILIES) & F.isnotnull("value"))
    parent_keys = (
        parent_values.groupBy("parent", "field")
        .agg(F.expr("count(*) AS n_keys"), F.expr("sum(n_parent) AS n_parent"))
        .where(f"n_keys >= {1 - tolerance} * n_parent")
    )
    relationships = (
        value_counts.join(parent_values, ["family", "value"])
        .groupBy("name", "parent", "field")
        .agg(F.expr("sum(n) AS n_matched"), F.expr("count(*) AS n_used"))
        .join(parent_keys, ["parent", "field"])
        .where(f"lower(name) = lower(field) OR n_used >= {_PARENT_COVERAGE} * n_keys")
        .groupBy("name")
        .agg(F.expr("max(struct(n_matched, parent, field)) AS best"))
    )
    n_values = {profile.name: profile.n_values for profile in profiles}
    return [
        RuleSuggestion(
            "relationships",
            (name,),
            n_values[name],
            n_values[name] - n_matched,
            parent_ref,
        )
        for name, (n_matched, *parent_ref) in sorted(relationships.collect())
    ]
