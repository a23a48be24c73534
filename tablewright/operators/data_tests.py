"""Data tests: queries that return failing rows, evaluated against warning and error thresholds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import as_column, quote_identifier, text_literal
from tablewright.operators.constraints import (
    Check,
    ForeignKey,
    NotNull,
    RowRule,
    Unique,
)
from tablewright.operators.rows import union_all

Resolver = Callable[[str], DataFrame]

KINDS = ("unique", "not_null", "accepted_values", "relationships")


@dataclass(frozen=True)
class Thresholds:
    """Settings that determine when failing rows trigger a warning or an error.

    Attributes:
        fail_calc: SQL aggregate over the failing rows, reported as ``failures``.
        warn_if: SQL comparison on ``failures`` that triggers a warning, such as ``"> 10"``.
        error_if: Like ``warn_if``, for errors. The two are independent; ``None`` disables either.
        limit: Maximum number of failing rows to aggregate. Zero means no rows, not unlimited.
    """

    fail_calc: str = "count(*)"
    warn_if: str | None = "!= 0"
    error_if: str | None = "!= 0"
    limit: int | None = None

    @property
    def counts_all_rows(self) -> bool:
        """Whether ``failures`` is the total number of failing rows."""
        return self.fail_calc == Thresholds.fail_calc and self.limit is None

    def add_flags(self, metrics_df: DataFrame) -> DataFrame:
        """Add ``should_warn`` and ``should_error``. Both are false if ``failures`` is null."""
        conditions = {"should_warn": self.warn_if, "should_error": self.error_if}
        return metrics_df.withColumns(
            {
                flag: F.expr(
                    f"(failures {condition}) IS TRUE" if condition else "false"
                )
                for flag, condition in conditions.items()
            }
        )


@dataclass(frozen=True)
class DataTest:
    """A custom test defined by a query that returns the failing rows."""

    name: str
    failing_rows: DataFrame
    thresholds: Thresholds = Thresholds()

    def verdict(self) -> DataFrame:
        """Return one row with ``test_name``, ``failures``, ``should_warn`` and ``should_error``."""
        limit = self.thresholds.limit
        failing_df = (
            self.failing_rows if limit is None else self.failing_rows.limit(limit)
        )
        metrics_df = failing_df.agg(F.expr(self.thresholds.fail_calc).alias("failures"))
        result_df = metrics_df.selectExpr(
            f"{text_literal(self.name)} AS test_name", "failures"
        )
        return self.thresholds.add_flags(result_df)


@dataclass(frozen=True)
class ColumnTest:
    """A generic test defined by its kind and its target table and column.

    Nulls fail only 'not_null'. 'unique' reports one failure per duplicated value.
    'accepted_values' requires ``values``. 'relationships' requires the parent table ``to``, plus
    ``field`` if the parent column has a different name.
    """

    kind: str
    table: str
    column: str
    values: Sequence[str | int | float | bool] = ()
    to: str | None = None
    field: str | None = None
    thresholds: Thresholds = Thresholds()
    alias: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"kind must be one of {', '.join(KINDS)}, not {self.kind!r}"
            )
        if self.kind == "accepted_values" and not self.values:
            raise ValueError(f"{self.name} needs the accepted values")
        if self.kind == "relationships" and not self.to:
            raise ValueError(f"{self.name} needs the parent table")

    @property
    def name(self) -> str:
        """The name reported in the test results."""
        return self.alias or f"{self.kind}_{self.column}"

    @property
    def row_rule(self) -> RowRule | None:
        """The equivalent row-level rule, or ``None`` if the test is not row-level."""
        if self.kind == "not_null":
            return NotNull([self.column])
        if self.kind == "accepted_values":
            literals = (
                text_literal(v) if isinstance(v, str) else str(v) for v in self.values
            )
            return Check(f"{quote_identifier(self.column)} IN ({', '.join(literals)})")
        return None

    def bind(self, resolve_table: Resolver) -> DataTest:
        """Build a ``DataTest``, using ``resolve_table`` to look up tables by name."""
        df = resolve_table(self.table)
        if self.row_rule:
            return DataTest(self.name, df.where(self.row_rule.broken), self.thresholds)
        if self.kind == "unique":
            return DataTest(
                self.name, Unique([self.column]).violations(df), self.thresholds
            )
        foreign_key = ForeignKey(
            [self.column], resolve_table(self.to), [self.field or self.column]
        )
        if not self.thresholds.counts_all_rows:
            return DataTest(self.name, foreign_key.orphans(df), self.thresholds)
        # Only the orphan count is needed, so join the distinct keys and sum their row counts.
        sum_thresholds = replace(self.thresholds, fail_calc="coalesce(sum(n_rows), 0)")
        return DataTest(self.name, foreign_key.violations(df), sum_thresholds)


def run_tests(tests: Sequence[DataTest]) -> DataFrame:
    """Return one result row per test.

    The tests form a single query, so they run in parallel and a failing test does not stop others.
    """
    return union_all(test.verdict() for test in tests)


def run_column_tests(tests: Sequence[ColumnTest], resolve_table: Resolver) -> DataFrame:
    """Return one result row per test.

    Row-level tests that only count failures share a scan if their table and thresholds match.
    """
    if len({test.name for test in tests}) < len(tests):
        raise ValueError("two tests have the same name; give one of them an alias")
    scan_groups, result_dfs = defaultdict(list), []
    for test in tests:
        if test.row_rule and test.thresholds.counts_all_rows:
            scan_groups[test.table, test.thresholds].append(test)
        else:
            result_dfs.append(test.bind(resolve_table).verdict())
    for (table, thresholds), group in scan_groups.items():
        pairs = ", ".join(
            f"{text_literal(t.name)}, count_if({t.row_rule.broken})" for t in group
        )
        counts_df = resolve_table(table).selectExpr(
            f"stack({len(group)}, {pairs}) AS (test_name, failures)"
        )
        result_dfs.append(thresholds.add_flags(counts_df))
    return union_all(result_dfs)


def get_failure_examples(
    tests: Sequence[DataTest], row_id: str, examples: int
) -> DataFrame:
    """Return each test's first failing rows by ``row_id``, one per ID, with its total ``failures``.

    The failing rows of all tests must have the same columns, and ``row_id`` must not be null. A
    single pass over the ID column counts the failures and finds the lowest ``examples`` IDs. Full
    rows are then read only for those IDs.
    """
    id_col = as_column(row_id)
    # The rollup's grand total row has a null ID, so it sorts first.
    id_counts = union_all(
        test.failing_rows.rollup(id_col)
        .agg(F.count("*").alias("n_rows"))
        .orderBy(id_col)
        .limit(1 + examples)
        .select(F.lit(index).alias("test"), id_col.alias("id"), "n_rows")
        for index, test in enumerate(tests)
    ).collect()

    def get_example_rows(index: int, test: DataTest) -> DataFrame:
        counts = {row.id: row.n_rows for row in id_counts if row.test == index}
        failures = counts.pop(None, 0)
        examples_df = test.failing_rows.where(id_col.isin(list(counts))).dropDuplicates(
            [row_id]
        )
        return examples_df.select(
            F.array_position(F.lit(sorted(counts)), id_col)
            .cast("int")
            .alias("example_no"),
            F.lit(test.name).alias("test_name"),
            "*",
            F.lit(failures).cast("bigint").alias("failures"),
        )

    return union_all(get_example_rows(index, test) for index, test in enumerate(tests))
