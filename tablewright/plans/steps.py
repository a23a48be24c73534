"""Built-in project step types. Steps that persist a query delegate to the corresponding sink."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Row

from tablewright.functions.keys import Key
from tablewright.layout import Layout
from tablewright.operators.contracts import Contract
from tablewright.operators.data_tests import (
    ColumnTest,
    DataTest,
    Thresholds,
    run_column_tests,
)
from tablewright.operators.snapshots import Strategy
from tablewright.plans.project import Build, Query, Step, StepResult
from tablewright.sinks.incremental import IncrementalTable
from tablewright.sinks.seeds import load_seed
from tablewright.sinks.snapshots import SnapshotTable
from tablewright.sinks.tables import Table
from tablewright.sinks.views import write_view
from tablewright.sources.feeds import Feed


@dataclass(frozen=True)
class Seed:
    """A table loaded from the CSV files under ``path``, with types inferred unless specified."""

    kind: ClassVar[str] = "seed"
    name: str
    path: str
    column_types: Mapping[str, str] = field(default_factory=dict)

    def run(self, build: Build) -> list[StepResult]:
        """Load the CSV files into the seed table."""
        result = load_seed(
            Table(build.spark, build.claim(self.name)), self.path, self.column_types
        )
        return _build_success_result(
            self, result.loaded, f"{result.rejected} records rejected"
        )


@dataclass(frozen=True)
class EphemeralModel:
    """A named query that is inlined into each step that references it and never materialized."""

    kind: ClassVar[str] = "ephemeral"
    name: str
    query: Query

    def run(self, build: Build) -> list[StepResult]:
        """Register the query so downstream steps can reference it."""
        build.ephemeral[self.name] = self.query
        return _build_success_result(self)


@dataclass(frozen=True)
class ViewModel:
    """A SQL query stored as a view."""

    kind: ClassVar[str] = "view"
    name: str
    query: str
    contract: Contract | None = None

    def run(self, build: Build) -> list[StepResult]:
        """Create or replace the view."""
        query = build.standalone_sql(self.query)
        write_view(build.spark, build.claim(self.name), query, self.contract)
        return _build_success_result(self)


@dataclass(frozen=True)
class TableModel:
    """A query whose result replaces a table on every build."""

    kind: ClassVar[str] = "table"
    name: str
    query: Query
    contract: Contract | None = None
    layout: Layout = Layout()

    def run(self, build: Build) -> list[StepResult]:
        """Create or replace the table."""
        df = build.evaluate(self.query)
        table_name = build.claim(self.name)
        table = Table(
            build.spark, table_name, contract=self.contract, layout=self.layout
        )
        return _build_success_result(self, table.replace(df).rows_inserted)


@dataclass(frozen=True)
class IncrementalModel:
    """A query whose result is applied to a table as an incremental batch on every build.

    The query can read the table's existing rows with ``build.stored(name)``. If ``run_column`` is
    set, the result is instead treated as a ``Feed`` of runs, each of which is applied once.
    ``initial`` provides the initial load for a new or fully refreshed table.
    """

    kind: ClassVar[str] = "incremental"
    name: str
    query: Query
    key: Key = None
    run_column: str | None = None
    initial: Query | None = None
    collation: str | None = None
    contract: Contract | None = None
    layout: Layout = Layout()

    def run(self, build: Build) -> list[StepResult]:
        """Create, fully refresh or incrementally update the table."""
        df = build.evaluate(self.query)
        is_full_load = build.stored(self.name) is None
        options = {
            "collation": self.collation,
            "contract": self.contract,
            "layout": self.layout,
        }
        table = IncrementalTable(
            build.spark, build.claim(self.name), self.key, **options
        )
        initial_df = (
            build.evaluate(self.initial) if is_full_load and self.initial else None
        )
        write_results = [] if initial_df is None else [table.replace(initial_df)]
        if self.run_column is None:
            write_results.append(
                table.apply(df, full_refresh=is_full_load and initial_df is None)
            )
        else:
            keep_run_column = (
                self.contract is None or self.run_column in self.contract.names
            )
            feed = Feed(df, self.run_column, keep_run_column)
            if is_full_load and initial_df is None:
                table.replace(feed.empty_batch())
            write_results.extend(table.apply_runs(feed).values())
        return _build_success_result(
            self, sum(result.rows_inserted for result in write_results)
        )


@dataclass(frozen=True)
class Snapshot:
    """A query whose SCD Type 2 history is updated on every build, using the build's run time."""

    kind: ClassVar[str] = "snapshot"
    name: str
    query: Query
    strategy: Strategy
    layout: Layout = Layout()

    def run(self, build: Build) -> list[StepResult]:
        """Apply source changes to the snapshot table. A full refresh does not reset its history."""
        df = build.evaluate(self.query)
        table_name = build.claim(self.name)
        table = SnapshotTable(
            build.spark, table_name, self.strategy, layout=self.layout
        )
        return _build_success_result(self, table.apply(df, build.run_at).rows_inserted)


@dataclass(frozen=True)
class Statement:
    """An arbitrary SQL statement to run between other steps, such as SET, COMMENT or GRANT."""

    kind: ClassVar[str] = "statement"
    name: str
    sql: str

    def run(self, build: Build) -> list[StepResult]:
        """Run the statement."""
        build.spark.sql(build.standalone_sql(self.sql, plain_names=True))
        return _build_success_result(self)


@dataclass(frozen=True)
class ColumnTests:
    """Column tests that run as one query. A failing test blocks steps downstream of its table."""

    kind: ClassVar[str] = "test"
    name: str
    tests: Sequence[ColumnTest]

    def run(self, build: Build) -> list[StepResult]:
        """Run the tests and return one result per test."""
        table_by_test = {test.name: test.table for test in self.tests}
        row_by_test = {
            row.test_name: row
            for row in run_column_tests(self.tests, build.ref).collect()
        }
        results = [_build_test_result(row_by_test[name]) for name in table_by_test]
        build.blocked.update(
            table_by_test[result.name] for result in results if result.status == "fail"
        )
        return results


@dataclass(frozen=True)
class QueryTest:
    """A test whose query returns failing rows. A failure blocks steps downstream of ``guards``."""

    kind: ClassVar[str] = "test"
    name: str
    query: Query
    thresholds: Thresholds = Thresholds()
    guards: Sequence[str] = ()

    def run(self, build: Build) -> list[StepResult]:
        """Run the test and return its result."""
        result_df = DataTest(
            self.name, build.evaluate(self.query), self.thresholds
        ).verdict()
        result = _build_test_result(result_df.collect()[0])
        if result.status == "fail":
            build.blocked.update(self.guards)
        return [result]


def _build_success_result(
    step: Step, n_rows: int | None = None, message: str | None = None
) -> list[StepResult]:
    return [StepResult(step.name, step.kind, "success", n_rows, message)]


def _build_test_result(row: Row) -> StepResult:
    status = "fail" if row.should_error else "warn" if row.should_warn else "pass"
    failure_count = None if row.failures is None else int(row.failures)
    message = f"should_warn={row.should_warn}, should_error={row.should_error}"
    return StepResult(row.test_name, "test", status, failure_count, message)
