"""Run a project's steps in declaration order, resolving references to upstream steps by name."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import TablewrightError
from tablewright.functions.times import resolve_run_time
from tablewright.operators.rows import create_report_df
from tablewright.relations import Relation, create_schema
from tablewright.sinks.tables import Table

logger = logging.getLogger(__name__)

# SQL with ``{name}`` placeholders for sources or upstream steps, or a callable taking the build.
Query = str | Callable[["Build"], DataFrame]

_PLACEHOLDER = re.compile(r"\{([A-Za-z_]\w*)\}")


@dataclass(frozen=True)
class StepResult:
    """The outcome of a step.

    ``status`` is 'success', 'error' or 'skipped'; executed tests use 'pass', 'warn' or 'fail'.
    ``n_rows`` is the number of rows written, or a test's failure count.
    """

    name: str
    kind: str
    status: str
    n_rows: int | None = None
    message: str | None = None


class Step(Protocol):
    """Interface for a project step. See ``plans.steps`` for the built-in implementations."""

    name: str
    kind: str

    def run(self, build: Build) -> Sequence[StepResult]:
        """Execute the step and return its results."""


class BuildFailed(TablewrightError):
    """Raised when a step errors or a test fails. ``build.results`` holds every step's result."""

    def __init__(self, build: Build) -> None:
        self.build = build
        failures = [
            result for result in build.results if result.status in ("error", "fail")
        ]
        super().__init__(
            "; ".join(f"{r.name}: {r.message or r.status}" for r in failures)
        )


class _UpstreamFailed(TablewrightError):
    """Raised when a step references a relation that could not be built or failed a test."""


@dataclass
class Build:
    """The context for one project run, used by queries to resolve their inputs."""

    spark: SparkSession
    schema: str
    run_at: datetime
    full_refresh: bool = False
    relations: dict[str, str] = field(default_factory=dict)
    inputs: dict[str, DataFrame] = field(default_factory=dict)
    ephemeral: dict[str, Query] = field(default_factory=dict)
    blocked: set[str] = field(default_factory=set)
    results: list[StepResult] = field(default_factory=list)

    def ref(self, name: str) -> DataFrame:
        """Return the DataFrame for a source or upstream step."""
        self._check(name)
        if name in self.inputs:
            return self.inputs[name]
        if name in self.ephemeral:
            return self.evaluate(self.ephemeral[name])
        return Table(self.spark, self.relations[name]).read()

    def stored(self, name: str) -> DataFrame | None:
        """Return an incremental model's existing rows, or ``None`` on first run or full refresh."""
        table = Table(self.spark, f"{self.schema}.{name}")
        return (
            table.read() if table.recover().is_table and not self.full_refresh else None
        )

    def claim(self, name: str) -> str:
        """Register a step's relation for downstream steps and return its qualified name."""
        self.relations[name] = f"{self.schema}.{name}"
        return self.relations[name]

    def evaluate(self, query: Query) -> DataFrame:
        """Return the query as a lazy DataFrame, with ephemeral models inlined into its plan."""
        if callable(query):
            return query(self)
        inputs = {
            name: self.ref(name)
            for name in _PLACEHOLDER.findall(query)
            if self._knows(name)
        }
        if not inputs:
            return self.spark.sql(query)
        template = query.replace("{", "{{").replace("}", "}}")
        for name in inputs:
            template = template.replace("{{" + name + "}}", "{" + name + "}")
        return self.spark.sql(template, **inputs)

    def standalone_sql(self, query: Query, plain_names: bool = False) -> str:
        """Compile the query to SQL that references only persisted relations, as views require.

        A table reference expands to its visible columns, or just its name with ``plain_names``.
        """
        if callable(query):
            raise TablewrightError(
                "a view, and any ephemeral model in it, must be written in SQL"
            )

        def resolve_placeholder(placeholder: re.Match) -> str:
            name = placeholder[1]
            if not self._knows(name):
                return placeholder[0]
            self._check(name)
            if name in self.inputs:
                raise TablewrightError(
                    f"a view cannot read {name}, which lasts for one build only"
                )
            if name in self.ephemeral:
                return f"(\n{self.standalone_sql(self.ephemeral[name])}\n)"
            relation = Relation.named(self.spark, self.relations[name])
            return relation.sql if plain_names else relation.readable_sql()

        return _PLACEHOLDER.sub(resolve_placeholder, query)

    def report(self) -> DataFrame:
        """Return one row per step and test, with its status and row count."""
        report_schema = (
            "name string, kind string, status string, n_rows bigint, message string"
        )
        return create_report_df(self.spark, map(astuple, self.results), report_schema)

    def _knows(self, name: str) -> bool:
        return name in {*self.relations, *self.inputs, *self.ephemeral, *self.blocked}

    def _check(self, name: str) -> None:
        if name in self.blocked:
            raise _UpstreamFailed(f"needs {name}, which was not built or failed a test")
        if not self._knows(name):
            raise TablewrightError(f"{name} is neither a source nor an earlier step")


@dataclass(frozen=True)
class Project:
    """An ordered sequence of steps and the source tables they read.

    ``sources`` maps the names used in queries to ``"schema.table"``.
    """

    steps: Sequence[Step]
    sources: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        names = [*self.sources, *(step.name for step in self.steps)]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(f"names used twice: {', '.join(duplicates)}")

    def build(
        self,
        spark: SparkSession,
        schema: str,
        *,
        location: str | None = None,
        run_at: datetime | None = None,
        full_refresh: bool = False,
        inputs: Mapping[str, DataFrame] | None = None,
    ) -> Build:
        """Run every step in ``schema``, creating the schema at ``location`` if it does not exist.

        A failed step blocks only its downstream steps. ``BuildFailed`` is raised after the
        remaining steps have run. ``inputs`` provides additional named sources for this build only.
        """
        create_schema(spark, schema, location)
        build = Build(
            spark, schema, resolve_run_time(run_at), full_refresh, dict(self.sources)
        )
        build.inputs.update(inputs or {})
        first_error = None
        for step in self.steps:
            try:
                results = step.run(build)
            except Exception as error:
                status = "skipped" if isinstance(error, _UpstreamFailed) else "error"
                results = [StepResult(step.name, step.kind, status, message=str(error))]
                build.blocked.add(step.name)
                first_error = first_error or error
            for result in results:
                succeeded = result.status in ("success", "pass")
                logger.log(logging.INFO if succeeded else logging.WARNING, "%s", result)
            build.results.extend(results)
        if any(result.status in ("error", "fail") for result in build.results):
            raise BuildFailed(build) from first_error
        return build
