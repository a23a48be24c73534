"""Materialized batches, and feeds that hold the batches of multiple runs in one table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewright.errors import TablewrightError
from tablewright.functions.sql import as_column, quote_identifier
from tablewright.functions.values import to_lossless_string
from tablewright.scratch import ScratchDir


@dataclass(frozen=True)
class Run:
    """One value of a feed's run column: as a value for reports, a lossless string and a literal.

    ``digest`` is a checksum of the run's rows, set if its feed defines an ``identity``.
    """

    value: object
    text: str
    literal: Column
    digest: str = ""


@dataclass(frozen=True)
class Batch:
    """The input rows of one write, and the run they belong to, if any.

    A write may read its batch several times, for the keys and for the rows, but the batch's query
    may be expensive, be non-deterministic, or read the target table itself. A ``fixed`` batch has
    been materialized and returns the same rows on every read.
    """

    rows: DataFrame
    run: Run | None = None
    fixed: bool = False
    known_empty: bool = False

    @classmethod
    def of(cls, data: DataFrame | Batch) -> Batch:
        """Wrap a DataFrame in an unmaterialized batch, or return an existing batch unchanged."""
        return data if isinstance(data, Batch) else cls(data)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Batch:
        """Apply a cheap, deterministic transform, such as a projection, preserving ``fixed``."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> Batch:
        """Filter the batch by a deterministic condition."""
        return replace(self, rows=self.rows.where(condition))

    def fix(self, scratch: ScratchDir) -> Batch:
        """Materialize the batch in ``scratch``, unless it is already materialized."""
        if self.fixed:
            return self
        observation = Observation()
        df = scratch.materialize(
            self.rows.observe(observation, F.expr("count(*) AS n_rows"))
        )
        return Batch(
            df, self.run, fixed=True, known_empty=observation.get["n_rows"] == 0
        )


@dataclass(frozen=True)
class Feed:
    """The batches of multiple runs in one DataFrame.

    Attributes:
        rows: The rows of all runs.
        run_column: The column that identifies runs, in ascending order. It must not be null.
        store_run: Whether the batches keep the run column.
        identity: SQL expressions that identify a row, for feeds whose runs must arrive complete.
    """

    rows: DataFrame
    run_column: str
    store_run: bool = True
    identity: Sequence[str] = ()

    def runs(self) -> list[Run]:
        """Collect the runs in ascending order. Each is a separate write, so the list is small."""
        runs_df = self.rows.select(quote_identifier(self.run_column)).distinct()
        return self._as_runs(runs_df.agg(self._listing()).collect()[0][0])

    def select(self, *columns: str) -> Feed:
        """Project the feed to the run column and ``columns``, ignoring any that are missing."""
        columns_to_keep = {name.lower() for name in (*columns, self.run_column)}
        columns_to_drop = [
            name for name in self.rows.columns if name.lower() not in columns_to_keep
        ]
        return replace(self, rows=self.rows.drop(*columns_to_drop))

    def batches(
        self, scratch: ScratchDir, after: str | None = None, digest: str | None = None
    ) -> list[Batch]:
        """Return one materialized batch per run later than ``after`` (a ``Run.text``), ascending.

        The feed is evaluated once, without a shuffle, into one ``scratch`` directory per run. It
        may replay the ``after`` run. If ``digest`` is given, a replay with different rows raises.
        """
        run_col = as_column(self.run_column)
        df = self.rows
        if after:
            last_run = self._literal(after)
            run_filter = (
                run_col >= last_run if digest and self.identity else run_col > last_run
            )
            df = df.where(run_col.isNull() | run_filter)
        path = scratch.new_path()
        observation = Observation()
        observed_df = df.observe(observation, self._listing().alias("runs"))
        keyed_df = observed_df.withColumn("_run", F.hex(self._text(run_col)))
        keyed_df.write.partitionBy("_run").parquet(path)
        runs, reader = self._as_runs(
            observation.get["runs"]
        ), scratch.spark.read.schema(df.schema)
        if runs and self.identity:
            digests = self._digests(reader.parquet(path))
            if digests.get(after, digest) != digest:
                raise TablewrightError(
                    f"run {after} has been applied, but with other rows"
                )
            runs = [
                replace(run, digest=digests[run.text])
                for run in runs
                if run.text != after
            ]
        return [
            self._batch(
                reader.parquet(f"{path}/_run={run.text.encode().hex().upper()}"), run
            )
            for run in runs
        ]

    def empty_batch(self) -> Batch:
        """Return an empty batch with the feed's columns."""
        return replace(self._batch(self.rows.limit(0), None), known_empty=True)

    def pieces(self, max_chunks: int) -> list[DataFrame]:
        """Split the feed into 1 to ``max_chunks`` DataFrames of complete runs, in run order."""
        runs = self.runs()
        run_col = as_column(self.run_column)
        chunk_size = math.ceil(len(runs) / max_chunks) or 1
        groups = (
            runs[start : start + chunk_size]
            for start in range(0, len(runs), chunk_size)
        )
        chunks = [
            self.rows.where(run_col.between(g[0].literal, g[-1].literal))
            for g in groups
        ]
        return chunks or [self.rows]

    @cached_property
    def _run_type(self) -> DataType:
        return self.rows.select(quote_identifier(self.run_column)).schema[0].dataType

    def _text(self, run_col: Column) -> Column:
        return to_lossless_string(run_col, self._run_type)

    def _literal(self, text: str) -> Column:
        return F.lit(text).cast(self._run_type)

    def _listing(self) -> Column:
        values = F.sort_array(
            F.collect_set(F.struct(as_column(self.run_column).alias("value")))
        )
        return F.transform(
            values, lambda run: F.struct(run.value, self._text(run.value))
        )

    def _digests(self, df: DataFrame) -> dict[str, str]:
        digest = F.expr(
            f"string(sum(decimal(hash({', '.join(self.identity)})))) || '/' || count(*)"
        )
        return dict(
            df.groupBy(self._text(as_column(self.run_column))).agg(digest).collect()
        )

    def _as_runs(self, run_rows: Sequence[Row]) -> list[Run]:
        if not all(text for _, text in run_rows):
            raise TablewrightError(f"rows without a {self.run_column} belong to no run")
        return [Run(value, text, self._literal(text)) for value, text in run_rows]

    def _batch(self, df: DataFrame, run: Run | None) -> Batch:
        return Batch(
            df if self.store_run else df.drop(self.run_column), run, fixed=True
        )
