"""Keep a summary table in sync with its incremental detail table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.keys import Key
from tablewright.layout import Layout
from tablewright.operators.summaries import Summary
from tablewright.operators.upsert import ACTION_COLUMN, KEPT
from tablewright.sinks.incremental import IncrementalTable
from tablewright.sinks.tables import Table
from tablewright.sinks.target import Target, WriteResult
from tablewright.sources.feeds import Batch


class SummarizedTable(IncrementalTable):
    """An incremental table with a summary in which each batch recomputes only the affected groups.

    The affected groups are persisted before the detail table changes and dropped once the summary
    is refreshed. If the job is interrupted in between, the next write completes the refresh.

    Args:
        summary: The aggregation to maintain.
        summary_name: Name of the summary table.
        options: Passed to ``IncrementalTable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: Key,
        *,
        summary: Summary,
        summary_name: str,
        **options,
    ) -> None:
        super().__init__(spark, name, key, **options)
        self.summary = summary
        self.summary_table = Table(spark, summary_name)
        self._stale = Table(spark, f"{summary_name}__stale")

    def apply(
        self, rows: DataFrame | Batch, *, full_refresh: bool = False
    ) -> WriteResult:
        """Apply one batch to the detail table and refresh the summary."""
        result = super().apply(rows, full_refresh=full_refresh)
        self._catch_up()
        return result

    def recover(self) -> Target:
        """Clean up or complete an interrupted write, including any pending summary refresh."""
        target = super().recover()
        self._catch_up()
        return target

    def summarize(self) -> None:
        """Fully rebuild the summary. Required after ``append``, ``update`` and similar writes."""
        self.summary_table.replace(self.summary.of(self.read()))

    @property
    def _reads_batches_twice(self) -> bool:
        return True

    def _before_replacing(self, rows: DataFrame) -> None:
        super()._before_replacing(rows)
        self.summary_table.replace(self.summary.of(rows))

    def _before_change(
        self, layout: Layout, existing_df: DataFrame, batch_df: DataFrame, key: Key
    ) -> None:
        actions_df = self._effects(
            replace(layout, gather=False), existing_df, batch_df, key
        )
        self._stale.replace(
            self.summary.groups_of(actions_df.where(f"{ACTION_COLUMN} != {KEPT}"))
        )

    def _catch_up(self) -> None:
        if self._stale.relation.exists():
            self.summary_table.recover()
            tables = self.summary_table, self, self._stale
            self.summary_table.replace(
                self.summary.refresh(*(table.read() for table in tables))
            )
            self._stale.relation.drop("table")
