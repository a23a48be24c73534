"""Tables that track the SCD Type 2 history of a mutable source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.errors import ConstraintViolation, RelationError
from tablewright.functions.sql import quote_identifiers
from tablewright.functions.times import resolve_run_time
from tablewright.functions.types import declared_schema
from tablewright.layout import folder_source
from tablewright.operators.rows import get_latest_per_key
from tablewright.operators.snapshots import (
    SnapshotRun,
    Strategy,
    label_change_actions,
    build_open_versions,
)
from tablewright.operators.upsert import ACTION_COLUMN
from tablewright.scratch import ScratchDir
from tablewright.sinks.tables import Table
from tablewright.sinks.target import Target, WriteResult
from tablewright.sources.feeds import Batch, Feed, Run


class SnapshotTable(Table):
    """An SCD Type 2 table. Closed versions and their successors are always published together.

    For a long history, use ``Layout(partition_by=[month_of("valid_to")])``. A run then rewrites
    only the open versions and the months in which it closes versions, skipping other partitions.

    Args:
        strategy: Defines the unique key and how changes are detected.
        column_names: Mapping from default to custom names for any of the four history columns.
        options: Passed to ``Table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        strategy: Strategy,
        *,
        column_names: Mapping[str, str] | None = None,
        **options,
    ) -> None:
        super().__init__(spark, name, **options)
        self.strategy = strategy
        self.column_names = dict(column_names or {})

    def apply(
        self, source_df: DataFrame, run_at: datetime | None = None
    ) -> WriteResult:
        """Snapshot the source at ``run_at``, which defaults to the current time.

        The source is read only once, so concurrent changes to it are safe. The first call creates
        the table. A source with duplicate keys is rejected. New versions are counted as inserted
        rows, and closed versions as updated.
        """
        with ScratchDir(self.spark) as scratch:
            return self._record(
                Batch(source_df).fix(scratch), resolve_run_time(run_at), check_keys=True
            )

    def apply_extracts(
        self, extracts: Feed, latest_by: Sequence[str], *, keep_null_keys: bool = False
    ) -> dict[object, WriteResult]:
        """Snapshot each pending extract, using its run value as the snapshot time.

        Each extract is deduplicated to the latest row per key by ``latest_by``. Rows with a null in
        the key are dropped, unless ``keep_null_keys`` is set, in which case each adds a version
        that never closes. The run and ``latest_by`` columns are not stored, unless the strategy
        uses one as its version time. Extracts must arrive complete: late rows for the last
        recorded extract are rejected.
        """
        helper_columns = {extracts.run_column, *latest_by} - {
            self.strategy.version_time
        }

        def deduplicate(df: DataFrame) -> DataFrame:
            return get_latest_per_key(
                df, self.strategy.key, latest_by, keep_null_keys
            ).drop(*helper_columns)

        identity_exprs = [
            *self.strategy.key_sql(extracts.rows),
            *quote_identifiers(latest_by),
        ]
        with self.pending_runs(replace(extracts, identity=identity_exprs)) as batches:
            results, is_new = {}, not self.relation.exists()
            if is_new and not batches:
                self.apply(deduplicate(extracts.empty_batch().rows))
            for batch in batches:
                extract, run = batch.transform(deduplicate), batch.run
                results[run.value] = self._record(extract, run.literal, sound=is_new)
        return results

    def apply_changes(self, changes_df: DataFrame) -> WriteResult:
        """Apply a change set staged by an earlier run, counting closed versions as updated."""
        target = self._existing()
        return self._rewrite(
            target,
            label_change_actions(self._usual_names(self.read()), changes_df),
            None,
        )

    def _record(
        self,
        batch: Batch,
        run_at: datetime | Column,
        *,
        check_keys: bool = False,
        sound: bool = False,
    ) -> WriteResult:
        """Run one snapshot. Set ``sound`` if the history is known to have one open version per key."""
        target = self.recover()
        if target.is_table:
            history_df = self._usual_names(self.read())
        elif target.description is None:
            history_df = build_open_versions(batch.rows, self.strategy, run_at).limit(0)
        else:
            raise RelationError(
                f"{self.relation} is a view, and a history must be a table"
            )
        snapshot = SnapshotRun.of(history_df, batch.rows, self.strategy, run_at)
        if check_keys and (duplicate_keys := snapshot.repeated_keys()):
            raise ConstraintViolation({"unique snapshot key": duplicate_keys})
        if not target.is_table:
            return self.replace(Batch(self._own_names(snapshot.offered), batch.run))

        old_schema, new_schema = (
            declared_schema(df).simpleString() for df in (history_df, snapshot.history)
        )
        schema_changed = old_schema != new_schema
        if self._is_divided_by_end(target) and not schema_changed:
            return self._change_partitions(target, snapshot, batch.run)
        if sound:
            return self._rewrite(target, snapshot.merge_one_to_one(), batch.run)
        with ScratchDir(self.spark) as scratch:
            changes_df = scratch.materialize(snapshot.verdicts())
            if schema_changed or not _get_new_versions(snapshot, changes_df).isEmpty():
                return self._rewrite(target, snapshot.merge(changes_df), batch.run)
        target.record(batch.run)
        return WriteResult()

    def _rewrite(
        self, target: Target, actions_df: DataFrame, run: Run | None
    ) -> WriteResult:
        df = self._own_names(actions_df)
        return target.rewrite(
            df, declared_schema(df.drop(ACTION_COLUMN)), run, self._checks(target)
        )

    def _change_partitions(
        self, target: Target, snapshot: SnapshotRun, run: Run | None
    ) -> WriteResult:
        """Rewrite only the affected ``valid_to`` partitions.

        Newly closed versions move from the null partition to that of their successor's start time.
        """

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            history_df = self._usual_names(existing_df).select(
                *quote_identifiers(snapshot.history.columns)
            )
            return self._own_names(
                replace(snapshot, history=history_df).merge(changes_df)
            )

        with ScratchDir(self.spark) as scratch:
            open_partition_df = self.relation.scan().where(target.layout.is_null())
            open_versions_df = self._usual_names(open_partition_df).select(
                *quote_identifiers(snapshot.history.columns)
            )
            changes_df = scratch.materialize(
                replace(snapshot, history=open_versions_df).verdicts()
            )
            valid_to_expr = "explode(array(valid_from, valid_to)) AS valid_to"
            valid_to_df = self._own_names(
                _get_new_versions(snapshot, changes_df).selectExpr(valid_to_expr)
            )
            partitions = target.layout.rows_per_partition(valid_to_df)
            return target.replace_partitions(partitions, merge_changes, run, self.audit)

    def _is_divided_by_end(self, target: Target) -> bool:
        """Return whether a run can prune partitions. A contract's key checks need a full scan."""
        source_columns = [folder_source(name) for name in target.layout.partition_by]
        partitioned_by_valid_to = source_columns == [
            self.column_names.get("valid_to", "valid_to")
        ]
        return partitioned_by_valid_to and not self._binding_contract(target)

    def _usual_names(self, df: DataFrame) -> DataFrame:
        return _rename_columns(
            df, {custom: default for default, custom in self.column_names.items()}
        )

    def _own_names(self, df: DataFrame) -> DataFrame:
        return _rename_columns(df, self.column_names)


def _rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(column_mapping) if column_mapping else df


def _get_new_versions(snapshot: SnapshotRun, changes_df: DataFrame) -> DataFrame:
    """Return the new versions, possibly with duplicates."""
    return (
        changes_df.where("after IS NOT NULL")
        .select("after.*")
        .unionByName(snapshot.keyless)
    )
