"""Tables that are loaded incrementally by append or upsert."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.functions.collation import collated_key
from tablewright.functions.keys import Key, normalize_key
from tablewright.functions.sql import all_not_null_sql, as_sql, quote_identifiers
from tablewright.functions.types import declared_schema
from tablewright.layout import Layout, folder_source
from tablewright.operators.columns import align_columns, widen_schema
from tablewright.operators.constraints import Neighbours
from tablewright.operators.joins import (
    SUBSET_KEY_JOIN_CONF,
    flag_bucketed_matches,
    matching,
)
from tablewright.operators.rows import get_latest_per_key
from tablewright.operators.upsert import (
    ACTION_COLUMN,
    label_actions_from_matches,
    filter_newer_rows,
    get_unaffected_rows,
    label_upsert_actions,
)
from tablewright.scratch import ScratchDir
from tablewright.session import session_setting
from tablewright.sinks.tables import Table
from tablewright.sinks.target import Target, WriteResult
from tablewright.sources.feeds import Batch, Feed


class IncrementalTable(Table):
    """A table that appends batches or upserts them by key.

    Write cost depends on the table's layout. An append writes only the batch. An upsert rewrites
    the affected partitions, or the whole table if it is unpartitioned. A batch with wider types
    rewrites the whole table once.

    Args:
        key: Columns or expressions to upsert on. If omitted, batches are appended.
        collation: Collation used to compare strings in the key. Defaults to exact comparison.
        latest_by: Ordering columns used to keep only the latest row per key, regardless of batch
            order. Requires a key of plain columns. Rows with null keys are dropped.
        options: Passed to ``Table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: Key = None,
        *,
        collation: str | None = None,
        latest_by: Sequence[str] = (),
        **options,
    ) -> None:
        super().__init__(spark, name, **options)
        self.key = normalize_key(key)
        self.collation = collation
        self.latest_by = latest_by
        if latest_by and (collation or not _get_key_names(key)):
            raise ValueError(
                "latest_by needs a key of plain columns that compare exactly"
            )

    def apply(
        self, rows: DataFrame | Batch, *, full_refresh: bool = False
    ) -> WriteResult:
        """Apply one batch, which may itself read from this table.

        The table is built from the batch alone if it does not exist, if the name refers to a view,
        or on a full refresh. Otherwise columns are matched by name, extra columns are dropped, and
        the table's types are widened to fit the batch.
        """
        batch, target = Batch.of(rows), self.recover()
        if full_refresh or not target.is_table:
            if self.latest_by:
                batch = Batch(
                    get_latest_per_key(batch.rows, self.key, self.latest_by), batch.run
                )
            return self.replace(batch)
        if contract := self._binding_contract(target):
            batch = batch.transform(contract.conform)
        with ScratchDir(self.spark) as scratch, session_setting(
            self.spark, *SUBSET_KEY_JOIN_CONF
        ):
            return self._increment(target, batch, scratch)

    def apply_runs(
        self, feed: Feed, wanted: Callable[[DataFrame], Column] | None = None
    ) -> dict[object, WriteResult]:
        """Apply the feed's pending runs and return the write result for each.

        If given, ``wanted`` builds a filter for each run from the table's existing rows.
        """
        if self.relation.kind() == "table" and not self.contract:
            feed = feed.select(*self.read().columns)
        with self.pending_runs(feed) as batches:
            if not batches:
                # Even with no pending runs, ensure the table exists and fits the feed's types.
                self.apply(feed.empty_batch())
            results = {}
            for batch in batches:
                if wanted and self.relation.kind() == "table":
                    batch = batch.where(wanted(self.read()))
                results[batch.run.value] = self.apply(batch)
        return results

    def _increment(
        self, target: Target, batch: Batch, scratch: ScratchDir
    ) -> WriteResult:
        """Align the batch with the table's schema and write it with the cheapest valid strategy."""
        existing_df = self.read()
        schema = widen_schema(existing_df, batch.rows)
        batch = batch.transform(lambda df: align_columns(df, schema))
        if schema_changed := schema != declared_schema(existing_df):
            existing_df = align_columns(existing_df, schema)
        if self.latest_by:
            batch = Batch(
                filter_newer_rows(existing_df, batch.rows, self.key, self.latest_by),
                batch.run,
            )
        contract = self._binding_contract(target)
        if self._reads_batches_twice or contract or batch.run:
            batch = batch.fix(scratch)
        if batch.known_empty and not schema_changed:
            target.record(batch.run)
            return WriteResult()

        layout = target.layout
        key = collated_key(batch.rows, self.key, self.collation)
        if contract:
            unaffected_df = get_unaffected_rows(existing_df, batch.rows, key)
            contract.enforce(batch.rows, Neighbours(unaffected_df, _get_key_names(key)))
        self._before_change(layout, existing_df, batch.rows, key)
        if schema_changed or (key and not layout.partition_by):
            if self._is_bucketed_by(key, layout, batch.rows):
                target = target.without_gathering()
            actions_df = self._effects(layout, existing_df, batch.rows, key)
            return target.rewrite(actions_df, schema, batch.run, self.audit)
        if key and layout.has_partition_per_value_of(_get_key_names(key)):
            return self._replace_slices(target, batch, _get_key_names(key))
        if key:
            return self._upsert_partitions(target, batch, key)
        self._audit(batch.rows)
        return target.append(batch.rows, batch.run)

    @property
    def _reads_batches_twice(self) -> bool:
        return bool(self.key or self.audit)

    def _before_change(
        self, layout: Layout, existing_df: DataFrame, batch_df: DataFrame, key: Key
    ) -> None:
        """Hook called just before a validated batch modifies the existing rows."""

    def _is_bucketed_by(self, key: Key, layout: Layout, batch_df: DataFrame) -> bool:
        """Return whether existing and incoming rows with equal keys hash to the same bucket."""
        key_names = {part for part in key if isinstance(part, str)}
        if not layout.bucket_by or not set(layout.bucket_by) <= key_names:
            return False
        bucket_exprs = [as_sql(batch_df, part) for part in layout.bucket_by]
        return (
            batch_df.selectExpr(*bucket_exprs).dtypes
            == self.relation.scan().selectExpr(*bucket_exprs).dtypes
        )

    def _effects(
        self, layout: Layout, existing_df: DataFrame, batch_df: DataFrame, key: Key
    ) -> DataFrame:
        """Label each row with its upsert action. Bucketed rows are joined without a shuffle."""
        if not self._is_bucketed_by(key, layout, batch_df):
            return label_upsert_actions(existing_df, batch_df, key)
        batch_df = layout.with_hidden(batch_df)
        existing_df = align_columns(self.relation.scan(), batch_df.schema)
        bucket_spec = layout.bucket_columns(batch_df.columns), layout.buckets
        flagged_df = flag_bucketed_matches(
            existing_df, batch_df, key, *bucket_spec, flag=ACTION_COLUMN
        )
        return label_actions_from_matches(flagged_df, layout.distribute(batch_df))

    def _replace_slices(
        self, target: Target, batch: Batch, key: Sequence[str]
    ) -> WriteResult:
        """Overwrite the batch's partitions. No join is needed when each key is a partition."""
        layout = target.layout
        key_not_null = all_not_null_sql(quote_identifiers(key))
        partitions = layout.rows_per_partition(batch.rows)
        deleted_count = (
            self.relation.scan()
            .where(layout.is_in(partitions))
            .where(key_not_null)
            .count()
        )

        def label_actions(existing_df: DataFrame) -> DataFrame:
            return label_upsert_actions(
                existing_df.where(f"NOT {key_not_null}"), batch.rows, key=None
            )

        result = target.replace_partitions(
            partitions, label_actions, batch.run, self.audit
        )
        return replace(result, rows_deleted=deleted_count)

    def _upsert_partitions(self, target: Target, batch: Batch, key: Key) -> WriteResult:
        """Rewrite only the partitions that lose or gain rows.

        A key can move between partitions, so its previous partitions are found by scanning the key
        columns of those that receive no rows. The scan is skipped if the key determines the
        partition.
        """
        layout = target.layout
        partitions = layout.rows_per_partition(batch.rows)
        if not set(map(folder_source, layout.partition_by)) <= set(_get_key_names(key)):
            other_partitions_df = self.relation.scan().where(~layout.is_in(partitions))
            partitions |= layout.rows_per_partition(
                matching(other_partitions_df, batch.rows, key)
            )
        return target.replace_partitions(
            partitions,
            lambda df: label_upsert_actions(df, batch.rows, key),
            batch.run,
            self.audit,
        )


def _get_key_names(key: Key) -> list[str]:
    """Return the key's parts if they are all strings, otherwise an empty list."""
    parts = normalize_key(key)
    return parts if all(isinstance(part, str) for part in parts) else []
