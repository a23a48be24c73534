"""Table write modes and their crash recovery.

Full replacements go through a staging table, and partition replacements back up the previous rows
first, so a failed or rejected write leaves the published table unchanged. All intermediate state
is a table or table property with a known name, which lets the next write clean it up or roll it
back. All files are managed through the catalog.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import RelationError
from tablewright.functions.sql import quote_identifiers
from tablewright.functions.types import declared_schema
from tablewright.layout import Layout, without_hidden
from tablewright.operators.upsert import (
    DELETED,
    ACTION_COLUMN,
    INSERTED,
    KEPT,
    UPDATED,
    apply_actions,
)
from tablewright.relations import (
    DISPLACED_SUFFIX,
    DISPLACED_PARTITIONS_PROPERTY,
    RelationMetadata,
    Relation,
    displaced_partitions,
)
from tablewright.sinks.swap import execute_swap, recover_interrupted_swap
from tablewright.sources.feeds import Run

STAGING_SUFFIX = "__stage"

_LAST_RUN_PROPERTY = "tablewright.last_run"
_LAST_DIGEST_PROPERTY = "tablewright.last_run_digest"
_APPEND_PROPERTY = "tablewright.append"

Audit = Callable[[DataFrame], None]


@dataclass(frozen=True)
class WriteResult:
    """Row counts and affected partitions of a successful write. A failed write raises instead."""

    rows_inserted: int = 0
    rows_deleted: int = 0
    status: str = "SUCCESS"
    rows_updated: int = 0
    partitions: Sequence[Row] = field(default=(), compare=False)


@dataclass(frozen=True)
class Target:
    """A relation prepared for a single write. ``description`` is ``None`` if it doesn't exist.

    Input rows may include ``ACTION_COLUMN``, which drives the row counts and filters out deletes.
    The ``audit`` callback receives the staged rows before they are published. A ``run`` is
    committed together with the rows, as the table's ``last_run``.
    """

    relation: Relation
    description: RelationMetadata | None

    @classmethod
    def open(cls, relation: Relation) -> Target:
        """Open ``relation`` for writing, first recovering from any interrupted write."""
        recover_interrupted_swap(relation)
        relation.sibling(STAGING_SUFFIX).drop()
        target = cls(relation, relation.describe())
        if relation.sibling(DISPLACED_SUFFIX).exists():
            target._settle_partitions()
        elif "run" in target._append_note:
            target._settle_append()
        else:
            return target
        return cls(relation, relation.describe())

    @property
    def is_table(self) -> bool:
        """Whether the relation exists and is a table rather than a view."""
        return self.description is not None and self.description.kind == "table"

    @property
    def layout(self) -> Layout:
        """The existing table's layout."""
        return self.description.layout

    @property
    def last_run(self) -> str | None:
        """The ``Run.text`` of the last committed run."""
        return self.description and self.description.properties.get(_LAST_RUN_PROPERTY)

    @property
    def last_digest(self) -> str | None:
        """The digest of the last committed run's rows, if its feed provided one."""
        return self.description and self.description.properties.get(
            _LAST_DIGEST_PROPERTY
        )

    def without_gathering(self) -> Target:
        """Return a copy that skips the pre-write shuffle, for rows that already fit the layout."""
        layout = replace(self.layout, gather=False)
        return replace(self, description=replace(self.description, layout=layout))

    def rebuild(
        self,
        df: DataFrame,
        layout: Layout,
        properties: Mapping[str, str],
        run: Run | None,
        audit: Audit | None,
    ) -> WriteResult:
        """Create a new table, replacing any table or view with the same name."""
        metadata = RelationMetadata(
            "table",
            layout.resolve(df.schema),
            {**properties, **_build_run_properties(run)},
        )
        return self._swap_in(df, declared_schema(df), metadata, audit)

    def rewrite(
        self, df: DataFrame, schema: StructType, run: Run | None, audit: Audit | None
    ) -> WriteResult:
        """Rewrite the existing table, preserving its layout, comments and properties."""
        self._require_managed()
        properties = {**self.description.properties, **_build_run_properties(run)}
        properties.pop(_APPEND_PROPERTY, None)
        return self._swap_in(
            df, schema, replace(self.description, properties=properties), audit
        )

    def record(self, run: Run | None) -> None:
        """Record a run whose write was empty or idempotent."""
        self.relation.set_properties(_build_run_properties(run))

    def append(self, df: DataFrame, run: Run | None = None) -> WriteResult:
        """Append rows. With a ``run``, ``df`` must be materialized and is appended exactly once.

        An append cannot commit data and progress atomically, so the row counts before and after
        are recorded first. Recovery compares them with the actual count to see if it committed.
        """
        append_state = self._append_note
        if run is None:
            self._forget_row_count()
            return _insert(self.relation, df, self.layout)[0]
        count_before = (
            append_state["rows"] if append_state else self.relation.read().count()
        )
        count_after = count_before + df.count()
        self._note_append(
            {"run": run.text, "rows_before": count_before, "rows": count_after}
        )
        result, _ = _insert(self.relation, df, self.layout)
        self._note_append({"rows": count_after}, finished=run.text)
        return result

    def overwrite_partitions(self, df: DataFrame) -> WriteResult:
        """Overwrite the partitions present in ``df``, without a backup. This is idempotent."""
        if not self.layout.partition_by:
            raise RelationError(f"{self.relation} has no partitions")
        return self._overwrite(df, ())

    def replace_partitions(
        self,
        partitions: Collection[Row],
        transform: Callable[[DataFrame], DataFrame],
        run: Run | None,
        audit: Audit | None,
    ) -> WriteResult:
        """Rewrite ``partitions`` by applying ``transform`` to their rows, dropping any left empty.

        Spark overwrites partitions one at a time, so their rows are backed up first. Until a
        single statement commits the write, readers see the backup and a failure restores it. The
        new rows must all belong to ``partitions``.
        """
        self._require_managed()
        if not partitions:
            self.record(run)
            return WriteResult()
        backup = self.relation.sibling(DISPLACED_SUFFIX)
        existing_df = self.relation.scan().where(self.layout.is_in(partitions))
        try:
            backup.create_table(declared_schema(existing_df), RelationMetadata("table"))
            existing_df.write.insertInto(backup.sql)
            new_df = transform(without_hidden(backup.scan()))
            if audit:
                audit(apply_actions(new_df))
            partitions_json = json.dumps(
                [partition.asDict() for partition in partitions]
            )
            self.relation.set_properties(
                {DISPLACED_PARTITIONS_PROPERTY: partitions_json}
            )
            result = self._overwrite(new_df, partitions)
            self.relation.set_properties(
                {DISPLACED_PARTITIONS_PROPERTY: "[]", **_build_run_properties(run)}
            )
        except Exception:
            self._settle_partitions()
            raise
        backup.drop("table")
        return result

    def truncate(self) -> None:
        """Remove all rows and clear the record of applied runs."""
        self.relation.truncate()
        self.relation.unset_properties(
            [_LAST_RUN_PROPERTY, _LAST_DIGEST_PROPERTY, _APPEND_PROPERTY]
        )

    def _require_managed(self) -> None:
        """Reject external tables: their old files would remain and look current to other readers."""
        if self.description.external:
            raise RelationError(
                f"{self.relation} is external, so its rows cannot be replaced"
            )

    def _swap_in(
        self,
        df: DataFrame,
        schema: StructType,
        metadata: RelationMetadata,
        audit: Audit | None,
    ) -> WriteResult:
        """Write, audit and publish the staging table, dropping it if any step fails."""
        staging = self.relation.sibling(STAGING_SUFFIX)
        if self.description is None:
            staging.create_schema()
        try:
            # Create the table before inserting, so that a partial write can still be dropped.
            staging.create_table(schema, metadata)
            result, _ = _insert(staging, df, metadata.layout)
            if audit:
                audit(staging.read())
            execute_swap(
                staging,
                RelationMetadata("table", metadata.layout),
                self.relation,
                self.description,
            )
        except Exception:
            staging.drop()
            raise
        return result

    def _overwrite(self, df: DataFrame, partitions: Collection[Row]) -> WriteResult:
        """Overwrite the partitions that receive rows, and drop the rest of ``partitions``."""
        self.relation.overwrite_dynamically(self.description)
        self._forget_row_count()
        result, written_partitions = _insert(
            self.relation, df, self.layout, overwrite=True
        )
        self.relation.drop_partitions(set(partitions) - set(written_partitions))
        return result

    def _settle_partitions(self) -> None:
        """Roll back any uncommitted partition replacement and drop the backup table."""
        backup = self.relation.sibling(DISPLACED_SUFFIX)
        if self.is_table and (
            partitions := displaced_partitions(self.relation.properties())
        ):
            self._overwrite(backup.scan(), partitions)
            self.relation.set_properties({DISPLACED_PARTITIONS_PROPERTY: "[]"})
        backup.drop()

    @property
    def _append_note(self) -> dict:
        return (
            json.loads(self.description.properties.get(_APPEND_PROPERTY, "{}"))
            if self.is_table
            else {}
        )

    def _note_append(self, append_state: dict, finished: str | None = None) -> None:
        progress = {_LAST_RUN_PROPERTY: finished} if finished else {}
        self.relation.set_properties(
            {_APPEND_PROPERTY: json.dumps(append_state), **progress}
        )

    def _forget_row_count(self) -> None:
        if self._append_note:
            self.relation.unset_properties([_APPEND_PROPERTY])

    def _settle_append(self) -> None:
        append_state = self._append_note
        row_count = self.relation.read().count()
        if row_count not in (append_state["rows_before"], append_state["rows"]):
            raise RelationError(
                f"{self.relation} holds only part of run {append_state['run']}; repair its rows and unset"
                f" its property {_APPEND_PROPERTY}, or drop it"
            )
        self._note_append(
            {"rows": row_count},
            append_state["run"] if row_count == append_state["rows"] else None,
        )


def _build_run_properties(run: Run | None) -> dict[str, str]:
    return (
        {_LAST_RUN_PROPERTY: run.text, _LAST_DIGEST_PROPERTY: run.digest} if run else {}
    )


def _insert(
    relation: Relation, df: DataFrame, layout: Layout, overwrite: bool = False
) -> tuple[WriteResult, list[Row]]:
    """Write ``df`` and return the write metrics and the partitions that received rows.

    Metrics are collected in the write tasks, after the last shuffle. Only there is each row
    counted exactly once when tasks are retried after an executor is lost.
    """
    action = ACTION_COLUMN if ACTION_COLUMN in df.columns else INSERTED
    metrics = [
        F.expr(f"count_if({action} = {INSERTED}) AS rows_inserted"),
        F.expr(f"count_if({action} = {DELETED}) AS rows_deleted"),
        F.expr(f"count_if({action} = {UPDATED}) AS rows_updated"),
    ]
    if layout.partition_by:
        for name, excluded_action in (("partitions", KEPT), ("filled", DELETED)):
            partition_value = F.when(
                F.expr(f"{action} != {excluded_action}"), layout.partition()
            )
            metrics.append(F.collect_set(partition_value).alias(name))
    observation = Observation()
    (
        layout.distribute(layout.with_hidden(df))
        .observe(observation, *metrics)
        .where(f"{action} != {DELETED}")
        .selectExpr(*quote_identifiers(relation.scan().columns))
        .write.insertInto(relation.sql, overwrite)
    )
    if df.sparkSession is not relation.spark:
        # Micro-batches run in their own session, so this one needs a refresh to see their writes.
        relation.spark.catalog.refreshTable(relation.sql)
    metric_values = dict(observation.get)
    written_partitions = metric_values.pop("filled", [])
    return WriteResult(**metric_values), written_partitions
