"""Parquet tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import RelationError
from tablewright.functions.sql import Expression, as_expression
from tablewright.functions.types import declared_schema
from tablewright.layout import Layout, without_hidden
from tablewright.operators.columns import align_columns, update_column
from tablewright.operators.constraints import Neighbours
from tablewright.operators.contracts import Contract
from tablewright.operators.upsert import ACTION_COLUMN, KEPT, UPDATED
from tablewright.relations import RelationMetadata, Relation
from tablewright.scratch import ScratchDir
from tablewright.sinks.target import Audit, Target, WriteResult
from tablewright.sources.feeds import Batch, Feed

_CONTRACT_PROPERTY = "tablewright.contract"


class Table:
    """A Parquet table in the catalog. A failed or rejected write leaves it unchanged.

    Args:
        name: ``"schema.table"``. The schema is created if it does not exist.
        layout: The physical layout to use when the table is created or replaced.
        contract: The contract enforced on every write. It is stored as a table property on create
            or replace, so it also applies to writers that know only the table's name.
        audit: Called with the rows that are about to be published. An exception aborts the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        *,
        layout: Layout = Layout(),
        contract: Contract | None = None,
        audit: Audit | None = None,
    ) -> None:
        self.spark = spark
        self.relation = Relation.named(spark, name)
        self.layout = layout
        self.contract = contract
        self.audit = audit

    def read(self) -> DataFrame:
        """Read the table. Call again after a write, which may delete the underlying files."""
        return self.relation.read()

    def recover(self) -> Target:
        """Clean up or complete an interrupted write. Called at the start of every write."""
        target = Target.open(self.relation)
        return (
            target.without_gathering()
            if target.is_table and not self.layout.gather
            else target
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table, unless a relation with the same name exists."""
        if self.recover().description is None:
            self.relation.create_schema()
            metadata = RelationMetadata(
                "table",
                self.layout.resolve(schema),
                _build_contract_properties(self.contract),
            )
            self.relation.create_table(schema, metadata)

    def replace(self, rows: DataFrame | Batch) -> WriteResult:
        """Overwrite the table with ``rows``, replacing any table or view with the same name.

        The query runs once, and the contract's constraints are checked on the staged output. A
        materialized batch is checked up front instead, to avoid writing it if it is invalid. A
        contract set on this instance replaces the stored one.
        """
        target = self.recover()
        contract, batch = self.contract or self._binding_contract(target), Batch.of(
            rows
        )
        if contract:
            batch = batch.transform(contract.conform)
            if batch.fixed:
                contract.enforce(batch.rows)

        def audit(staged_df: DataFrame) -> None:
            if contract and not batch.fixed:
                contract.enforce(staged_df)
            self._before_replacing(staged_df)

        return target.rebuild(
            batch.rows,
            self.layout,
            _build_contract_properties(contract),
            batch.run,
            audit,
        )

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows to the existing table, matching columns by name and casting to its types."""
        target = self._existing()
        existing_df = self.read()
        contract = self._binding_contract(target)
        rows = align_columns(
            contract.conform(rows) if contract else rows, existing_df.schema
        )
        with ScratchDir(self.spark) as scratch:
            if contract or self.audit:
                rows = scratch.materialize(rows)
            if contract:
                contract.enforce(rows, Neighbours(existing_df))
            self._audit(rows)
            return target.append(rows)

    def overwrite_partitions(self, rows: DataFrame) -> WriteResult:
        """Overwrite the partitions present in ``rows``. This operation is idempotent."""
        target = self._existing()
        if self._binding_contract(target):
            raise RelationError(
                "under a contract, replace partitions by a keyed incremental write"
            )
        rows = align_columns(rows, self.read().schema)
        self._audit(rows)
        return target.overwrite_partitions(rows)

    def drop_contract(self) -> None:
        """Remove the stored contract from the table properties."""
        self._existing().relation.unset_properties([_CONTRACT_PROPERTY])

    def truncate(self) -> None:
        """Remove all rows and any record of applied runs, keeping the schema."""
        self._existing().truncate()

    def update(
        self, column: str, value: Expression, where: Expression | None = None
    ) -> WriteResult:
        """Set a column to an expression, on all rows or only those matching ``where``.

        Only partitions that contain or receive a matching row are rewritten. If no rows match,
        nothing is rewritten.
        """
        target = self._existing()
        existing_df = self.read()
        condition = F.lit(True) if where is None else as_expression(existing_df, where)

        def apply_update(rows: DataFrame) -> DataFrame:
            actions_df = rows.withColumn(
                ACTION_COLUMN, F.when(condition, UPDATED).otherwise(KEPT)
            )
            return update_column(
                actions_df, column, value, f"{ACTION_COLUMN} = {UPDATED}"
            )

        matched_df = existing_df.where(condition)
        before_and_after_df = matched_df.unionByName(
            update_column(matched_df, column, value)
        )
        if target.layout.partition_by and where is not None:
            return self._update_partitions(target, before_and_after_df, apply_update)
        if matched_df.isEmpty():
            return WriteResult()
        return target.rewrite(
            apply_update(existing_df),
            declared_schema(existing_df),
            None,
            self._checks(target),
        )

    @contextmanager
    def pending_runs(self, feed: Feed) -> Iterator[list[Batch]]:
        """Yield the feed's batches that follow the last applied run, in ascending run order.

        The last applied run is a table property published together with its rows, so a restarted
        job needs no other state. The batches are readable until the context exits.
        """
        target = self.recover()
        with ScratchDir(self.spark) as scratch:
            yield feed.batches(scratch, target.last_run, target.last_digest)

    def _existing(self) -> Target:
        target = self.recover()
        if not target.is_table:
            raise RelationError(f"{self.relation} is not an existing table")
        return target

    def _update_partitions(
        self,
        target: Target,
        affected_df: DataFrame,
        apply_update: Callable[[DataFrame], DataFrame],
    ) -> WriteResult:
        layout = target.layout
        contract = self._binding_contract(target)
        partitions = layout.rows_per_partition(affected_df)
        partition_filter = layout.is_in(partitions)
        # A row written outside these partitions would overwrite a partition that has no backup.
        partition_guard = F.when(partition_filter, True).otherwise(
            F.raise_error("an update must be deterministic")
        )

        def apply_guarded_update(rows: DataFrame) -> DataFrame:
            return without_hidden(
                layout.with_hidden(apply_update(rows)).where(partition_guard)
            )

        def audit(rows: DataFrame) -> None:
            if contract:
                unaffected_df = without_hidden(
                    self.relation.scan().where(~partition_filter)
                )
                contract.enforce(rows, Neighbours(unaffected_df))
            self._audit(rows)

        return target.replace_partitions(partitions, apply_guarded_update, None, audit)

    def _binding_contract(self, target: Target) -> Contract | None:
        """Return this instance's contract merged with the one stored in the table properties."""
        contract_json = target.is_table and target.description.properties.get(
            _CONTRACT_PROPERTY
        )
        if not contract_json:
            return self.contract
        stored_contract = Contract.from_json(contract_json)
        return (
            self.contract.with_constraints_of(stored_contract)
            if self.contract
            else stored_contract
        )

    def _audit(self, rows: DataFrame) -> None:
        if self.audit:
            self.audit(rows)

    def _checks(self, target: Target) -> Audit:
        """Build the audit callback for a full rewrite of the existing table."""

        def audit(rows: DataFrame) -> None:
            if contract := self._binding_contract(target):
                contract.enforce(rows)
            self._before_replacing(rows)

        return audit

    def _before_replacing(self, rows: DataFrame) -> None:
        """Hook called just before the validated ``rows`` replace the table's contents."""
        self._audit(rows)


def _build_contract_properties(contract: Contract | None) -> dict[str, str]:
    return {_CONTRACT_PROPERTY: contract.to_json()} if contract else {}
