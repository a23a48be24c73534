"""SCD Type 2 snapshots: track every version of a mutable table's rows with its validity interval.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Open versions have a
null ``valid_to``. Closed versions are immutable, and keys deleted from the source stay open. A row
with a null in its key never matches, so every run inserts it again.

These functions expect at most one source row per key; ``sinks.snapshots`` validates this.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ColumnMismatch
from tablewright.functions.keys import normalize_key, surrogate_key
from tablewright.functions.sql import (
    all_not_null_sql,
    as_expression,
    as_sql,
    quote_identifier,
    quote_identifiers,
)
from tablewright.functions.times import resolve_run_time, time_literal
from tablewright.operators.columns import align_columns, require_columns, widen_schema
from tablewright.operators.rows import union_all
from tablewright.operators.skew import SALT_COLUMN, skew_aware_join, salt_hot_keys
from tablewright.operators.upsert import ACTION_COLUMN, INSERTED, KEPT, UPDATED
from tablewright.scratch import ScratchDir, materialize

HISTORY_COLUMNS = ("scd_id", "scd_updated_at", "valid_from", "valid_to")
CHANGE_COLUMNS = ("change_type", "unique_key")


@dataclass(frozen=True)
class Strategy:
    """Defines how a snapshot identifies rows, detects changes and timestamps versions.

    Attributes:
        key: Column names or SQL expressions that identify a row.
        changed: SQL predicate over the open version (``old``) and the source row (``new``). Null
            means unchanged. By default, a row has changed if any of its columns differs.
        version_time: Column name or SQL expression over the source row. Defaults to the run time.
        version_id: SQL expression over the source row. Defaults to a surrogate key built from the
            key and version time.
    """

    key: str | Sequence[str]
    changed: str | None = None
    version_time: str | None = None
    version_id: str | None = None

    def __post_init__(self) -> None:
        if not normalize_key(self.key):
            raise ValueError("a snapshot needs a key")

    @classmethod
    def timestamp(cls, key: str | Sequence[str], updated_at: str) -> Strategy:
        """Create a strategy that detects rows updated later than their open version."""
        return cls(key, "new.scd_updated_at > old.scd_updated_at", updated_at)

    @classmethod
    def check(
        cls, key: str | Sequence[str], columns: Sequence[str] | None = None
    ) -> Strategy:
        """Create a strategy that detects changes in ``columns`` (all columns by default)."""
        return cls(key, None if columns is None else _build_change_condition(columns))

    def key_sql(self, df: DataFrame) -> list[str]:
        """Return the SQL expression for each key component."""
        return [as_sql(df, part) for part in normalize_key(self.key)]


def build_open_versions(
    source: DataFrame, strategy: Strategy, run_at: datetime | Column | None = None
) -> DataFrame:
    """Convert each source row to an open version. On the first run, this is the full history."""
    if reserved := [name for name in source.columns if name.lower() in HISTORY_COLUMNS]:
        raise ColumnMismatch(extra=reserved)
    if strategy.version_time:
        version_time = as_expression(source, strategy.version_time)
    else:
        version_time = (
            run_at
            if isinstance(run_at, Column)
            else time_literal(resolve_run_time(run_at))
        )
    if strategy.version_id:
        version_id = as_expression(source, strategy.version_id)
    else:
        version_id = surrogate_key(*map(F.expr, strategy.key_sql(source)), version_time)
    null_valid_to = F.when(F.lit(False), version_time)
    return source.withColumns(
        dict(
            zip(
                HISTORY_COLUMNS, (version_id, version_time, version_time, null_valid_to)
            )
        )
    )


@dataclass(frozen=True)
class SnapshotRun:
    """Compares a source with its history, with both aligned to the output schema."""

    history: DataFrame
    offered: DataFrame
    key: Sequence[str]
    changed: str

    @classmethod
    def of(
        cls,
        history: DataFrame,
        source: DataFrame,
        strategy: Strategy,
        run_at: datetime | Column | None = None,
    ) -> SnapshotRun:
        """Create a run, widening types, adding new source columns and null-filling dropped ones."""
        require_columns(history, HISTORY_COLUMNS)
        history, source_versions = _align_schemas(
            history, build_open_versions(source, strategy, run_at)
        )
        change_condition = strategy.changed or _build_change_condition(source.columns)
        return cls(
            history,
            source_versions,
            strategy.key_sql(source),
            f"(({change_condition}) IS TRUE)",
        )

    def repeated_keys(self) -> int:
        """Count the keys that are duplicated in the source."""
        return self._new.groupBy(*self._key_names).count().where("count > 1").count()

    def verdicts(self) -> DataFrame:
        """Diff source and history in a single join to find the versions to close and insert.

        ``before`` is an open version, and ``after`` is the source row that supersedes it or has no
        open version. Either may be null. Closed versions and null keys bypass the join.
        """
        # Salted keys always have open versions, so an unmatched source replica is not a new row.
        is_new_version = f"IF(old._key0 IS NULL, new.{SALT_COLUMN} = 0, new._key0 IS NOT NULL AND {self.changed})"
        return self._pair(self._old, "full").selectExpr(
            f"IF(old._key0 IS NULL, NULL, {self._struct('old')}) AS before",
            f"IF({is_new_version}, {self._struct('new')}, NULL) AS after",
        )

    def new_versions(self, diff: DataFrame) -> DataFrame:
        """Return the versions to insert, deduplicating any that supersede several open versions."""
        inserts = self._keyed(diff.where("after IS NOT NULL").select("after.*"))
        return (
            inserts.dropDuplicates(self._key_names)
            .drop(*self._key_names)
            .union(self.keyless)
        )

    def merge(self, diff: DataFrame) -> DataFrame:
        """Return the updated history with ``ACTION_COLUMN``. ``diff`` must be materialized."""
        existing_versions = diff.where("before IS NOT NULL").select(
            F.inline(F.array(_close_open_version()))
        )
        return union_all(
            [self._settled, existing_versions, _mark(self.new_versions(diff), INSERTED)]
        )

    def merge_one_to_one(self) -> DataFrame:
        """Like ``merge``, without materialization. Requires at most one open version per key."""
        new_version = F.col("after").withField(ACTION_COLUMN, F.lit(INSERTED))
        versions = self.verdicts().select(
            F.explode(F.array(_close_open_version(), new_version)).alias("version")
        )
        joined = versions.where("version IS NOT NULL").select("version.*")
        return union_all([self._settled, joined, _mark(self.keyless, INSERTED)])

    def changes(self, scratch: ScratchDir) -> DataFrame:
        """Return the change set: an 'insert' per new version and an 'update' per superseded one.

        Both carry the source values. An update identifies the version to close in ``scd_id`` and
        its end time in ``valid_to``. ``unique_key`` holds the key, as a struct if it is composite.
        """
        diff = scratch.materialize(self.verdicts().where("after IS NOT NULL"))
        update_exprs = {
            "scd_id": "before.scd_id",
            "valid_to": "after.valid_from AS valid_to",
        }
        updates = diff.where("before IS NOT NULL").selectExpr(
            *(
                update_exprs.get(name.lower(), f"after.{quote_identifier(name)}")
                for name in self.history.columns
            )
        )
        key_expr = (
            self.key[0] if len(self.key) == 1 else f"struct({', '.join(self.key)})"
        )
        return union_all(
            df.selectExpr(
                f"'{change_type}' AS change_type", f"{key_expr} AS unique_key", "*"
            )
            for change_type, df in (
                ("insert", self.new_versions(diff)),
                ("update", updates),
            )
        )

    def open_beside_source(self, found: str) -> DataFrame:
        """Left join open versions (``old``) to the source (``new``); flag matches in ``found``."""
        joined = self._pair(self._keyed(self.history.where("valid_to IS NULL")), "left")
        return joined.withColumn(found, F.expr("new._key0 IS NOT NULL"))

    @property
    def keyless(self) -> DataFrame:
        """Source rows with a null key component, which are always inserted as new versions."""
        return self.offered.where(f"NOT {all_not_null_sql(self.key)}")

    @property
    def _key_names(self) -> list[str]:
        return [f"_key{index}" for index in range(len(self.key))]

    @property
    def _same_key(self) -> str:
        return " AND ".join(f"old.{name} = new.{name}" for name in self._key_names)

    @property
    def _can_close(self) -> str:
        return f"(valid_to IS NULL AND {all_not_null_sql(self.key)})"

    @property
    def _old(self) -> DataFrame:
        return self._keyed(self.history.where(self._can_close))

    @property
    def _new(self) -> DataFrame:
        return self._keyed(self.offered.where(all_not_null_sql(self.key)))

    @property
    def _settled(self) -> DataFrame:
        return _mark(self.history.where(f"NOT {self._can_close}"), KEPT)

    def _pair(self, old: DataFrame, how: str) -> DataFrame:
        old, new = salt_hot_keys(
            old, self._key_names, self._new, self._key_names, how != "full"
        )
        join_condition = F.expr(
            f"{self._same_key} AND old.{SALT_COLUMN} = new.{SALT_COLUMN}"
        )
        return old.alias("old").join(new.alias("new"), join_condition, how)

    def _keyed(self, df: DataFrame) -> DataFrame:
        key_exprs = (f"{sql} AS {name}" for sql, name in zip(self.key, self._key_names))
        return df.selectExpr("*", *key_exprs)

    def _struct(self, alias: str) -> str:
        return f"struct({', '.join(f'{alias}.{name}' for name in quote_identifiers(self.history.columns))})"


def snapshot(
    history: DataFrame,
    source: DataFrame,
    strategy: Strategy,
    run_at: datetime | None = None,
) -> DataFrame:
    """Merge the current source rows into the history and return the result."""
    run = SnapshotRun.of(history, materialize(source), strategy, run_at)
    return run.merge(materialize(run.verdicts())).drop(ACTION_COLUMN)


def close_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Close each open version referenced by 'update' rows, using their earliest ``valid_to``."""
    return _label_closing_actions(history, changes).drop(ACTION_COLUMN)


def insert_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Append the 'insert' rows to the history, dropping ``CHANGE_COLUMNS``."""
    inserts = changes.where("change_type = 'insert'").drop(*CHANGE_COLUMNS)
    return union_all(_align_schemas(history, inserts))


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Close versions before inserting new ones, so updates never affect newly inserted rows."""
    return label_change_actions(history, changes).drop(ACTION_COLUMN)


def label_change_actions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Like ``apply_changes``, but record each row's action in ``ACTION_COLUMN``."""
    require_columns(history, HISTORY_COLUMNS)
    return insert_versions(
        _label_closing_actions(history, changes), _mark(changes, INSERTED)
    )


def _label_closing_actions(history: DataFrame, changes: DataFrame) -> DataFrame:
    updates = changes.where("change_type = 'update'")
    end_times = updates.groupBy("scd_id").agg(F.expr("min(valid_to) AS valid_to"))
    open_versions = history.where("valid_to IS NULL").drop("valid_to")
    joined = align_columns(
        skew_aware_join(open_versions, end_times, ["scd_id"], "left"), history.schema
    )
    closed_versions = _mark(history.where("valid_to IS NOT NULL"), KEPT)
    return closed_versions.unionByName(
        joined.withColumn(ACTION_COLUMN, _get_closing_action(F.col("valid_to")))
    )


def _close_open_version() -> Column:
    """Return the ``before`` version, closed at its successor's ``valid_from`` if it has one."""
    valid_to = F.col("after.valid_from")
    return (
        F.col("before")
        .withField("valid_to", valid_to)
        .withField(ACTION_COLUMN, _get_closing_action(valid_to))
    )


def _get_closing_action(valid_to: Column) -> Column:
    return F.when(valid_to.isNull(), KEPT).otherwise(UPDATED)


def _mark(df: DataFrame, action: int) -> DataFrame:
    return df.withColumn(ACTION_COLUMN, F.lit(action))


def _align_schemas(
    history: DataFrame, versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    schema = widen_schema(history, versions, add_new=True)
    return (
        align_columns(history, schema, fill_missing=True),
        align_columns(versions, schema, fill_missing=True),
    )


def _build_change_condition(columns: Sequence[str]) -> str:
    return (
        " OR ".join(
            f"NOT (new.{name} <=> old.{name})" for name in quote_identifiers(columns)
        )
        or "false"
    )
