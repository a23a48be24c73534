"""Publish valid rows and quarantine invalid ones instead of failing the load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import join_identifiers, quote_identifiers
from tablewright.operators.constraints import (
    ForeignKey,
    NotNull,
    PrimaryKey,
    RowRule,
    label_first_violation,
)
from tablewright.scratch import ScratchDir
from tablewright.sinks.tables import Table

OUTCOME_COLUMN = "outcome"


@dataclass(frozen=True)
class LoadResult:
    """Counts of loaded and rejected rows."""

    loaded: int
    rejected: int


def write_with_quarantine(
    df: DataFrame,
    table: Table,
    quarantine: Table,
    rules: Sequence[RowRule | ForeignKey],
    primary_key: PrimaryKey | None = None,
    latest_by: Sequence[str] = (),
) -> LoadResult:
    """Overwrite ``table`` with the valid rows and ``quarantine`` with the rejected rows.

    The ``outcome`` column of a quarantined row names the first rule it violates. Valid rows are
    deduplicated on the primary key, keeping the latest by ``latest_by``. The duplicates, including
    exact copies of the retained row, are quarantined under the primary key's name.
    """
    if primary_key:
        rules = [*rules, NotNull(primary_key.columns, primary_key.name)]
    with ScratchDir(table.spark) as scratch:
        if primary_key:
            labelled_df = _label_outcomes_by_key(
                df, rules, primary_key, latest_by, scratch
            )
        else:
            labelled_df = label_first_violation(df, rules, OUTCOME_COLUMN)
        labelled_df = scratch.materialize(labelled_df)
        quarantine_result = quarantine.replace(
            labelled_df.where(f"{OUTCOME_COLUMN} IS NOT NULL")
        )
        table_result = table.replace(
            labelled_df.where(f"{OUTCOME_COLUMN} IS NULL").drop(OUTCOME_COLUMN)
        )
    return LoadResult(table_result.rows_inserted, quarantine_result.rows_inserted)


def _label_outcomes_by_key(
    df: DataFrame,
    rules: Sequence[RowRule | ForeignKey],
    key: PrimaryKey,
    latest_by: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Add the outcome column, validating and deduplicating on only the columns required.

    Full rows are joined only once, on a unique row ID, so the join has no skew.
    """
    # Materialize the row IDs so that they identify duplicates consistently in every step.
    indexed_df = scratch.materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    dedup_columns = quote_identifiers(
        dict.fromkeys(["_row", OUTCOME_COLUMN, *key.columns, *latest_by])
    )
    checked_df = scratch.materialize(
        label_first_violation(indexed_df, rules, OUTCOME_COLUMN).select(*dedup_columns)
    )
    latest_row_id = F.expr(
        f"max(struct({join_identifiers([*latest_by, '_row'])}))._row AS _row"
    )
    latest_df = (
        checked_df.where(f"{OUTCOME_COLUMN} IS NULL")
        .groupBy(*quote_identifiers(key.columns))
        .agg(latest_row_id)
    )
    resolved_df = checked_df.where(f"{OUTCOME_COLUMN} IS NOT NULL").unionByName(
        latest_df, allowMissingColumns=True
    )
    outcomes_df = resolved_df.select("_row", F.struct(OUTCOME_COLUMN).alias("_verdict"))
    outcome = F.when(F.isnull("_verdict"), key.name).otherwise(
        F.col("_verdict")[OUTCOME_COLUMN]
    )
    labelled_df = indexed_df.join(outcomes_df, "_row", "left").withColumn(
        OUTCOME_COLUMN, outcome
    )
    return labelled_df.drop("_row", "_verdict")
