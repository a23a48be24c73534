"""Streaming sinks that keep tables up to date.

After a failure, Spark replays the last micro-batch. Every writer here is idempotent, which gives
exactly-once semantics. Apart from the test monitor's small per-group counts, the target table is
the only state, so no watermark is needed and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.errors import ConstraintViolation
from tablewright.functions.sql import as_column
from tablewright.layout import Layout
from tablewright.operators.constraints import (
    ForeignKey,
    NotNull,
    RowRule,
    label_first_violation,
)
from tablewright.operators.data_tests import Thresholds
from tablewright.operators.rows import get_latest_per_key
from tablewright.sinks.incremental import IncrementalTable
from tablewright.sinks.quarantine import OUTCOME_COLUMN
from tablewright.sinks.snapshots import SnapshotTable
from tablewright.sinks.tables import Table
from tablewright.sources.feeds import Feed

MICRO_BATCH_COLUMN = "chunk_no"


def append_deduplicated(
    stream: DataFrame, table: Table, id_column: str
) -> DataStreamWriter:
    """Append rows, deduplicating on ``id_column`` with no time limit. IDs must not be null.

    Each micro-batch is anti-joined against only the existing IDs in its own min/max range. If IDs
    increase over time, file statistics let Spark skip nearly all of the table.
    """
    ids = as_column(id_column)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        min_id, max_id, n_nulls = batch_df.agg(
            F.min(ids), F.max(ids), F.count_if(ids.isNull())
        ).first()
        if n_nulls:
            raise ConstraintViolation({NotNull([id_column]).name: n_nulls})
        deduplicated_df = get_latest_per_key(batch_df, [id_column], [id_column])
        if not table.recover().is_table:
            table.replace(deduplicated_df)
        else:
            existing_df = table.read().where(ids.between(min_id, max_id))
            table.append(deduplicated_df.join(existing_df, id_column, "left_anti"))

    return stream.writeStream.foreachBatch(write_batch)


def upsert_latest(stream: DataFrame, table: IncrementalTable) -> DataStreamWriter:
    """Upsert the latest row for each key. A micro-batch with no newer rows writes nothing."""
    if not table.latest_by:
        raise ValueError(
            "without latest_by, the result would depend on the order of the chunks"
        )
    return stream.writeStream.foreachBatch(lambda batch_df, _: table.apply(batch_df))


def snapshot_extracts(
    stream: DataFrame,
    snapshot_table: SnapshotTable,
    run_column: str,
    latest_by: Sequence[str],
) -> DataStreamWriter:
    """Maintain a snapshot table from complete, in-order extracts, one or more per micro-batch."""
    return stream.writeStream.foreachBatch(
        lambda batch_df, _: snapshot_table.apply_extracts(
            Feed(batch_df, run_column), latest_by
        )
    )


def route_by_rules(
    stream: DataFrame,
    rules: Sequence[RowRule | ForeignKey],
    table: str,
    quarantine: str,
) -> DataStreamWriter:
    """Append valid rows to ``table``, and invalid rows with their ``outcome`` to ``quarantine``.

    The rows have no key, so both tables are partitioned by ``chunk_no`` and a replayed micro-batch
    overwrites its own partition. The tables are tied to one checkpoint, which assigns batch IDs.
    """
    spark = stream.sparkSession
    write_valid = _make_micro_batch_writer(spark, table)
    write_invalid = _make_micro_batch_writer(spark, quarantine)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = label_first_violation(batch_df, rules, OUTCOME_COLUMN)
        write_invalid(labelled_df.where(F.isnotnull(OUTCOME_COLUMN)), batch_id)
        write_valid(
            labelled_df.where(F.isnull(OUTCOME_COLUMN)).drop(OUTCOME_COLUMN), batch_id
        )

    return stream.writeStream.foreachBatch(write_batch)


def monitor_test(
    stream: DataFrame,
    rule: RowRule,
    group_by: Sequence[Column],
    thresholds: Thresholds,
    results_table: str,
) -> DataStreamWriter:
    """Maintain ``n_rows``, ``failures`` and the test result for each group in ``results_table``.

    The running counts are the streaming state, one small row per group. Each micro-batch upserts
    the results of the groups it updated. The thresholds may refer to ``n_rows``.
    """
    counts = stream.groupBy(*group_by).agg(
        F.expr("count(*) AS n_rows"), F.expr(f"count_if({rule.broken}) AS failures")
    )
    # Struct equality is null-safe, so the result for a null group key is replaced as well.
    group_key = F.struct(*counts.columns[: len(group_by)])
    table = IncrementalTable(stream.sparkSession, results_table, key=group_key)
    return (
        thresholds.add_flags(counts)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: table.apply(batch_df))
    )


def _make_micro_batch_writer(
    spark: SparkSession, name: str
) -> Callable[[DataFrame, int], None]:
    table = Table(
        spark, name, layout=Layout(partition_by=[MICRO_BATCH_COLUMN], gather=False)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumn(
            MICRO_BATCH_COLUMN, F.lit(batch_id).cast("bigint")
        )
        if table.relation.exists():
            table.overwrite_partitions(output_df)
        else:
            table.replace(output_df)

    return write_batch
