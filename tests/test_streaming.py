"""Tests for streaming sinks, replaying each micro-batch to simulate recovery from a failure."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright import (
    Check,
    Contract,
    ContractColumn,
    IncrementalTable,
    SnapshotTable,
    Strategy,
    Table,
    Thresholds,
)
from tablewright.streaming import sinks
from tablewright.streaming.inbox import LandingZone, run_available_now
from tests.support import assert_rows_equal

COLUMNS = "id int, n int"
MICRO_BATCHES = [[(1, 5), (1, 5), (None, -1)], [(1, 3), (2, 4), (1, 5), (None, 7)]]


@pytest.fixture
def replay(spark, frame, tmp_path, monkeypatch):
    """Return a runner that fails each micro-batch between write and commit, then restarts."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = set()

    def fail_once_per_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise OSError("stopped before the commit")

        return original_foreach_batch(writer, write_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", fail_once_per_batch)

    def run_with_replay(build_writer, columns=COLUMNS, batches=MICRO_BATCHES):
        landing_zone = LandingZone(
            spark, str(tmp_path / "inbox"), frame(columns).schema
        )
        for batch in batches:
            landing_zone.deliver(frame(columns, *batch))
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                run_available_now(
                    build_writer(landing_zone.stream()), str(tmp_path / "checkpoint")
                )
            run_available_now(
                build_writer(landing_zone.stream()), str(tmp_path / "checkpoint")
            )

    return run_with_replay


def test_append_deduplicates_within_and_across_batches(spark, schema, replay):
    table = Table(spark, f"{schema}.t")
    replay(lambda stream: sinks.append_deduplicated(stream, table, "n"))
    assert_rows_equal(table.read(), {*MICRO_BATCHES[0], *MICRO_BATCHES[1]})


def test_late_rows_do_not_overwrite_newer_rows(spark, schema, replay):
    table = IncrementalTable(spark, f"{schema}.t", "id", latest_by=["n"])
    replay(lambda stream: sinks.upsert_latest(stream, table))
    assert_rows_equal(table.read(), [(1, 5), (2, 4)])


def test_extracts_are_applied_exactly_once(spark, schema, replay):
    days = [datetime(2025, 1, day) for day in (1, 2, 3)]
    history = SnapshotTable(spark, f"{schema}.t", Strategy.check("id"))
    replay(
        lambda stream: sinks.snapshot_extracts(stream, history, "at", ["seq"]),
        "at timestamp_ntz, seq int, id int, v string",
        [
            [(days[0], 1, 1, "a"), (days[1], 2, 1, "b")],
            [(days[2], 4, 1, "a"), (days[2], 3, 1, "b")],
        ],
    )
    expected = zip("aba", days, [*days[1:], None])
    assert_rows_equal(history.read().select("v", "valid_from", "valid_to"), expected)


def test_rows_are_routed_exactly_once(spark, schema, replay):
    valid_table = f"{schema}.good"
    quarantine_table = f"{schema}.bad"
    replay(
        lambda stream: sinks.route_by_rules(
            stream, [Check("n > 0", "sign")], valid_table, quarantine_table
        )
    )
    assert_rows_equal(
        spark.table(valid_table).drop(sinks.MICRO_BATCH_COLUMN),
        MICRO_BATCHES[0][:2] + MICRO_BATCHES[1],
    )
    assert_rows_equal(spark.table(quarantine_table), [(None, -1, "sign", 0)])


def test_data_quality_monitor_counts_each_row_once(spark, schema, replay):
    results_table = f"{schema}.verdicts"
    thresholds = Thresholds(error_if="= n_rows")
    replay(
        lambda stream: sinks.monitor_test(
            stream, Check("n > 4"), [F.col("id")], thresholds, results_table
        )
    )
    expected = [
        (1, 4, 1, True, False),
        (2, 1, 1, True, True),
        (None, 2, 1, True, False),
    ]
    assert_rows_equal(spark.table(results_table), expected)


def test_contract_is_enforced_on_first_micro_batch(spark, schema, frame, tmp_path):
    contract = Contract(
        [ContractColumn("id", "int", not_null=True), ContractColumn("n", "int")]
    )
    table = Table(spark, f"{schema}.t", contract=contract)
    landing_zone = LandingZone(spark, str(tmp_path / "inbox"), frame(COLUMNS).schema)
    landing_zone.deliver(frame(COLUMNS, *MICRO_BATCHES[0]).coalesce(1))
    with pytest.raises(StreamingQueryException, match="not null"):
        run_available_now(
            sinks.append_deduplicated(landing_zone.stream(), table, "n"),
            str(tmp_path / "checkpoint"),
        )
    assert not table.relation.exists()
