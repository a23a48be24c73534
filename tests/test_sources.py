"""Tests for named sources, feeds, databases, the catalog and the scratch directory."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tablewright import Feed, Layout, RelationError, Table, TablewrightError
from tablewright.jobs.models.sources import source_scan
from tablewright.relations import Relation
from tablewright.scratch import ScratchDir
from tablewright.sources.catalog import read_live_catalog
from tablewright.sources.tables import FreshnessRule, check_freshness, register_source
from tests.support import assert_rows_equal, get_physical_plan, session_settings

NOW = datetime(2025, 4, 1)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root):
    plan = get_physical_plan(source_scan(spark, str(data_root / "sf0.001")))
    assert "EqualTo(row_status,paid)" in plan and "note" not in plan


def test_registers_source_as_read_only_external_table(spark, schema, frame, tmp_path):
    path = str(tmp_path / "raw")
    frame("id int, day int", (1, 1), (2, 2)).write.partitionBy("day").parquet(path)
    register_source(spark, f"{schema}.raw", path)
    assert_rows_equal(spark.table(f"{schema}.raw"), [(1, 1), (2, 2)])
    with pytest.raises(RelationError, match="external"):
        Table(spark, f"{schema}.raw").update("id", "0")
    Relation.named(spark, f"{schema}.raw").drop()
    assert spark.read.parquet(path).count() == 2


def test_freshness_at_threshold_boundaries(spark, schema, frame):
    ages = {"early": -0.5, "edge": 60.9, "late": 61, "stale": 121, "empty": None}
    for name, age in ages.items():
        rows = [] if age is None else [(NOW - timedelta(seconds=age),)]
        Table(spark, f"{schema}.{name}").replace(frame("at timestamp_ntz", *rows))
    thresholds = timedelta(minutes=1), timedelta(minutes=2)
    report = check_freshness(
        spark, [FreshnessRule(f"{schema}.{n}", "at", *thresholds) for n in ages], NOW
    )
    expected = zip(
        ages, [-1, 60, 61, 121, None], ["pass", "pass", "warn", "error", "error"]
    )
    assert_rows_equal(
        report.select("source_name", "age_seconds", "freshness"), expected
    )


@pytest.mark.parametrize("runs", [3, 12])
def test_feed_stages_each_batch_regardless_of_run_count(spark, runs):
    # These timestamps span the end of DST, so some local times repeat in the session time zone.
    df = spark.range(2 * runs).selectExpr(
        "timestamp_seconds(1762072200 + id DIV 2 * 1800) AS run", "id"
    )
    pacific_time_zone = session_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    with pacific_time_zone, ScratchDir(spark) as scratch:
        feed = Feed(df, "run", store_run=False)
        batches = feed.batches(scratch, after=feed.runs()[0].text)
        assert [bool(batch.rows.inputFiles()) for batch in batches] == [True] * (
            runs - 1
        )
        for run_index, batch in enumerate(batches, start=1):
            assert_rows_equal(batch.rows, [(2 * run_index,), (2 * run_index + 1,)])


def test_feed_rejects_null_run_values(frame):
    with pytest.raises(TablewrightError, match="no run"):
        Feed(frame("run int", (1,), (None,)), "run").runs()


def test_catalog_excludes_temp_views_and_internal_partition_columns(
    spark, schema, frame
):
    df = frame("day string", ("a",))
    Table(spark, f"{schema}.days", layout=Layout(["day"])).replace(df)
    df.createOrReplaceTempView("passing_by")
    report = read_live_catalog(spark, [schema.upper(), schema])
    assert_rows_equal(
        report.select("table_schema", "table_name", "column_name"),
        [(schema, "days", "day")],
    )


def test_scratch_dir_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    unrelated_file = Path(spark.conf.get("spark.checkpoint.dir")) / "bystander"
    unrelated_file.touch()
    with ScratchDir(spark) as scratch:
        scratch_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and unrelated_file.parent in scratch_file.parents
    assert unrelated_file.exists() and not scratch_file.exists()
