"""Tests for publishing tables and views, including recovery from failed or interrupted writes."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablewright import (
    Layout,
    Project,
    RelationError,
    Table,
    TablewrightError,
    ViewModel,
    WriteResult,
    day_of,
    write_view,
)
from tablewright.jobs.restarts import (
    SimulatedCrash,
    run_with_crash_and_restart,
    crash_at_write,
)
from tablewright.relations import Relation
from tablewright.sinks.swap import swap_in
from tests.support import (
    assert_rows_equal,
    iter_failure_points,
    get_physical_plan,
    list_relation_names,
    session_settings,
)

COLUMNS = "id int, part int"
OLD = [(1, 1), (2, 2)]
NEW = [(3, 1), (4, 3), (5, None)]


@pytest.fixture(params=[Layout(), Layout(["part"])], ids=["plain", "partitioned"])
def table(spark, schema, frame, request) -> Table:
    live_table = Table(spark, f"{schema}.live", layout=request.param)
    live_table.replace(frame(COLUMNS, *OLD))
    return live_table


def test_replace_publishes_only_the_new_rows(spark, schema, frame, table):
    assert table.replace(frame(COLUMNS, *NEW)).rows_inserted == 3
    assert_rows_equal(table.read(), NEW)
    assert list_relation_names(spark, schema) == ["live"]


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().where("id = 2"))
    assert_rows_equal(table.read(), [(2, 2)])


def test_failed_writes_preserve_table_and_clean_up_staging(spark, schema, table):
    with pytest.raises(PySparkException):
        table.replace(table.read().selectExpr("id DIV (id - 2) AS id", "part"))
    with pytest.raises(PySparkException):
        table.update("id", "id DIV (id - 2)")
    assert_rows_equal(table.read(), OLD)
    assert list_relation_names(spark, schema) == ["live"]


def test_next_write_drops_staging_table_left_by_crash(spark, schema, frame, table):
    with pytest.raises(SimulatedCrash):
        Table(spark, f"{schema}.live", audit=crash_at_write(1)).replace(
            frame(COLUMNS, *NEW)
        )
    assert list_relation_names(spark, schema) == ["live", "live__stage"]
    table.append(frame("part int, ID bigint, extra string", (9, 9, "x")))
    assert list_relation_names(spark, schema) == ["live"]
    assert_rows_equal(table.read(), [*OLD, (9, 9)])


def test_swap_recovers_from_crash_after_any_statement(spark, schema, frame, table):
    replacement = Table(spark, f"{schema}.built", layout=table.layout)
    for failure_point in iter_failure_points():
        table.replace(frame(COLUMNS, *OLD))
        replacement.replace(frame(COLUMNS, *NEW))
        with failure_point:
            swap_in(replacement.relation, table.relation)
        if list_relation_names(spark, schema) != ["live"]:
            swap_in(replacement.relation, table.relation)
        assert list_relation_names(spark, schema) == ["live"]
        assert_rows_equal(table.read(), NEW)


def test_failed_rename_restores_original_table(
    spark, schema, frame, table, monkeypatch
):
    original_sql = SparkSession.sql

    def fail_on_staging_rename(session, statement):
        if "__stage` RENAME" in statement:
            raise OSError("the catalog is down")
        return original_sql(session, statement)

    monkeypatch.setattr(SparkSession, "sql", fail_on_staging_rename)
    with pytest.raises(OSError):
        table.replace(frame(COLUMNS, *NEW))
    assert_rows_equal(table.read(), OLD)
    assert list_relation_names(spark, schema) == ["live"]


def test_swap_rejects_missing_source_relation(table):
    with pytest.raises(RelationError, match="does not exist"):
        swap_in(table.relation.sibling("_absent"), table.relation)
    assert_rows_equal(table.read(), OLD)


def test_update_treats_null_condition_as_false(frame, table):
    table.replace(frame(COLUMNS, *NEW))
    assert table.update("part", "part + 10", where="part < 3") == WriteResult(
        rows_updated=1
    )
    assert_rows_equal(table.read(), [(3, 11), (4, 3), (5, None)])


def test_truncate_preserves_schema(table):
    schema_before = table.read().schema
    table.truncate()
    assert table.read().schema == schema_before and table.read().isEmpty()


def test_views_and_tables_replace_each_other(spark, schema, frame, table):
    with pytest.raises(AnalysisException):
        write_view(spark, f"{schema}.live", "SELECT nonsense")
    assert_rows_equal(table.read(), OLD)
    for value in (7, 8):
        assert (
            write_view(spark, f"{schema}.live", f"SELECT {value} AS id").kind()
            == "view"
        )
        assert_rows_equal(table.read(), [(value,)])
    with pytest.raises(RelationError):
        table.truncate()
    table.replace(frame(COLUMNS, *NEW))
    assert (table.relation.kind(), list_relation_names(spark, schema)) == (
        "table",
        ["live"],
    )


def test_replace_creates_missing_schema(spark, schema, frame):
    table = Table(spark, f"{schema}_new.Mixed_Case")
    table.replace(
        frame("`from` int, `a b.c` array<struct<`x y`: int>>", (1, [{"x y": 2}]))
    )
    assert table.read().columns == ["from", "a b.c"] and table.read().count() == 1


def test_relation_names_have_at_most_two_parts(spark):
    assert str(Relation.named(spark, "orders")) == "default.orders"
    with pytest.raises(ValueError):
        Relation.named(spark, "database.schema.orders")


def test_supports_arbitrary_partition_values(spark, schema, frame):
    partition_values = [
        None,
        "",
        " ",
        "_null",
        "A",
        "a",
        "a\n",
        "../x",
        "é" * 400,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [
        (value, datetime(2025, 1, 1, 5), date(2025, 1, 2)) for value in partition_values
    ]
    table = Table(
        spark, f"{schema}.divided", layout=Layout(["text", day_of("time"), "day"])
    )
    table.replace(frame("text string, time timestamp_ntz, day date", *rows))
    assert_rows_equal(table.read(), rows)
    assert spark.sql(f"SHOW PARTITIONS {table.relation.sql}").count() == len(
        partition_values
    )


def test_partitioned_table_and_view_preserve_schema_and_prune_partitions(
    spark, schema, frame
):
    source = frame(
        "id int, url int, day string, status string", (1, 2, "d1", "x"), (3, 4, "", "y")
    )
    Table(spark, f"{schema}.divided", layout=Layout(["url", "day"])).replace(source)
    project = Project(
        [ViewModel("seen", "SELECT * FROM {m}")], {"m": f"{schema}.divided"}
    )
    build = project.build(spark, schema)
    for df in (build.ref("m"), spark.table(f"{schema}.seen")):
        assert df.dtypes == source.dtypes
        assert_rows_equal(df, source)
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            assert re.search(
                r"PartitionFilters: [^]]*d1", get_physical_plan(df.where("day = 'd1'"))
            )


def test_update_rewrites_only_affected_partitions(spark, schema, frame):
    table = Table(spark, f"{schema}.live", layout=Layout(["part"]))
    table.replace(frame(COLUMNS, (1, 1), (2, 2), (3, 3)))
    files_before = set(table.read().inputFiles())
    assert table.update("id", "0", where="id > 3") == WriteResult()
    assert table.update("part", "2", where="id = 1") == WriteResult(rows_updated=1)
    assert [
        path.split("/")[-2] for path in files_before & set(table.read().inputFiles())
    ] == ["part=3"]
    assert_rows_equal(
        spark.sql(f"SHOW PARTITIONS {table.relation.sql}"), zip(["part=2", "part=3"])
    )
    assert_rows_equal(table.read(), [(1, 2), (2, 2), (3, 3)])


def test_partitioned_write_evaluates_query_once(spark, schema):
    call_count = spark.sparkContext.accumulator(0)
    partition_udf = F.udf(lambda row_id: call_count.add(1) or row_id % 2, "long")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = spark.range(100).withColumn("part", partition_udf("id"))
        Table(spark, f"{schema}.live", layout=Layout(["part"])).replace(df)
    assert call_count.value == 100


def test_crash_simulation_fails_if_no_crash_is_triggered():
    with pytest.raises(TablewrightError, match="without being stopped"):
        run_with_crash_and_restart(lambda audit: None, at_write=1)
