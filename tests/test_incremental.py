"""Tests for incremental appends and upserts."""

from __future__ import annotations

import itertools
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewright import (
    IGNORE_CASE_AND_ACCENTS,
    ColumnMismatch,
    Feed,
    HighWaterMark,
    IncrementalTable,
    Layout,
    SummarizedTable,
    Summary,
    WriteResult,
)
from tablewright.jobs.restarts import SimulatedCrash
from tablewright.operators.upsert import upsert
from tests.support import (
    assert_rows_equal,
    to_multiset,
    iter_failure_points,
    list_relation_names,
    session_settings,
    written_plans,
)

COLUMNS = "id int, part string, v string"
EXISTING_ROWS = [
    (1, "a", "old"),
    (1, "b", "old"),
    (2, "a", "old"),
    (3, None, "old"),
    (None, "a", "old"),
]
BATCH_ROWS = [
    (1, "a", "n1"),
    (1, "a", "n2"),
    (3, None, "n3"),
    (None, "a", "n4"),
    (4, "a", "n5"),
]
LAYOUTS = {
    "plain": Layout(),
    "partitioned": Layout(["part"]),
    "bucketed": Layout((), ["id"], 4),
}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

low_cardinality_rows = st.lists(
    st.tuples(st.none() | st.integers(0, 3), st.integers(0, 1)), max_size=8
)


@pytest.fixture
def stored(spark, schema, frame):
    def create_table(
        key, columns=COLUMNS, rows=EXISTING_ROWS, **options
    ) -> IncrementalTable:
        table = IncrementalTable(spark, f"{schema}.model", key, **options)
        table.apply(frame(columns, *rows), full_refresh=True)
        return table

    return create_table


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "key, survivors",
    [
        ("", [0, 1, 2, 3, 4]),
        ("id", [2, 4]),
        ("part", [1, 3]),
        (["part", "id"], [1, 2, 3, 4]),
    ],
)
def test_apply_upserts_by_key_for_each_layout(
    spark, schema, frame, stored, layout, key, survivors
):
    table = stored(key, layout=LAYOUTS[layout])
    assert table.apply(frame(COLUMNS, *BATCH_ROWS)) == WriteResult(
        5, 5 - len(survivors)
    )
    assert_rows_equal(table.read(), [EXISTING_ROWS[i] for i in survivors] + BATCH_ROWS)
    assert list_relation_names(spark, schema) == ["model"]


@given(low_cardinality_rows, low_cardinality_rows)
def test_upsert_matches_delete_then_insert(frame, existing_rows, batch_rows):
    batch_keys = {key for key, _ in batch_rows} - {None}
    expected = [row for row in existing_rows if row[0] not in batch_keys] + batch_rows
    assert_rows_equal(
        upsert(
            frame("k int, v int", *existing_rows),
            frame("k int, v int", *batch_rows),
            "k",
        ),
        expected,
    )


def test_empty_batch_and_append_do_not_rewrite_files(frame, stored):
    for key, batch_rows in (("id", []), (None, BATCH_ROWS)):
        table = stored(key)
        files_before = set(table.read().inputFiles())
        assert table.apply(frame(COLUMNS, *batch_rows)) == WriteResult(
            len(batch_rows), 0, "SUCCESS"
        )
        assert files_before <= set(table.read().inputFiles())


def test_nondeterministic_batch_is_evaluated_once(spark, stored):
    table = stored("id", "id bigint, fresh boolean", [(i, False) for i in range(2000)])
    random_predicate = "java_method('java.lang.Math', 'random') < '0.5'"
    table.apply(table.read().where(random_predicate).withColumn("fresh", F.lit(True)))
    assert_rows_equal(table.read().select("id"), spark.range(2000))


def test_invalid_batch_is_rejected_atomically(frame, stored):
    table = stored("id")
    with pytest.raises(ColumnMismatch, match="missing columns: v"):
        table.apply(frame("id int, part string", (1, "a")))
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        table.apply(
            frame(
                "id string, part string, v string", ("1", "a", "x"), ("one", "a", "x")
            )
        )
    assert_rows_equal(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize(
    "code, spellings", [("Réf", ["REF", "réf"]), ("maß", ["MASS", "Mass"])]
)
def test_collation_equivalent_keys_delete_matching_row_once(
    frame, stored, code, spellings
):
    table = stored(
        "code",
        "code string",
        [(code,), (code + " ",)],
        collation=IGNORE_CASE_AND_ACCENTS,
    )
    assert table.apply(frame("code string", *zip(spellings))) == WriteResult(2, 1)
    assert_rows_equal(table.read(), zip([code + " ", *spellings]))


def test_only_changed_partitions_are_rewritten(spark, frame, stored):
    columns = "id int, day int"
    table = stored(
        "id",
        columns,
        [(1, 1), (2, 2), (3, 2), (4, 3), (5, None)],
        layout=Layout(["day"]),
    )
    files_before = set(table.read().inputFiles())
    table.apply(frame(columns, (1, 4), (2, 4), (5, 4)))
    assert_rows_equal(table.read(), [(1, 4), (2, 4), (3, 2), (4, 3), (5, 4)])
    assert [
        path.split("/")[-2] for path in files_before & set(table.read().inputFiles())
    ] == ["day=3"]
    assert_rows_equal(
        spark.sql(f"SHOW PARTITIONS {table.relation.sql}"),
        zip(["day=2", "day=3", "day=4"]),
    )


def test_partition_overwrite_uses_a_single_write(frame, stored):
    columns = "id int, day int"
    table = stored(
        "day", columns, [(1, 1), (2, 2), (3, 2), (4, None)], layout=Layout(["day"])
    )
    feed = Feed(frame(f"{columns}, run int", (5, 2, 1), (6, 3, 1)), "run")
    with written_plans() as plans:
        assert table.apply_runs(feed) == {1: WriteResult(2, 2)}
        assert table.apply_runs(feed) == {}
    assert [plan.target for plan in plans].count(table.relation.sql) == 1
    assert not any("Join" in plan.text for plan in plans)
    table.apply(frame(columns, (7, None)))
    assert_rows_equal(table.read(), [(1, 1), (5, 2), (6, 3), (4, None), (7, None)])


def test_externally_created_table_keeps_layout_and_comments(spark, schema, frame):
    table_name = f"{schema}.model"
    columns = "id int COMMENT 'the key', code varchar(2), day int"
    spark.sql(
        f"CREATE TABLE {table_name} ({columns}) USING parquet PARTITIONED BY (day) COMMENT 'ours'"
    )
    spark.sql(f"INSERT INTO {table_name} VALUES (1, 'a', 1), (2, 'b', 2)")
    table = IncrementalTable(spark, table_name, "id")
    table.apply(table.read().where("id = 2").withColumn("day", F.lit(3)))
    assert_rows_equal(table.read(), [(1, "a", 1), (2, "b", 3)])
    table.apply(frame("id int, code string, day int", (2, "too long", 3)))
    assert_rows_equal(table.read(), [(1, "a", 1), (2, "too long", 3)])
    description = table.relation.describe()
    assert (description.comment, description.layout) == ("ours", Layout(("day",)))
    assert table.read().schema["id"].metadata["comment"] == "the key"


@pytest.mark.parametrize(
    "key, bucket_by, collation, survivors",
    [
        ("id", "id", None, [2, 4]),
        ("upper(part)", "upper(part)", None, [1, 3]),
        (["id", "part"], "id", IGNORE_CASE_AND_ACCENTS, [1, 2, 3, 4]),
    ],
)
def test_upsert_does_not_shuffle_bucketed_table(
    spark, frame, stored, key, bucket_by, collation, survivors
):
    table_name = str(stored(key, layout=Layout((), [bucket_by], 4)).relation)
    table = IncrementalTable(spark, table_name, key, collation=collation)
    with session_settings(spark, NO_BROADCASTS), written_plans() as plans:
        table.apply(frame(COLUMNS, *BATCH_ROWS))
    plan_above_scan, bucketed_marker, _ = plans[-1].text.partition("Bucketed: true")
    assert (
        bucketed_marker
        and "Join" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )
    assert_rows_equal(table.read(), [EXISTING_ROWS[i] for i in survivors] + BATCH_ROWS)


def test_null_and_hot_keys_do_not_skew_bucket_file_sizes(spark, schema):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS id", "md5(string(id)) AS v"
    )
    table = IncrementalTable(
        spark, f"{schema}.model", ["id", "v"], layout=Layout((), ["id"], 4)
    )
    small_partition_conf = NO_BROADCASTS | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, small_partition_conf):
        table.apply(skewed_df)
        assert table.apply(skewed_df.where("v = md5('0') OR id = 1")) == WriteResult(
            2, 2
        )
    assert_rows_equal(table.read(), skewed_df)
    file_row_counts = (
        table.relation.scan().groupBy("_metadata.file_name").count().collect()
    )
    assert max(row_count for _, row_count in file_row_counts) < 7000


@pytest.mark.parametrize("failure", [OSError, SimulatedCrash])
@pytest.mark.parametrize("key", ["id", "part"])
def test_partitioned_write_is_atomic_for_readers(frame, stored, key, failure):
    existing_rows = [(1, "a", "old"), (2, "b", "old"), (3, "", "old")]
    batch_rows = [(1, "c", "new"), (2, "b", "new")]
    merged_rows = upsert(
        frame(COLUMNS, *existing_rows), frame(COLUMNS, *batch_rows), key
    ).collect()
    for failure_point in iter_failure_points(failure):
        table = stored(key, rows=existing_rows, layout=LAYOUTS["partitioned"])
        with failure_point:
            table.apply(frame(COLUMNS, *batch_rows))
        visible_rows = to_multiset(table.read())
        assert visible_rows in (to_multiset(existing_rows), to_multiset(merged_rows))
        if failure is SimulatedCrash:
            table.recover()
        assert (
            to_multiset(table.relation.scan().select("id", "part", "v")) == visible_rows
        )


def test_keeps_latest_row_per_key_regardless_of_batch_order(frame, stored):
    columns = "id int, version int, v string"
    batches = [
        [(1, 2, "b"), (None, 9, "x")],
        [(1, 1, "a"), (2, None, "c"), (2, None, "c")],
    ]
    for first_batch, second_batch in itertools.permutations(batches):
        table = stored("id", columns, first_batch, latest_by=["version"])
        table.apply(frame(columns, *second_batch))
        assert table.apply(frame(columns, *first_batch, *second_batch)) == WriteResult()
        assert_rows_equal(table.read(), [(1, 2, "b"), (2, None, "c")])


@pytest.mark.parametrize(
    "key, layout", [(None, "plain"), ("id", "plain"), ("id", "partitioned")]
)
def test_run_is_applied_exactly_once_when_retried_after_failure(
    spark, schema, frame, stored, key, layout
):
    feed = Feed(frame(COLUMNS, *BATCH_ROWS).withColumn("run", F.lit(1)), "run")
    expected = upsert(
        frame(COLUMNS, *EXISTING_ROWS), frame(COLUMNS, *BATCH_ROWS), key
    ).collect()
    for failure_point in iter_failure_points():
        table = stored(key, layout=LAYOUTS[layout])
        with failure_point:
            table.apply_runs(feed)
        table.apply_runs(feed)
        assert_rows_equal(table.read(), expected)
        assert list_relation_names(spark, schema) == ["model"]


def test_completed_runs_are_skipped_until_table_is_truncated(frame, stored):
    table = stored(None, "run int", [])
    assert list(table.apply_runs(Feed(frame("run int", (9,), (2,)), "run"))) == [2, 9]
    extended_feed = Feed(frame("run int", (9,), (2,), (10,)), "run")
    assert list(table.apply_runs(extended_feed)) == [10]
    table.truncate()
    assert list(table.apply_runs(extended_feed)) == [2, 9, 10]


def test_unset_high_water_mark_selects_all_non_null_timestamps(spark):
    df = spark.sql("SELECT * FROM VALUES (TIMESTAMP '1900-01-01'), (NULL) AS t(time)")
    high_water_mark = HighWaterMark.of(df.where("time IS NULL"), "time")
    assert df.where(high_water_mark.is_later()).count() == 1
    assert df.where(high_water_mark.is_within(timedelta(1))).count() == 1


def test_summary_reflects_group_key_changes_after_retry(spark, schema, frame):
    columns = "id int, day string, amount int"
    summary = Summary(["day"], [F.max("amount").alias("most")])
    table = SummarizedTable(
        spark,
        f"{schema}.detail",
        "id",
        summary=summary,
        summary_name=f"{schema}.summary",
    )
    batch_df = frame(columns, (1, None, 1), (3, None, 2))
    for failure_point in iter_failure_points():
        table.replace(
            frame(columns, (1, "a", 9), (2, "a", 5), (3, "b", 7), (4, "c", 4))
        )
        with failure_point:
            table.apply(batch_df)
        table.apply(batch_df)
        assert_rows_equal(table.summary_table.read(), [("a", 5), ("c", 4), (None, 2)])
