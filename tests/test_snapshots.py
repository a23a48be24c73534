"""Tests for writing SCD Type 2 history."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright import (
    ColumnMismatch,
    ConstraintViolation,
    Feed,
    Layout,
    RelationError,
    SnapshotTable,
    Strategy,
    TablewrightError,
    WriteResult,
    month_of,
    write_view,
)
from tablewright.operators.snapshots import (
    SnapshotRun,
    apply_changes,
    build_open_versions,
)
from tablewright.scratch import ScratchDir
from tests.support import (
    assert_rows_equal,
    to_multiset,
    iter_failure_points,
    list_relation_names,
    written_plans,
)

T1 = datetime(2025, 1, 1)
T2 = datetime(2025, 2, 1)
T3 = datetime(2025, 3, 1)
COLUMNS = "id int, v string, updated_at timestamp_ntz"
FIRST_BATCH = [
    (1, "a", T1),
    (2, "b", T1),
    (3, "c", T1),
    (4, "d", T1),
    (5, None, T1),
    (7, "g", T1),
]
SECOND_BATCH = [
    (1, "a", T1),
    (2, "b2", T2),
    (4, "d2", T1),
    (5, "e", T2),
    (6, "f", T2),
    (7, "g", T2),
]
TIMESTAMP_STRATEGY = Strategy.timestamp("id", "updated_at")
VALID_TO_MONTH_LAYOUT = Layout([month_of("valid_to")])

sources = st.dictionaries(
    st.none() | st.integers(0, 3),
    st.tuples(st.sampled_from([None, "a", "b"]), st.sampled_from([None, T1, T2])),
).map(lambda rows_by_key: [(key, *values) for key, values in rows_by_key.items()])


def spans(history: SnapshotTable):
    return history.read().select("id", "valid_from", "valid_to")


@pytest.mark.parametrize(
    "layout", [Layout(), VALID_TO_MONTH_LAYOUT], ids=["plain", "by_end"]
)
@pytest.mark.parametrize(
    "strategy, changed, time",
    [
        (TIMESTAMP_STRATEGY, [2, 5, 7], T2),
        (Strategy.check("id", ["v"]), [2, 4, 5], T3),
    ],
)
def test_detects_changes_according_to_strategy(
    spark, schema, frame, layout, strategy, changed, time
):
    history = SnapshotTable(spark, f"{schema}.history", strategy, layout=layout)
    history.apply(frame(COLUMNS, *FIRST_BATCH), T1)
    expected = [
        (key, T1, time if key in changed else None) for key, _, _ in FIRST_BATCH
    ]
    expected += [(key, time, None) for key in [*changed, 6]]
    for expected_inserts in (4, 0):
        assert (
            history.apply(frame(COLUMNS, *SECOND_BATCH), T3).rows_inserted
            == expected_inserts
        )
        assert_rows_equal(spans(history), expected)


@given(sources, sources, st.sampled_from([TIMESTAMP_STRATEGY, Strategy.check("id")]))
def test_merge_implementations_are_equivalent(
    spark, frame, first_batch, second_batch, strategy
):
    history = build_open_versions(frame(COLUMNS, *first_batch), strategy, T1)
    run = SnapshotRun.of(history, frame(COLUMNS, *second_batch), strategy, T3)
    expected = run.merge_one_to_one().collect()
    assert_rows_equal(run.merge(run.verdicts()), expected)
    with ScratchDir(spark) as scratch:
        assert_rows_equal(
            apply_changes(history, run.changes(scratch)), [row[:-1] for row in expected]
        )


@pytest.mark.parametrize(
    "layout", [Layout(), VALID_TO_MONTH_LAYOUT], ids=["plain", "by_end"]
)
def test_nondeterministic_source_is_read_and_joined_once(spark, schema, layout):
    source = spark.range(2000).selectExpr("id", "'a' AS v")
    strategy = Strategy.check("id")
    history = SnapshotTable(spark, f"{schema}.history", strategy, layout=layout)
    history.replace(
        build_open_versions(source.union(source.where("id = 0")), strategy, T1)
    )
    random_filter = "java_method('java.lang.Math', 'random') < '0.5'"
    assert history.apply(source.where(random_filter), T2) == WriteResult()
    with written_plans() as plans:
        result = history.apply(source.selectExpr("id", "IF(id < 2, 'b', v) AS v"), T3)
    assert result == WriteResult(rows_inserted=2, rows_updated=3)
    assert sum(plan.text.count("Join") for plan in plans) == 1
    assert_rows_equal(
        history.read().where("valid_to IS NULL").select("id"), spark.range(2000)
    )


def test_rejects_new_rows_for_already_applied_extract(spark, schema, frame):
    history = SnapshotTable(spark, f"{schema}.history", Strategy.check("id"))
    first_feed, second_feed = (
        Feed(frame("at timestamp_ntz, seq int, id int", (T1, n, n)), "at")
        for n in (1, 2)
    )
    history.apply_extracts(first_feed, ["seq"])
    assert history.apply_extracts(first_feed, ["seq"]) == {}
    with pytest.raises(TablewrightError, match="with other rows"):
        history.apply_extracts(second_feed, ["seq"])


def test_unaffected_month_partitions_are_not_rewritten(spark, schema, frame):
    history = SnapshotTable(
        spark, f"{schema}.history", TIMESTAMP_STRATEGY, layout=VALID_TO_MONTH_LAYOUT
    )
    history.apply(frame(COLUMNS, (1, "a", T1), (2, "a", T1), (3, "a", T1)))
    history.apply(frame(COLUMNS, (1, "b", T2), (3, "b", T3)))
    files_before = set(history.read().inputFiles())
    history.apply(frame(COLUMNS, (2, "b", T3)))
    [unchanged_file] = files_before & set(history.read().inputFiles())
    assert "=2025-02-01/" in unchanged_file
    end_times = {1: T2, 2: T3, 3: T3}
    assert_rows_equal(
        spans(history),
        [s for k, end in end_times.items() for s in ((k, T1, end), (k, end, None))],
    )


def test_supports_custom_keys_and_column_names(spark, schema, frame):
    strategy = Strategy(
        ["id", "lower(v)"], version_time="updated_at", version_id="upper(v)"
    )
    column_names = {"scd_id": "version", "valid_to": "until"}
    history = SnapshotTable(
        spark, f"{schema}.history", strategy, column_names=column_names
    )
    history.apply(frame(COLUMNS, (1, "a", T1), (1, "b", T1)))
    history.apply(frame(COLUMNS, (1, "A", T2), (1, "b", T1)))
    assert_rows_equal(
        history.read().select("v", "version", "until"),
        [("a", "A", T2), ("A", "A", None), ("b", "B", None)],
    )


def test_rejects_invalid_sources_and_targets(spark, schema, frame):
    history = SnapshotTable(spark, f"{schema}.history", TIMESTAMP_STRATEGY)
    source = frame(COLUMNS, *FIRST_BATCH)
    with pytest.raises(ConstraintViolation, match="unique snapshot key"):
        history.apply(frame(COLUMNS, *FIRST_BATCH, FIRST_BATCH[0]))
    with pytest.raises(ColumnMismatch, match="unexpected columns: valid_to"):
        history.apply(source.withColumnRenamed("v", "valid_to"))
    assert list_relation_names(spark, schema) == []
    write_view(spark, f"{schema}.history", "SELECT 1 AS id")
    with pytest.raises(RelationError, match="view"):
        history.apply(source)
    history.replace(source)
    with pytest.raises(
        ColumnMismatch, match="scd_id, scd_updated_at, valid_from, valid_to"
    ):
        history.apply(source)


@pytest.mark.parametrize(
    "layout", [Layout(), VALID_TO_MONTH_LAYOUT], ids=["plain", "by_end"]
)
def test_extract_is_applied_exactly_once_after_any_failure(
    spark, schema, frame, layout
):
    strategy = Strategy.check("id")
    history = SnapshotTable(spark, f"{schema}.history", strategy, layout=layout)
    df = frame(
        "at timestamp_ntz, seq int, id int, v string",
        (T2, 1, 1, "b"),
        (T2, 2, None, "x"),
    )
    old_spans = [(1, T1, None)]
    new_spans = [(1, T1, T2), (1, T2, None), (None, T2, None)]
    for failure_point in iter_failure_points():
        history.replace(
            build_open_versions(frame("id int, v string", (1, "a")), strategy, T1)
        )
        with failure_point:
            history.apply_extracts(Feed(df, "at"), ["seq"], keep_null_keys=True)
        if layout.partition_by:
            assert to_multiset(spans(history)) in (
                to_multiset(old_spans),
                to_multiset(new_spans),
            )
        history.apply_extracts(Feed(df, "at"), ["seq"], keep_null_keys=True)
        assert_rows_equal(spans(history), new_spans)
        assert list_relation_names(spark, schema) == ["history"]
