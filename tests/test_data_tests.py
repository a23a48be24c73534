"""Tests for data test results and declarative column tests."""

from __future__ import annotations

import pytest

from tablewright import ColumnTest, DataTest, Table, Thresholds
from tablewright.operators.data_tests import get_failure_examples, run_column_tests
from tablewright.operators.ranges import count_range_violations, fit_ranges
from tablewright.operators.sketches import screen_uniqueness
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(
    "values, fail_calc, limit, verdict",
    [
        ([1, 2, 3], "count(*)", None, (3, True, True)),
        ([1, 2, 3], "count(*)", 2, (2, True, False)),
        ([1, 2, 3], "count(*)", 0, (0, False, False)),
        ([1, 2, 3], "sum(n)", None, (6, True, True)),
        ([], "sum(n)", None, (None, False, False)),
    ],
)
def test_verdict_applies_thresholds(frame, values, fail_calc, limit, verdict):
    data_test = DataTest(
        "it's",
        frame("n int", *zip(values)),
        Thresholds(fail_calc, "!= 0", "> 2", limit),
    )
    assert_rows_equal(data_test.verdict(), [("it's", *verdict)])


def test_row_level_tests_share_a_single_table_scan(spark, schema, frame):
    Table(spark, f"{schema}.t").replace(
        frame("a int, `from` string", (1, "it's"), (2, None), (None, ""))
    )
    tests = [
        ColumnTest("not_null", f"{schema}.t", "a"),
        ColumnTest("accepted_values", f"{schema}.t", "a", [1, 2]),
        ColumnTest("accepted_values", f"{schema}.t", "from", ["it's"]),
    ]
    results_df = run_column_tests(tests, spark.table).select("test_name", "failures")
    assert get_physical_plan(results_df).count("FileScan") == 1
    assert_rows_equal(
        results_df,
        [("not_null_a", 1), ("accepted_values_a", 0), ("accepted_values_from", 1)],
    )


def test_column_tests_use_per_test_thresholds(frame):
    df = frame("a int", (1,), (1,), (1,), (None,), (None,))
    tests = [
        ColumnTest(
            "unique", "t", "a", thresholds=Thresholds("sum(n_rows)", error_if=None)
        ),
        ColumnTest("not_null", "t", "a", thresholds=Thresholds(limit=1)),
    ]
    expected = [("unique_a", 3, True, False), ("not_null_a", 1, True, True)]
    assert_rows_equal(run_column_tests(tests, lambda _: df), expected)


@pytest.mark.parametrize("kind", ["sorted", "accepted_values", "relationships"])
def test_invalid_column_test_definitions_raise(kind):
    with pytest.raises(ValueError):
        ColumnTest(kind, "t", "a")


def test_failure_examples_are_limited_but_report_total_count(frame):
    df = frame("n int", (3,), (1,), (1,), (2,))
    examples_df = get_failure_examples(
        [DataTest("all", df), DataTest("none", df.limit(0))], "n", 2
    )
    assert_rows_equal(examples_df, [(1, "all", 1, 4), (2, "all", 2, 4)])


def test_range_checks_require_minimum_sample_size_and_allow_empty_batch(spark):
    baseline_df = spark.range(99).selectExpr("id < 50 AS kind", "id AS value")
    ranges = fit_ranges(baseline_df, ["kind"], "value")
    assert_rows_equal(
        count_range_violations(baseline_df.limit(0), ranges, ["kind"], "value"),
        [(True, 50, 0, 49, 0, 0)],
    )


def test_screen_uniqueness_reports_all_columns_for_empty_table(frame):
    result_df = screen_uniqueness(frame("a int, b string"), ["a", "b"])
    assert_rows_equal(result_df, [("a", 0, 0, 0, False), ("b", 0, 0, 0, False)])
