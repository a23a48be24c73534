"""Tests for table comparison."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright import IGNORE_CASE_AND_ACCENTS
from tablewright.operators import diff
from tablewright.operators.sketches import compare_fingerprints, estimate_drift
from tests.support import assert_rows_equal

COLUMNS = "i int, v string"

tables = st.lists(
    st.tuples(st.none() | st.integers(0, 2), st.sampled_from([None, "", "x"])),
    max_size=10,
)


@pytest.mark.parametrize(
    "left, right, difference, mismatched, strictly",
    [
        ([(1, "x"), (2, "y")], [(1, "x"), (2, "y")], 0, 0, 0),
        ([(1, "x"), (2, "y")], [(1, "x"), (2, "z")], 0, 2, 2),
        ([(1, None)], [(1, None)], 0, 2, 0),
        ([(1, "x"), (1, "x")], [(1, "x")], 1, 0, 1),
        ([(1, "x")], [(1, "x"), (2, "y"), (2, "y")], -2, 2, 2),
        ([], [], 0, 0, 0),
    ],
)
def test_diff_summary_in_default_and_strict_modes(
    frame, left, right, difference, mismatched, strictly
):
    dfs = frame(COLUMNS, *left), frame(COLUMNS, *right)
    assert_rows_equal(diff.diff_summary(*dfs), [(difference, mismatched)])
    assert_rows_equal(diff.diff_summary(*dfs, strict=True), [(difference, strictly)])


@given(tables, tables)
def test_diffs_match_brute_force(frame, left, right):
    def find_unmatched(rows, other_rows):
        return [row for row in rows if None in row or row not in other_rows]

    dfs = (frame(COLUMNS, *left), frame(COLUMNS, *right))
    left_counts = Counter(left)
    right_counts = Counter(right)
    assert_rows_equal(diff.find_missing_rows(*dfs), find_unmatched(left, right))
    assert_rows_equal(
        diff.symmetric_difference(*dfs),
        [("left", *row) for row in find_unmatched(left, right)]
        + [("right", *row) for row in find_unmatched(right, left)],
    )
    assert_rows_equal(
        diff.multiset_difference(*dfs),
        [
            (*r, left_counts[r], right_counts[r])
            for r in left_counts | right_counts
            if left_counts[r] != right_counts[r]
        ],
    )


@given(tables, tables)
def test_repaired_replica_matches_source(frame, source_rows, replica_rows):
    dfs = frame(COLUMNS, *source_rows), frame(COLUMNS, *replica_rows)
    keys_df = diff.find_keys_to_repair(*dfs, ["i"]).select("i")
    assert_rows_equal(diff.replace_keys(*dfs, keys_df), source_rows)


def test_collation_ignores_case_and_accents_but_not_trailing_spaces(frame):
    left_df = frame(COLUMNS, (1, "Café"), (1, "cafe "), (2, "cafe"))
    right_df = frame(COLUMNS, (1, "cafe"))
    missing_df = diff.find_missing_rows(
        left_df, right_df, collation=IGNORE_CASE_AND_ACCENTS
    )
    assert_rows_equal(missing_df, [(1, "cafe "), (2, "cafe")])


def test_fingerprints_detect_changed_duplicates_and_swapped_column_values(frame):
    left_df = frame(
        "day int, a string, b string",
        (1, "x", None),
        *[(2, "p", "p")] * 2,
        (3, "s", "s"),
    )
    right_df = frame(
        "b string, a string, day bigint",
        ("x", None, 1),
        *[("q", "q", 2)] * 2,
        ("s", "s", 3),
    )
    comparison_df = compare_fingerprints(left_df, right_df, ["day"]).select(
        "day", "differs"
    )
    assert_rows_equal(comparison_df, [(1, True), (2, True), (3, False)])


def test_estimate_drift_when_cardinality_exceeds_sketch_size(spark):
    left_df = spark.range(2_000_000)
    right_df = spark.range(50_000, 2_050_000)
    [estimate] = estimate_drift(left_df, right_df).collect()
    assert estimate.approx_union == pytest.approx(2_050_000, rel=0.02)
    assert estimate.approx_differing == pytest.approx(100_000, rel=0.1)
    assert (
        estimate_drift(left_df, left_df.repartition(3)).collect()[0].approx_differing
        == 0
    )


def test_estimate_drift_with_empty_table(spark):
    empty_df = spark.range(0)
    assert_rows_equal(estimate_drift(spark.range(3), empty_df), [(3, 0, 3, 3)])
    assert_rows_equal(estimate_drift(empty_df, empty_df), [(0, 0, 0, 0)])
