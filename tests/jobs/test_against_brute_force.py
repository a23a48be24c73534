"""Check jobs with no single-statement SQL equivalent against plain Python or error bounds."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tablewright.jobs.catalog.reports import catalog_live_report
from tablewright.jobs.contracts.suggestions import contract_suggestion
from tablewright.jobs.contracts.writes import contract_guarded_incremental
from tablewright.jobs.diffs.replicas import diff_day_fingerprints, diff_estimate
from tablewright.jobs.incremental.reports import incremental_lookback
from tablewright.jobs.models.project import project_gated_runs
from tablewright.jobs.quality.verdicts import (
    learned_range_tests,
    stored_failure_examples,
    uniqueness_screen,
)
from tablewright.jobs.snapshots.loads import (
    TRACKED_COLUMNS,
    snapshot_partitioned_history,
)
from tablewright.sources.tables import read_parquet
from tests.support import assert_rows_equal


def load(folder, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def group_rows(rows: list[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def upsert_rows(table: list[dict], batch: list[dict]) -> list[dict]:
    ids = {row["id"] for row in batch} - {None}
    return [row for row in table if row["id"] not in ids] + batch


def values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def test_lookback_counts(spark, folder):
    table, expected = load(folder, "model_target"), []
    for run_no, rows in sorted(
        group_rows(load(folder, "model_batches"), "run_no").items()
    ):
        watermark = max(values(table, "updated_at"))
        cutoff = watermark - timedelta(days=3)
        batch = [
            row for row in rows if row["updated_at"] and row["updated_at"] >= cutoff
        ]
        n_recovered = sum(row["updated_at"] <= watermark for row in batch)
        table = upsert_rows(table, batch)
        expected.append(
            (
                run_no,
                cutoff,
                len(batch),
                n_recovered,
                len(rows) - len(batch),
                len(table),
            )
        )
    assert_rows_equal(incremental_lookback(spark, folder), expected)


def test_incremental_load_rejects_batches_that_violate_contract(spark, folder):
    def count_duplicate_keys(rows, *columns):
        key_counts = Counter(tuple(row[name] for name in columns) for row in rows)
        return sum(count > 1 and None not in key for key, count in key_counts.items())

    table, expected = [], []
    for run_no, batch in sorted(
        group_rows(load(folder, "model_batches"), "run_no").items()
    ):
        candidate = upsert_rows(table, batch)
        violations = (
            sum(row["id"] is None for row in candidate),
            count_duplicate_keys(candidate, "id"),
            sum(value <= 0 for value in values(candidate, "id")),
            count_duplicate_keys(candidate, "account_id", "ref_code"),
        )
        table = table if any(violations) else candidate
        total = sum(amounts) if (amounts := values(table, "amount")) else None
        expected.append((run_no, *violations, not any(violations), len(table), total))
    assert_rows_equal(contract_guarded_incremental(spark, folder), expected)


def test_project_skips_downstream_models_on_test_error(spark, folder):
    def sum_amounts(rows):
        return sum(amounts) if (amounts := values(rows, "amount")) else None

    table, expected = load(folder, "model_target"), []
    account_ids = set(values(load(folder, "accounts"), "account_id"))
    for run_no, batch in sorted(
        group_rows(load(folder, "model_batches"), "run_no").items()
    ):
        n_duplicates = sum(count > 1 for count in Counter(values(batch, "id")).values())
        n_unknown = sum(
            account_id not in account_ids for account_id in values(batch, "account_id")
        )
        table, status = (
            (table, "skipped")
            if n_duplicates
            else (upsert_rows(table, batch), "success")
        )
        expected += [
            (run_no, "staging", "success", len(batch), sum_amounts(batch)),
            (
                run_no,
                "unique_id",
                "error" if n_duplicates else "pass",
                n_duplicates,
                None,
            ),
            (run_no, "known_account", "warn" if n_unknown else "pass", n_unknown, None),
            (run_no, "entries", status, len(table), sum_amounts(table)),
            (
                run_no,
                "totals",
                status,
                len(group_rows(table, "account_id")),
                sum_amounts(table),
            ),
        ]
    assert_rows_equal(project_gated_runs(spark, folder), expected)


def test_partitioned_history(spark, folder):
    history = load(folder, "account_history")
    for run_at, rows in sorted(
        group_rows(load(folder, "account_extracts"), "run_at").items()
    ):
        open_versions = group_rows(
            [row for row in history if row["valid_to"] is None], "account_id"
        )
        for account_id, updates in group_rows(rows, "account_id").items():
            row, versions = (
                max(updates, key=lambda row: row["seq_no"]),
                open_versions[account_id],
            )
            outdated = [
                v for v in versions if any(v[c] != row[c] for c in TRACKED_COLUMNS)
            ]
            if account_id is not None and (outdated or not versions):
                for version in outdated:
                    version["valid_to"] = run_at
                scd_id = hashlib.md5(
                    f"{account_id}|{run_at:%Y-%m-%d %H:%M:%S}".encode()
                ).hexdigest()
                new_version = row | {
                    "scd_id": scd_id,
                    "scd_updated_at": run_at,
                    "valid_from": run_at,
                }
                history.append(
                    {column: new_version.get(column) for column in history[0]}
                )
    assert_rows_equal(
        snapshot_partitioned_history(spark, folder), [row.values() for row in history]
    )


def test_stores_first_twenty_failure_examples(spark, folder):
    allowed_account_ids = {None, *values(load(folder, "accounts"), "account_id")}
    failure_predicates = {
        "null_id": lambda row: row["id"] is None,
        "negative_amount": lambda row: (row["amount"] or 0) < 0,
        "unknown_account": lambda row: row["account_id"] not in allowed_account_ids,
    }
    expected = []
    for name, is_failure in failure_predicates.items():
        failures = [
            row["seq_no"] for row in load(folder, "model_batches") if is_failure(row)
        ]
        for rank, seq_no in enumerate(sorted(set(failures))[:20], start=1):
            expected.append((name, rank, seq_no, len(failures)))
    assert_rows_equal(stored_failure_examples(spark, folder), expected)


def test_fingerprints_flag_exactly_the_mismatched_days(spark, folder):
    target, replica = (
        group_rows(load(folder, t), "date_day")
        for t in ("model_target", "model_replica")
    )
    expected = []
    for day in target.keys() | replica.keys():
        left, right = (
            Counter(tuple(row.values()) for row in side[day])
            for side in (target, replica)
        )
        expected.append((day, left.total(), right.total(), left != right))
    result = diff_day_fingerprints(spark, folder)
    assert_rows_equal(
        result.select("date_day", "n_target", "n_replica", "differs"), expected
    )


def test_live_catalog_lists_columns_of_built_relations(spark, folder):
    accounts_df = read_parquet(spark, folder, "accounts")
    relations = [
        ("entries", "table", read_parquet(spark, folder, "model_target")),
        ("owners", "table", accounts_df),
        ("owner_plans", "view", accounts_df.select("account_id", "plan_code")),
    ]
    expected = [
        (None, name, kind, None, None, column, position, column_type, None)
        for name, kind, df in relations
        for position, (column, column_type) in enumerate(df.dtypes, start=1)
    ]
    assert_rows_equal(catalog_live_report(spark, folder).drop("table_schema"), expected)


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def check_uniqueness_screen(spark, folder):
    rows = load(folder, "model_batches")
    column_stats = uniqueness_screen(spark, folder).collect()
    assert len(column_stats) == 6
    for column, n_values, n_nulls, estimate, likely_has_duplicates in column_stats:
        non_null = values(rows, column)
        assert (n_values, n_nulls) == (len(non_null), len(rows) - len(non_null))
        assert (
            estimate == pytest.approx(len(set(non_null)), rel=0.02)
            and estimate <= n_values
        )
        assert likely_has_duplicates == (10 * estimate < 9 * n_values)


def check_drift_estimate(spark, folder):
    tables = [load(folder, name) for name in ("model_target", "model_replica")]
    target, replica = ({tuple(row.values()) for row in rows} for rows in tables)
    [estimate] = diff_estimate(spark, folder).collect()
    assert [estimate.n_target, estimate.n_replica] == [len(rows) for rows in tables]
    assert estimate.approx_union == pytest.approx(len(target | replica), rel=0.01)
    assert estimate.approx_differing == pytest.approx(len(target ^ replica), rel=0.05)


def test_estimates_on_small_tables(spark, folder):
    check_uniqueness_screen(spark, folder)
    check_drift_estimate(spark, folder)


def test_estimates_on_large_tables(spark, large):
    check_uniqueness_screen(spark, large)
    check_drift_estimate(spark, large)


def test_learned_ranges_exclude_distribution_tails(spark, large):
    target, incoming = (
        group_rows(load(large, t), "row_status")
        for t in ("model_target", "model_batches")
    )
    ranges = learned_range_tests(spark, large).collect()
    eligible_statuses = {
        status for status, rows in target.items() if len(values(rows, "amount")) >= 50
    }
    assert {row.row_status for row in ranges} == eligible_statuses - {None}
    for status, n_train, low, high, n_tested, n_failures in ranges:
        train, test = values(target[status], "amount"), values(
            incoming[status], "amount"
        )
        assert (n_train, n_tested) == (len(train), len(test)) and {low, high} <= set(
            train
        )
        assert (
            max(sum(x < low for x in train), sum(x > high for x in train))
            <= 0.02 * n_train
        )
        assert (
            min(sum(x <= low for x in train), sum(x >= high for x in train))
            >= 0.005 * n_train
        )
        assert n_failures == sum(not low <= x <= high for x in test)


def test_suggested_rules_generalize_to_holdout_rows(spark, large):
    suggestions = {
        (r.rule, r.column_names): r for r in contract_suggestion(spark, large).collect()
    }
    assert ("unique", "id") in suggestions and ("not_null", "note") not in suggestions
    foreign_keys = {
        column: row.detail
        for (rule, column), row in suggestions.items()
        if rule == "relationships"
    }
    assert foreign_keys == {
        "account_id": "accounts,account_id",
        "color": "color_codes,color",
    }

    holdout = group_rows(load(large, "model_batches"), "run_no")[1]
    for (rule, column), suggestion in suggestions.items():
        non_null = values(holdout, column)
        if rule == "not_null":
            assert len(non_null) >= 0.9 * len(holdout)
        elif rule == "unique":
            assert len(set(non_null)) >= 0.9 * len(non_null)
        elif rule == "accepted_values":
            assert sum(
                x in suggestion.detail.split(",") for x in non_null
            ) >= 0.9 * len(non_null)
