"""Run data tests and report their results."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.values import sum_money
from tablewright.jobs.workspace import STATUSES, register_sources, create_job_schema
from tablewright.operators.constraints import ForeignKey
from tablewright.operators.data_tests import (
    ColumnTest,
    DataTest,
    Thresholds,
    get_failure_examples,
    run_column_tests,
    run_tests,
)
from tablewright.operators.joins import not_matching
from tablewright.operators.ranges import count_range_violations, fit_ranges
from tablewright.operators.sketches import screen_uniqueness
from tablewright.operators.skew import skew_aware_join
from tablewright.plans.project import Build, Project
from tablewright.plans.steps import EphemeralModel, QueryTest
from tablewright.sinks.tables import Table
from tablewright.sources.tables import read_parquet


def generic_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run generic column tests on ``model_batches`` and ``accounts``."""
    table = "model_batches"
    tests = [
        ColumnTest("unique", table, "id"),
        ColumnTest("not_null", table, "id"),
        ColumnTest("not_null", table, "color"),
        ColumnTest(
            "accepted_values",
            table,
            "row_status",
            STATUSES,
            alias="accepted_row_status",
        ),
        ColumnTest("relationships", table, "account_id", to="accounts"),
        ColumnTest("relationships", table, "color", to="color_codes"),
        ColumnTest("unique", "accounts", "account_id"),
        ColumnTest("unique", "accounts", "email"),
    ]
    return run_column_tests(tests, cache(partial(read_parquet, spark, folder)))


def singular_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run three custom tests on orders, order lines and customers."""
    orders, lines, customers = (
        read_parquet(spark, folder, name) for name in ("orders", "lineitem", "customer")
    )
    lines = lines.withColumnRenamed("l_orderkey", "o_orderkey")
    lines_with_orders = skew_aware_join(lines, orders, ["o_orderkey"], "inner")
    return run_tests(
        [
            DataTest("order_without_lines", not_matching(orders, lines, "o_orderkey")),
            DataTest(
                "shipped_before_ordered",
                lines_with_orders.where("l_shipdate < o_orderdate"),
            ),
            DataTest("negative_balance", customers.where("c_acctbal < 0")),
        ]
    )


def singular_test_over_ephemeral(spark: SparkSession, folder: str) -> DataFrame:
    """Test that open orders are within each account's credit limit, and return failing accounts.

    Open orders come from an ephemeral model. A failure is logged as a warning, and the test
    result is written to the ``build_results`` table.
    """
    project = Project(
        sources=register_sources(spark, folder, "model_batches", "accounts"),
        steps=[
            EphemeralModel("open_orders", _build_open_orders),
            QueryTest(
                "within_credit",
                _find_accounts_over_credit_limit,
                Thresholds(error_if=None),
            ),
        ],
    )
    build = project.build(spark, create_job_schema(spark))
    Table(spark, f"{build.schema}.build_results").replace(build.report())
    return _find_accounts_over_credit_limit(build)


def _build_open_orders(build: Build) -> DataFrame:
    return (
        build.ref("model_batches")
        .where("row_status = 'placed'")
        .groupBy("account_id")
        .agg(F.count("*").alias("n_rows"), sum_money("amount").alias("open_amount"))
    )


def _find_accounts_over_credit_limit(build: Build) -> DataFrame:
    limits = build.ref("accounts").select("account_id", "credit_limit")
    return (
        build.ref("open_orders")
        .join(limits, "account_id")
        .where("open_amount > credit_limit")
    )


def threshold_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Test negative and future-dated rows against row count, sum and account count thresholds."""
    batch_rows = read_parquet(spark, folder, "model_batches")
    negative = batch_rows.where("amount < 0")
    future_dated = batch_rows.where("updated_at >= TIMESTAMP_NTZ '2030-01-01 00:00:00'")
    account_count = "count(DISTINCT account_id)"
    results = run_tests(
        [
            DataTest(
                "negative_rows", negative, Thresholds("count(*)", "!= 0", "> 1000")
            ),
            DataTest(
                "negative_total", negative, Thresholds("sum(amount)", "< 0", "< -50000")
            ),
            DataTest(
                "negative_accounts",
                negative,
                Thresholds(account_count, "> 1000000", "> 10"),
            ),
            DataTest("future_total", future_dated, Thresholds("sum(amount)")),
        ]
    )
    return results.withColumn("failures", F.col("failures").cast("decimal(38,2)"))


def limited_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Test for unknown colors with no limit on failing rows, and with limits of 0, 2 and 500."""
    color_fk = ForeignKey("color", read_parquet(spark, folder, "color_codes"))
    orphans = color_fk.orphans(read_parquet(spark, folder, "model_batches"))
    limits = {"no_limit": None, "limit_0": 0, "limit_2": 2, "limit_500": 500}
    return run_tests(
        [
            DataTest(name, orphans, Thresholds(error_if="> 2", limit=n))
            for name, n in limits.items()
        ]
    )


def stored_failure_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Write up to 20 failing rows per test to an audit table, with the total failure count."""
    batch_rows = read_parquet(spark, folder, "model_batches")
    account_fk = ForeignKey("account_id", read_parquet(spark, folder, "accounts"))
    tests = [
        DataTest("null_id", batch_rows.where("id IS NULL")),
        DataTest("negative_amount", batch_rows.where("amount < 0")),
        DataTest("unknown_account", account_fk.orphans(batch_rows)),
    ]
    audit_table = Table(spark, f"{create_job_schema(spark)}.test_failures")
    audit_table.replace(get_failure_examples(tests, row_id="seq_no", examples=20))
    return audit_table.read().select("test_name", "example_no", "seq_no", "failures")


def learned_range_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the expected amount range per status, and count batch rows outside it."""
    ranges_table = Table(spark, f"{create_job_schema(spark)}.amount_ranges")
    baseline = read_parquet(spark, folder, "model_target")
    ranges_table.replace(fit_ranges(baseline, ["row_status"], "amount"))
    batch_rows = read_parquet(spark, folder, "model_batches")
    results = count_range_violations(
        batch_rows, ranges_table.read(), ["row_status"], "amount"
    )
    return results.withColumnsRenamed({"low": "low_amount", "high": "high_amount"})


def uniqueness_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate in one pass which of six ``model_batches`` columns could be unique."""
    columns = ["seq_no", "id", "account_id", "ref_code", "color", "date_day"]
    return screen_uniqueness(read_parquet(spark, folder, "model_batches"), columns)
