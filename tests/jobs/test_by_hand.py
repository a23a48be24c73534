"""Check job outputs and persisted reports against hand-computed results on small inputs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tablewright import Table
from tablewright.jobs.index import all_jobs
from tests.support import assert_rows_equal

JOBS = all_jobs()
EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)
ENTRY_SCHEMA = "id long, account_id long, ref_code string, date_day string, note string"
ENTRY_DEFAULTS = (
    "'blue' AS color",
    "'placed' AS row_status",
    "1 AS qty",
    "CAST(10 AS decimal(10,2)) AS amount",
    "TIMESTAMP_NTZ '2025-01-01' AS updated_at",
)
STORED_ROWS = [
    (1, 1, "Réf", "d1", "a"),
    (2, 1, "x", "d2", "b"),
    (None, 2, None, "d2", "c"),
]
INCOMING_ROWS = [
    (1, 1, "REF", "d3", "d", 1, 1),
    (3, 1, " X", "d2", "e", 1, 2),
    (3, 9, "y", None, "f", 2, 3),
]
CSV_RECORDS = ["id,color", "1,blue", "", '2,"broken', "3,red,surplus"]


@pytest.fixture(scope="module")
def tables(frame, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("by_hand")
    records = [
        (file_id, dataset, record_no, text)
        for file_id, dataset in enumerate(["swatches", "price_lists"])
        for record_no, text in enumerate(CSV_RECORDS)
    ]
    inputs = {
        "model_target": frame(ENTRY_SCHEMA, *STORED_ROWS).selectExpr(
            "*", *ENTRY_DEFAULTS
        ),
        "model_batches": frame(
            f"{ENTRY_SCHEMA}, run_no int, seq_no long", *INCOMING_ROWS
        ).selectExpr("*", *ENTRY_DEFAULTS),
        "accounts": frame(
            "account_id long, plan_code string, credit_limit decimal(12,2),"
            " updated_at timestamp_ntz",
            (1, "pro", Decimal(15), EARLY),
            (2, "free", Decimal(15), LATE),
        ),
        "csv_records": frame(
            "file_id long, dataset string, record_no long, record_text string", *records
        ),
    }
    for name, df in inputs.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_job_and_get_table(spark, folder, job_name: str, table_name: str) -> Table:
    """Run the job and return the named table from a schema it created."""

    def list_schemas():
        return {row.namespace for row in spark.sql("SHOW SCHEMAS").collect()}

    existing_schemas = list_schemas()
    JOBS[job_name](spark, folder)
    candidates = (
        Table(spark, f"{schema}.{table_name}")
        for schema in list_schemas() - existing_schemas
    )
    [table] = [candidate for candidate in candidates if candidate.relation.exists()]
    return table


@pytest.mark.parametrize(
    "job, notes",
    [
        ("incremental_append", "abcdef"),
        ("incremental_upsert", "bcdf"),
        ("incremental_bucketed_upsert", "bcdf"),
        ("incremental_upsert_composite", "abcdef"),
        ("incremental_key_expression", "acdef"),
        ("collated_upsert", "bcdef"),
        ("incremental_replace_days", "adef"),
        ("incremental_high_water_mark", "abc"),
    ],
)
def test_incremental_load_produces_expected_rows(spark, tables, job, notes):
    assert_rows_equal(JOBS[job](spark, tables).select("note"), zip(notes))


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            "incremental_aggregate_model",
            [(1, "d2", 1, 10, 10), (2, "d2", 1, 10, 10), (1, "d3", 1, 10, 10)],
        ),
        (
            "incremental_partitioned_upsert",
            [("d2", 2, 1, 20, True), ("d3", 1, 1, 10, True), (None, 1, 1, 10, True)],
        ),
        (
            "contract_quarantine",
            [(1, 1, "accepted"), (2, 3, "accepted"), (3, 3, "foreign_key")],
        ),
    ],
)
def test_reports(spark, tables, job, expected):
    assert_rows_equal(JOBS[job](spark, tables), expected)


def test_seed_load_stores_record_counts_in_table_properties(spark, tables):
    properties = run_job_and_get_table(
        spark, tables, "seed_load", "swatches"
    ).relation.properties()
    assert (properties["records_loaded"], properties["records_rejected"]) == ("1", "3")


def test_project_build_reports_every_step(spark, tables):
    report = run_job_and_get_table(
        spark, tables, "project_build", "build_results"
    ).read()
    assert report.where("kind = 'seed'").first().message == "3 records rejected"
    assert_rows_equal(
        report.select("name", "status", "n_rows"),
        [
            ("price_lists", "success", 1),
            ("entries", "success", 6),
            ("account_versions", "success", 2),
            ("not_null_id", "warn", 1),
            ("unique_id", "pass", 0),
            ("plan_sales", "success", 3),
        ],
    )


def test_singular_test_on_ephemeral_model_persists_result(spark, tables):
    report = run_job_and_get_table(
        spark, tables, "singular_test_over_ephemeral", "build_results"
    ).read()
    assert_rows_equal(
        report.where("kind = 'test'").select("status", "n_rows"), [("warn", 1)]
    )
