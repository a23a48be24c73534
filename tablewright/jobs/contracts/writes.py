"""Enforce contracts on write by rejecting an entire batch or quarantining its invalid rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import ConstraintViolation
from tablewright.jobs.workspace import (
    count_and_sum,
    read_daily_extracts,
    create_job_schema,
    read_weekly_batches,
)
from tablewright.operators.constraints import (
    Check,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Unique,
)
from tablewright.operators.contracts import Contract, ContractColumn
from tablewright.operators.joins import not_matching
from tablewright.operators.rows import create_report_df
from tablewright.scratch import ScratchDir
from tablewright.sinks.incremental import IncrementalTable
from tablewright.sinks.quarantine import OUTCOME_COLUMN, write_with_quarantine
from tablewright.sinks.tables import Table
from tablewright.sources.feeds import Batch, Feed
from tablewright.sources.tables import read_parquet

ACCOUNT_COLUMNS = (
    ContractColumn("account_id", "bigint"),
    ContractColumn("account_name", "text"),
    ContractColumn("plan_code", "text"),
    ContractColumn("city", "text"),
    ContractColumn("credit_limit", "decimal(12,2)"),
    ContractColumn("updated_at", "datetime"),
)
ENTRY_COLUMNS = (
    ContractColumn("id", "bigint"),
    ContractColumn("account_id", "bigint"),
    ContractColumn("ref_code", "text"),
    ContractColumn("color", "text"),
    ContractColumn("date_day", "text"),
    ContractColumn("row_status", "text"),
    ContractColumn("qty", "bigint"),
    ContractColumn("amount", "decimal(14,2)"),
    ContractColumn("updated_at", "datetime"),
    ContractColumn("note", "text"),
)


def contract_guarded_write(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt to overwrite the accounts table with each extract and report each outcome."""
    pk = PrimaryKey("account_id")
    id_check = Check("account_id > 0")
    contract = Contract(ACCOUNT_COLUMNS, [pk, id_check])
    accounts = Table(spark, f"{create_job_schema(spark)}.accounts", contract=contract)
    extracts = read_daily_extracts(spark, folder, *contract.names)
    constraint_names = [pk.not_null.name, pk.unique.name, id_check.name]
    return create_report_df(
        spark,
        _attempt_writes(
            accounts, accounts.replace, extracts, constraint_names, "credit_limit"
        ),
        "run_at timestamp_ntz, null_keys bigint, repeated_keys bigint, failed_checks bigint,"
        " published boolean, table_rows bigint, table_credit decimal(38,2)",
    )


def contract_guarded_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt to upsert each batch, enforcing key constraints across existing and new rows."""
    pk = PrimaryKey("id")
    id_check = Check("id > 0")
    unique_ref = Unique(["account_id", "ref_code"])
    contract = Contract(ENTRY_COLUMNS, [pk, id_check, unique_ref])
    entries = IncrementalTable(
        spark, f"{create_job_schema(spark)}.entries", key="id", contract=contract
    )
    feed = read_weekly_batches(spark, folder, *contract.names)
    constraint_names = [
        pk.not_null.name,
        pk.unique.name,
        id_check.name,
        unique_ref.name,
    ]
    return create_report_df(
        spark,
        _attempt_writes(entries, entries.apply, feed, constraint_names, "amount"),
        "run_no int, null_ids bigint, repeated_ids bigint, failed_checks bigint,"
        " repeated_refs bigint, published boolean, table_rows bigint, table_amount decimal(38,2)",
    )


def _attempt_writes(
    table: Table,
    write: Callable[[Batch], object],
    feed: Feed,
    constraint_names: list[str],
    amount_column: str,
) -> list[tuple]:
    """Attempt each pending write and return its violation counts, success flag and table totals."""
    table.create(table.contract.schema_for(feed.empty_batch().rows))
    with table.pending_runs(feed) as batches:
        return [
            (
                batch.run.value,
                *_attempt_write(
                    table, partial(write, batch), constraint_names, amount_column
                ),
            )
            for batch in batches
        ]


def _attempt_write(
    table: Table,
    write: Callable[[], object],
    constraint_names: list[str],
    amount_column: str,
) -> tuple:
    violations = Counter()
    try:
        write()
    except ConstraintViolation as exc:
        violations.update(exc.counts)
    counts = [violations[name] for name in constraint_names]
    return *counts, not violations, *count_and_sum(table.read(), amount_column)


def contract_stored_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Enforce stored constraints on six writes that reference the table by name only.

    Runs two appends, two upserts and two updates. Reports the violation counts and resulting table
    totals for each attempt.
    """
    pk, id_check = PrimaryKey("id"), Check("id > 0")
    columns = [
        column for column in ENTRY_COLUMNS if column.name in ("id", "color", "amount")
    ]
    table_name = f"{create_job_schema(spark)}.entries"
    entries = Table(spark, table_name, contract=Contract(columns, [pk, id_check]))
    target_df, batches_df = (
        read_parquet(spark, folder, source).select("id", "color", "amount")
        for source in ("model_target", "model_batches")
    )
    entries.replace(_filter_valid_ids(target_df))
    constraint_names = [pk.not_null.name, pk.unique.name, id_check.name]
    with ScratchDir(spark) as scratch:
        valid_df = scratch.materialize(_filter_valid_ids(batches_df))
        writes = [
            lambda: Table(spark, table_name).append(
                not_matching(valid_df, entries.read(), "id")
            ),
            lambda: Table(spark, table_name).append(valid_df),
            lambda: IncrementalTable(spark, table_name, key="id").apply(batches_df),
            lambda: IncrementalTable(spark, table_name, key="id").apply(valid_df),
            lambda: Table(spark, table_name).update("amount", "0", where="amount < 0"),
            lambda: Table(spark, table_name).update("id", "0", where="amount = 0"),
        ]
        attempts = [
            _attempt_write(entries, write, constraint_names, "amount")
            for write in writes
        ]
    return create_report_df(
        spark,
        [(write_no, *attempt) for write_no, attempt in enumerate(attempts, start=1)],
        "write_no int, null_ids bigint, repeated_ids bigint, failed_checks bigint,"
        " published boolean, table_rows bigint, table_amount decimal(38,2)",
    )


def _filter_valid_ids(df: DataFrame) -> DataFrame:
    """Return rows whose id is positive and occurs exactly once."""
    by_id = df.where("id > 0").groupBy("id")
    counts_df = by_id.agg(
        F.count("*").alias("n_rows"), F.first(F.struct(*df.columns)).alias("row")
    )
    return counts_df.where("n_rows = 1").select("row.*")


def contract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest valid record per id, quarantine the rest, and return all outcomes."""
    schema = create_job_schema(spark)
    accepted = Table(spark, f"{schema}.entries")
    quarantine = Table(spark, f"{schema}.quarantine")
    write_with_quarantine(
        read_parquet(spark, folder, "model_batches"),
        accepted,
        quarantine,
        rules=[
            NotNull("id", "not_null"),
            Check("id > 0 AND amount >= 0", "check"),
            ForeignKey(
                "account_id",
                read_parquet(spark, folder, "accounts"),
                name="foreign_key",
            ),
        ],
        primary_key=PrimaryKey("id", "primary_key"),
        latest_by=["seq_no"],
    )
    outcomes_df = (
        accepted.read()
        .withColumn(OUTCOME_COLUMN, F.lit("accepted"))
        .unionByName(quarantine.read())
    )
    return outcomes_df.select("seq_no", "id", OUTCOME_COLUMN)


def contract_reserved_word(spark: SparkSession, folder: str) -> DataFrame:
    """Write blue records under a contract using the reserved word ``from`` and count violations."""
    rules = [
        NotNull("id", "null_id"),
        NotNull("from", "null_from"),
        Check("`from` = 'blue'", "failed_check"),
    ]
    columns = {"id": "integer", "from": "text", "date_day": "text"}
    contract = Contract([ContractColumn(*column) for column in columns.items()], rules)
    batches_df = read_parquet(spark, folder, "model_batches")
    model_df = batches_df.selectExpr("id", "color AS `from`", "date_day")
    metrics = Observation()
    observed_df = model_df.observe(
        metrics,
        F.count("*"),
        *(F.expr(f"count_if({rule.broken}) AS {rule.name}") for rule in rules),
    )
    table = Table(spark, f"{create_job_schema(spark)}.blue_entries", contract=contract)
    table.replace(
        observed_df.where(" AND ".join(f"NOT {rule.broken}" for rule in rules))
    )
    stored_df = table.read()
    return create_report_df(
        spark,
        [(*metrics.get.values(), stored_df.count(), ",".join(stored_df.columns))],
        "n_rows bigint, null_id bigint, null_from bigint, failed_check bigint, stored_rows bigint,"
        " column_names string",
    )
