"""Jobs that build a complete project from a single entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.values import sum_money
from tablewright.jobs.seeds.loads import export_dataset
from tablewright.jobs.workspace import (
    count_and_sum,
    register_sources,
    create_job_schema,
    read_weekly_batches,
)
from tablewright.operators.data_tests import ColumnTest, Thresholds
from tablewright.operators.joins import flag_matches
from tablewright.operators.rows import create_report_df
from tablewright.operators.snapshots import Strategy
from tablewright.plans.project import Build, BuildFailed, Project, StepResult
from tablewright.plans.steps import (
    ColumnTests,
    IncrementalModel,
    Seed,
    Snapshot,
    TableModel,
)
from tablewright.sinks.tables import Table


def project_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a seed, an incremental model, a snapshot, tests and a report of sales by plan.

    The report splits sales by whether the color is on a price list. Each step's status and row
    count are logged and written to the ``build_results`` table in the same schema.
    """
    price_lists_path = export_dataset(spark, folder, "price_lists")
    warn_only = Thresholds(error_if=None)
    project = Project(
        sources=register_sources(
            spark, folder, "model_target", "model_batches", "accounts"
        ),
        steps=[
            Seed("price_lists", price_lists_path, column_types={"color": "text"}),
            IncrementalModel(
                "entries",
                "SELECT * FROM {model_batches}",
                key="id",
                run_column="run_no",
                initial="SELECT * FROM {model_target}",
            ),
            Snapshot(
                "account_versions",
                "SELECT * FROM {accounts}",
                Strategy.timestamp("account_id", "updated_at"),
            ),
            ColumnTests(
                "entry_tests",
                [
                    ColumnTest("not_null", "entries", "id", thresholds=warn_only),
                    ColumnTest("unique", "entries", "id", thresholds=warn_only),
                ],
            ),
            TableModel("plan_sales", _build_plan_sales),
        ],
    )
    build = project.build(spark, create_job_schema(spark))
    Table(spark, f"{build.schema}.build_results").replace(build.report())
    return build.ref("plan_sales")


def _build_plan_sales(build: Build) -> DataFrame:
    current_accounts = build.ref("account_versions").where("valid_to IS NULL")
    # Pre-aggregate to at most two rows per account so that hot keys cannot skew the join.
    account_totals = (
        flag_matches(
            build.ref("entries"), build.ref("price_lists"), "color", flag="listed"
        )
        .groupBy("account_id", "listed")
        .agg(F.count("*").alias("n_rows"), sum_money("amount").alias("amount"))
    )
    return (
        account_totals.join(current_accounts, "account_id", "left")
        .groupBy("plan_code", "listed")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("account_id").alias("n_accounts"),
            F.sum("amount").alias("total_amount"),
        )
    )


def project_gated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Build a project for each batch, loading only batches with no duplicate ids.

    Unknown accounts only trigger a warning. The log has one row per run and step, with a test's
    failure count or a table's resulting row count and total amount, whether built or skipped.
    """
    schema = create_job_schema(spark)
    warn_only = Thresholds(error_if=None)
    staging_tests = [
        ColumnTest("unique", "staging", "id"),
        ColumnTest(
            "relationships",
            "staging",
            "account_id",
            to="accounts",
            thresholds=warn_only,
            alias="known_account",
        ),
    ]
    totals_model = TableModel("totals", _build_account_totals)
    project = Project(
        sources=register_sources(spark, folder, "model_target", "accounts"),
        steps=[
            TableModel("staging", "SELECT * FROM {delivery}"),
            ColumnTests("gates", staging_tests),
            IncrementalModel("entries", "SELECT * FROM {staging}", key="id"),
            totals_model,
        ],
    )
    initial_model = TableModel("entries", "SELECT * FROM {model_target}")
    Project([initial_model, totals_model], project.sources).build(spark, schema)

    log_ddl = "run_no int, step_name string, status string, n_rows long, total_amount decimal(38,2)"
    run_log = Table(spark, f"{schema}.run_log")
    run_log.create(StructType.fromDDL(log_ddl))
    with run_log.pending_runs(read_weekly_batches(spark, folder)) as batches:
        for batch in batches:
            try:
                build = project.build(spark, schema, inputs={"delivery": batch.rows})
            except BuildFailed as exc:
                build = exc.build
                if any(result.status == "error" for result in build.results):
                    raise
            log_rows = [
                (batch.run.value, *_build_log_entry(build, result))
                for result in build.results
            ]
            run_log.append(create_report_df(spark, log_rows, log_ddl))
    return run_log.read()


def _build_account_totals(build: Build) -> DataFrame:
    return (
        build.ref("entries")
        .groupBy("account_id")
        .agg(sum_money("amount").alias("amount"))
    )


def _build_log_entry(build: Build, result: StepResult) -> tuple:
    if result.kind == "test":
        return result.name, result.status.replace("fail", "error"), result.n_rows, None
    df = Table(build.spark, f"{build.schema}.{result.name}").read()
    return result.name, result.status, *count_and_sum(df, "amount")
