"""End-to-end tests for project builds and the CLI."""

from __future__ import annotations

from datetime import datetime

import pytest

from tablewright import (
    BuildFailed,
    ColumnTest,
    ColumnTests,
    Contract,
    ContractColumn,
    EphemeralModel,
    HighWaterMark,
    IncrementalModel,
    Project,
    QueryTest,
    Seed,
    Snapshot,
    Statement,
    Strategy,
    Table,
    TableModel,
    ViewModel,
)
from tablewright.cli import main
from tests.support import assert_rows_equal, list_relation_names

COMMENTED = Project(
    [
        TableModel("one", "SELECT 1 AS n"),
        Statement("note", "COMMENT ON TABLE {one} IS 'just one'"),
    ]
)
FAILING = Project([QueryTest("always", "SELECT 1")])


def get_statuses(build) -> dict[str, str]:
    return {result.name: result.status for result in build.results}


def test_project_supports_incremental_builds_and_full_refresh(spark, schema, tmp_path):
    def select_new_rows(build):
        existing_df = build.stored("log")
        source_df = build.ref("coded")
        return (
            source_df
            if existing_df is None
            else source_df.where(HighWaterMark.of(existing_df, "id").is_later())
        )

    project = Project(
        [
            Seed("raw", str(tmp_path)),
            EphemeralModel(
                "coded",
                "SELECT * FROM {raw} WHERE code RLIKE '^\\\\p{L}{2}$' -- two letters",
            ),
            ViewModel("latest", "SELECT max(id) AS id FROM {coded}"),
            IncrementalModel("log", select_new_rows),
            Snapshot("history", "SELECT * FROM {coded}", Strategy.check("id")),
            QueryTest("logged", "SELECT id FROM {latest} EXCEPT SELECT id FROM {log}"),
        ]
    )
    for day, csv_body in enumerate(["1,aa\n2,x\n", "1,bb\n3,cc\n"], start=1):
        (tmp_path / "raw.csv").write_text("id,code\n" + csv_body)
        build = project.build(spark, schema, run_at=datetime(2025, 1, day))
    assert [row.n_rows for row in build.report().collect()] == [2, None, None, 1, 2, 0]
    assert list_relation_names(spark, schema) == ["history", "latest", "log", "raw"]
    assert_rows_equal(build.ref("log"), [(1, "aa"), (3, "cc")])

    refreshed_build = project.build(spark, schema, full_refresh=True)
    assert_rows_equal(refreshed_build.ref("log"), [(1, "bb"), (3, "cc")])
    assert refreshed_build.ref("history").count() == 3


def test_failures_skip_only_downstream_steps(spark, schema, frame):
    Table(spark, f"{schema}.input").replace(frame("id int", (1,), (1,)))
    project = Project(
        sources={"source": f"{schema}.input"},
        steps=[
            TableModel("broken", "SELECT nonsense FROM {source}"),
            ViewModel("after_broken", "SELECT * FROM {broken}"),
            TableModel("doubled", "SELECT * FROM {source}"),
            ColumnTests(
                "tests",
                [ColumnTest(kind, "doubled", "id") for kind in ("unique", "not_null")],
            ),
            TableModel("after_doubled", "SELECT * FROM {doubled}"),
            TableModel("independent", "SELECT * FROM {source}"),
        ],
    )
    with pytest.raises(BuildFailed, match="nonsense") as exc_info:
        project.build(spark, schema)
    assert get_statuses(exc_info.value.build) == {
        "broken": "error",
        "after_broken": "skipped",
        "doubled": "success",
        "unique_id": "fail",
        "not_null_id": "pass",
        "after_doubled": "skipped",
        "independent": "success",
    }


def test_incremental_model_applies_each_run_once_until_full_refresh(spark, schema):
    query = "SELECT * FROM VALUES (1, 10), (2, 20) AS feed(run, id)"
    contract = Contract([ContractColumn("id", "integer")])
    project = Project(
        [IncrementalModel("log", query, run_column="run", contract=contract)]
    )
    for full_refresh, expected_rows_written in ((False, 2), (False, 0), (True, 2)):
        build = project.build(spark, schema, full_refresh=full_refresh)
        assert build.results[0].n_rows == expected_rows_written
        assert_rows_equal(build.ref("log"), [(10,), (20,)])


def test_empty_project_only_creates_schema(spark, schema):
    assert Project([]).build(spark, f"{schema}_empty").report().isEmpty()
    assert spark.catalog.databaseExists(f"{schema}_empty")


def test_project_rejects_duplicate_names():
    with pytest.raises(ValueError, match="twice: a"):
        Project([TableModel("a", "SELECT 1")], sources={"a": "raw.a"})


def test_cli_builds_project(spark, schema, capsys):
    main(["build", f"{__name__}:COMMENTED", schema])
    assert "success" in capsys.readouterr().out
    assert spark.catalog.getTable(f"{schema}.one").description == "just one"
    with pytest.raises(SystemExit, match="always"):
        main(["build", f"{__name__}:FAILING", schema])


def test_cli_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert "diff_summary" in capsys.readouterr().out
    main(
        [
            "run",
            "diff_summary",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
