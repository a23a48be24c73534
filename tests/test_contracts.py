"""Tests for constraints, contracts and quarantine writes."""

from __future__ import annotations

import pytest

from tablewright import (
    IGNORE_CASE_AND_ACCENTS,
    Check,
    ColumnMismatch,
    ConstraintViolation,
    Contract,
    ContractColumn,
    ForeignKey,
    IncrementalTable,
    InvalidContract,
    Layout,
    NotNull,
    PrimaryKey,
    Table,
    Unique,
    write_view,
    write_with_quarantine,
)
from tablewright.operators.constraints import count_violations, enforce
from tablewright.operators.data_tests import run_column_tests
from tablewright.operators.profiling import (
    suggest_rules,
    build_suggested_contract,
    build_suggested_tests,
    build_suggestion_report,
)
from tests.support import (
    assert_rows_equal,
    list_relation_names,
    session_settings,
    written_plans,
)

COLUMNS = "id int, color string"
CONTRACT = Contract(
    [
        ContractColumn("id", "integer", primary_key=True, checks=["id > 0"]),
        ContractColumn("color", "text"),
    ],
    [Unique(["color(3)"], name="color_start")],
)


def test_constraints_follow_sql_null_semantics(frame):
    df = frame(
        COLUMNS, (1, "blue"), (1, "Blué"), (None, "blur"), (None, None), (-5, None)
    )
    constraints = [
        NotNull(["id", "color"], "filled"),
        Check("id > 0", "positive"),
        Unique("color", "exact"),
        Unique("color(3)", "prefix"),
        Unique(["id", "color"], "collated", IGNORE_CASE_AND_ACCENTS),
        PrimaryKey("id", "key"),
        ForeignKey("id", frame("parent int", (-5,), (-5,), (None,)), "parent", "link"),
    ]
    assert count_violations(df, constraints) == {
        "filled": 3,
        "positive": 1,
        "exact": 0,
        "prefix": 1,
        "collated": 1,
        "key: null": 2,
        "key: repeated": 1,
        "link": 2,
    }
    assert not any(count_violations(df.limit(0), constraints).values())


def test_foreign_key_raises_only_when_enforced(spark, schema, frame):
    Table(spark, f"{schema}.parents").replace(frame("id int", (1,)))
    orphan_df = frame("id int", (2,))
    enforce(orphan_df, [ForeignKey("id", f"{schema}.parents")])
    with pytest.raises(ConstraintViolation, match="foreign key"):
        enforce(orphan_df, [ForeignKey("id", f"{schema}.parents", enforced=True)])


@pytest.mark.parametrize(
    "declared, value, stored",
    [
        ("integer", "1L", "bigint"),
        ("BIGINT", "1Y", "bigint"),
        ("integer  unsigned", "1", "bigint"),
        ("bigint unsigned", "1", "decimal(20,0)"),
        ("text", "'str'", "string"),
        ("varchar(3)", "'str'", "string"),
        ("date", "DATE '2019-01-01'", "date"),
        ("datetime", "TIMESTAMP '2013-11-03'", "timestamp"),
        ("datetime", "NULL", "timestamp_ntz"),
        ("decimal", "1.25", "decimal(3,2)"),
        ("decimal(8,3)", "1.25", "decimal(8,3)"),
        ("array<int>", "array(1)", "array<int>"),
        ("integer", "'1'", None),
        ("date", "TIMESTAMP '2013-11-03'", None),
        ("double", "1.25", None),
    ],
)
def test_conform_requires_matching_type_family(spark, declared, value, stored):
    contract = Contract([ContractColumn("c", declared)])
    df = spark.sql(f"SELECT {value} AS C")
    if stored:
        assert contract.conform(df).dtypes == [("c", stored)]
    else:
        with pytest.raises(ColumnMismatch, match="wrongly typed columns: c"):
            contract.conform(df)


def test_declared_types_imply_check_constraints(frame):
    contract = Contract(
        [ContractColumn("id", "int unsigned"), ContractColumn("color", "varchar(3)")]
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        contract.enforce(frame(COLUMNS, (-1, "red"), (0, "blue"), (0, "green")))
    assert exc_info.value.counts == {"unsigned (id)": 1, "length (color)": 2}


def test_invalid_contract_definitions_raise(frame):
    with pytest.raises(InvalidContract, match="without a type: id"):
        Contract([ContractColumn("id", None)])
    with pytest.raises(InvalidContract, match="twice"):
        Contract([ContractColumn("id", "int"), ContractColumn("ID", "int")])
    with pytest.raises(InvalidContract, match="unknown type"):
        Contract([ContractColumn("id", "whole number")]).conform(frame("id int"))


def test_schema_mismatch_reports_columns_and_creates_no_relation(spark, schema):
    query = "SELECT 1 AS key, 2 AS color"
    message = (
        "missing columns: id; unexpected columns: key; wrongly typed columns: color"
    )
    with pytest.raises(ColumnMismatch, match=message):
        Table(spark, f"{schema}.model", contract=CONTRACT).replace(spark.sql(query))
    with pytest.raises(ColumnMismatch, match=message):
        write_view(spark, f"{schema}.model", query, CONTRACT)
    assert list_relation_names(spark, schema) == []


def test_constraint_violation_rolls_back_write(spark, schema, frame):
    table = Table(spark, f"{schema}.model", contract=CONTRACT)
    table.replace(frame("color string, id int", ("blue", 1)))
    with pytest.raises(ConstraintViolation, match=r"primary key \(id\): null"):
        table.replace(frame(COLUMNS, (None, "red")))
    with pytest.raises(ConstraintViolation, match=r"primary key \(id\): repeated"):
        table.append(frame(COLUMNS, (1, "red")))
    assert_rows_equal(table.read(), [(1, "blue")])
    assert list_relation_names(spark, schema) == ["model"]


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(["color"])], ids=["plain", "partitioned"]
)
def test_uniqueness_is_enforced_across_retained_and_new_rows(
    spark, schema, frame, layout
):
    table = IncrementalTable(
        spark, f"{schema}.model", "id", contract=CONTRACT, layout=layout
    )
    table.apply(frame(COLUMNS, (1, "blue"), (2, "red")))
    with pytest.raises(ConstraintViolation, match="color_start"):
        table.apply(frame(COLUMNS, (2, "blush")))
    assert_rows_equal(table.read(), [(1, "blue"), (2, "red")])
    table.apply(frame(COLUMNS, (2, "blush"), (1, "red")))
    assert_rows_equal(table.read(), [(1, "red"), (2, "blush")])


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(["color"])], ids=["plain", "partitioned"]
)
def test_persisted_contract_applies_to_all_writers_until_dropped(
    spark, schema, frame, layout
):
    table_name = f"{schema}.model"
    Table(spark, table_name, contract=CONTRACT, layout=layout).replace(
        frame(COLUMNS, (1, "blue"))
    )
    IncrementalTable(spark, table_name, "id").apply(
        frame("id bigint, color string", (2, "red"))
    )
    lenient_contract = Contract(
        [ContractColumn("id", "integer"), ContractColumn("color", "text")]
    )
    for write in (
        lambda: Table(spark, table_name).append(frame(COLUMNS, (1, "green"))),
        lambda: Table(spark, table_name, contract=lenient_contract).append(
            frame(COLUMNS, (0, "green"))
        ),
        lambda: Table(spark, table_name).replace(frame(COLUMNS, (None, "green"))),
        lambda: Table(spark, table_name).update("id", "1", where="id = 2"),
        lambda: IncrementalTable(spark, table_name, "id").apply(
            frame(COLUMNS, (3, "blush"))
        ),
    ):
        with pytest.raises(ConstraintViolation):
            write()
    Table(spark, table_name).drop_contract()
    Table(spark, table_name).append(frame(COLUMNS, (1, "blue")))
    assert_rows_equal(
        Table(spark, table_name).read(), [(1, "blue"), (1, "blue"), (2, "red")]
    )


def test_suggested_accepted_values_include_low_frequency_categories(spark):
    df = spark.range(13_000).selectExpr(
        "IF(id < 65, 'seldom', 'code' || id % 13) AS code"
    )
    [suggestion] = [s for s in suggest_rules(df) if s.kind.endswith("_values")]
    assert (suggestion.kind, len(suggestion.detail), suggestion.n_violations) == (
        "accepted_values",
        14,
        0,
    )


@pytest.mark.parametrize("size", [1000, 40_000])
def test_suggestions_separate_accepted_values_from_typos_at_any_row_count(spark, size):
    # The typos are synthetic test data.
    df = spark.range(size).selectExpr(
        "IF(id % 20 = 0, 'typo' || id, 'state' || id % 5) AS state",
        "'shade' || id % 250 AS shade",
        "IF(id % 5 = 0, 'minor' || id % 250, 'major') AS skewed",
        "'note' || id AS note",
    )
    suggestions = suggest_rules(df)
    accepted_value_rules = (s for s in suggestions if s.kind == "accepted_values")
    counts_by_column = {
        s.columns[0]: (len(s.detail), s.n_violations) for s in accepted_value_rules
    }
    assert counts_by_column == {
        "state": (5, size // 20),
        "shade": (250, 0),
        "skewed": (51, 0),
    }
    rare_values_df = build_suggestion_report(spark, suggestions).where(
        "rule = 'rare_values'"
    )
    expected = [("state", f"typo{i}", size, 1) for i in range(0, size, 20)]
    assert_rows_equal(
        rare_values_df.select("column_names", "detail", "n_checked", "n_violations"),
        expected,
    )


def test_quarantine_loads_or_rejects_every_row(spark, schema, frame):
    target = Table(spark, f"{schema}.good")
    quarantine = Table(spark, f"{schema}.bad")
    df = frame(
        "id int, version int", (1, 1), (1, 2), (1, 2), (1, -3), (None, 1), (2, None)
    )
    constraints = [Check("version > 0", "check")]
    primary_key = PrimaryKey("id", "key")
    result = write_with_quarantine(
        df, target, quarantine, constraints, primary_key, latest_by=["version"]
    )
    assert (result.loaded, result.rejected) == (2, 4)
    assert_rows_equal(target.read(), [(1, 2), (2, None)])
    assert_rows_equal(
        quarantine.read(),
        [(1, 1, "key"), (1, 2, "key"), (1, -3, "check"), (None, 1, "key")],
    )


def test_quarantine_shuffles_full_rows_in_a_single_join(spark, schema):
    target = Table(spark, f"{schema}.good")
    quarantine = Table(spark, f"{schema}.bad")
    df = spark.range(9).selectExpr(
        "id % 4 AS id", "id % 3 AS parent", "string(id) AS payload"
    )
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, written_plans() as plans:
        foreign_key = ForeignKey("parent", spark.range(2), "id")
        write_with_quarantine(df, target, quarantine, [foreign_key], PrimaryKey("id"))
    [shuffle_plan] = [
        plan.text
        for plan in plans
        if "payload" in plan.text and "Exchange" in plan.text
    ]
    assert shuffle_plan.count("Join") == 1


def test_suggestions_infer_known_rules_and_build_contract_and_tests(spark):
    lines_df = spark.range(2000).selectExpr(
        "id DIV 20 AS invoice",
        "int(id % 20) AS line",
        "CASE WHEN id = 5 THEN 'typo' WHEN id % 2 = 0 THEN 'open' ELSE 'done' END AS state",
        "IF(id % 2 = 0, NULL, -id) AS rebate",
    )
    tables = {"lines": lines_df, "invoices": spark.range(100).toDF("number")}
    suggestions = suggest_rules(lines_df, {"invoices": tables["invoices"]})
    violations_by_rule = {
        (s.kind, *s.columns, *s.detail): s.n_violations
        for s in suggestions
        if s.kind != "check"
    }
    assert violations_by_rule == {
        **{("data_type", name, dtype): 0 for name, dtype in lines_df.dtypes},
        ("not_null", "invoice"): 0,
        ("not_null", "line"): 0,
        ("not_null", "state"): 0,
        ("accepted_values", "state", "done", "open"): 1,
        ("rare_values", "state", "typo"): 1,
        ("unique", "invoice", "line"): 0,
        ("relationships", "invoice", "invoices", "number"): 0,
    }
    contract = build_suggested_contract(suggestions)
    contract.enforce(contract.conform(lines_df))
    results_df = run_column_tests(
        build_suggested_tests("lines", suggestions), tables.get
    )
    assert_rows_equal(
        results_df.where("failures > 0"), [("accepted_values_state", 1, True, False)]
    )
    assert suggest_rules(lines_df.limit(0), tables) == []
