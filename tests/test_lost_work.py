"""Test that rows and counts stay exact when shuffle output is lost, as on executor failure."""

from __future__ import annotations

from tablewright import IncrementalTable, Layout, PrimaryKey, Table, WriteResult
from tablewright.sinks.quarantine import write_with_quarantine
from tests.support import assert_rows_equal, losing_shuffle_output

ROW_COUNT = 30_000


def skewed(spark, version: int):
    key_expr = "IF(id % 3 = 0, 0, id) AS key"
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        key_expr, f"{version} AS version", "int(id % 2) AS part"
    )


def test_salted_upsert_tolerates_lost_shuffle_output(spark, schema):
    table = IncrementalTable(spark, f"{schema}.t", "key", layout=Layout(["part"]))
    table.apply(skewed(spark, 1))
    batch_df = skewed(spark, 2**40).where("key < 3000")
    with losing_shuffle_output(spark):
        result = table.apply(batch_df)
    assert result == WriteResult(batch_df.count(), batch_df.count())
    assert_rows_equal(
        table.read(), batch_df.union(skewed(spark, 1).where("key >= 3000"))
    )


def test_quarantining_duplicates_tolerates_lost_shuffle_output(spark, schema):
    target = Table(spark, f"{schema}.good")
    quarantine = Table(spark, f"{schema}.bad")
    df = skewed(spark, 1)
    with losing_shuffle_output(spark):
        write_with_quarantine(df, target, quarantine, [], PrimaryKey("key"))
    assert_rows_equal(target.read().select("key"), df.select("key").distinct())
    assert_rows_equal(target.read().union(quarantine.read().drop("outcome")), df)
