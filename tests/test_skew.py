"""Tests that a hot key with a third of the rows is spread across tasks without broadcast joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright import IGNORE_CASE_AND_ACCENTS, ForeignKey, Layout, Strategy
from tablewright.functions.collation import collated_key
from tablewright.operators.joins import flag_matches, matching, not_matching
from tablewright.operators.point_in_time import point_in_time_join
from tablewright.operators.rows import repeat_rows
from tablewright.operators.skew import SALT_COLUMN, skew_aware_join, salt_hot_keys
from tablewright.operators.snapshots import (
    SnapshotRun,
    close_versions,
    build_open_versions,
)
from tablewright.operators.upsert import label_upsert_actions
from tests.support import assert_rows_equal, session_settings

ROW_COUNT = 60_000

# Cluster thresholds, scaled down to match the test data size.
SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}
TIMESTAMP_STRATEGY = Strategy.timestamp("key", "time")


def build_scd_versions(df):
    return build_open_versions(df, TIMESTAMP_STRATEGY).withColumn(
        "scd_id", F.col("key")
    )


OPERATORS = {
    "matching": lambda skewed, uniform: matching(skewed, skewed, "key", null_safe=True),
    "not_matching": lambda skewed, uniform: not_matching(
        skewed, uniform.where("id % 2 = 1"), "key"
    ),
    "collated": lambda skewed, uniform: flag_matches(
        skewed,
        skewed,
        collated_key(skewed, "key", IGNORE_CASE_AND_ACCENTS),
        flag="found",
    ),
    "upsert": lambda skewed, uniform: label_upsert_actions(skewed, uniform, "key"),
    "foreign_key": lambda skewed, uniform: ForeignKey("key", uniform).flag_orphans(
        skewed, "orphan"
    ),
    "snapshot": lambda skewed, uniform: SnapshotRun.of(
        build_scd_versions(skewed), uniform, TIMESTAMP_STRATEGY
    ).verdicts(),
    "close_versions": lambda skewed, uniform: close_versions(
        build_scd_versions(skewed),
        build_scd_versions(uniform).withColumn("change_type", F.lit("update")),
    ),
    "quiet_point_in_time": lambda skewed, uniform: point_in_time_join(
        skewed, build_scd_versions(uniform), ["key"], "time", ["scd_id"]
    ),
    "busy_point_in_time": lambda skewed, uniform: point_in_time_join(
        skewed, build_scd_versions(skewed), ["key"], "time", ["scd_id"]
    ),
    "partitioned_write": lambda skewed, uniform: Layout(["key"]).distribute(skewed),
}


def get_max_partition_fraction(df) -> float:
    sizes = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
    )
    counts = sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


@pytest.mark.parametrize("hot_key", ["'0'", "NULL"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operators_distribute_hot_key_across_partitions(spark, name, hot_key):
    columns = "id", "timestamp_seconds(id * 60) AS time", "md5(string(id)) AS payload"
    skewed = spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, string(id)) AS key", *columns
    )
    uniform = spark.range(0, ROW_COUNT // 10).selectExpr("string(id) AS key", *columns)
    with session_settings(spark, SMALL_PARTITIONS):
        assert get_max_partition_fraction(OPERATORS[name](skewed, uniform)) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_reduces_skew_and_preserves_join_results(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    left = spark.range(0, ROW_COUNT, 1, 32).selectExpr(key_expr)
    right = spark.range(0, ROW_COUNT, 2).toDF("key")
    right = right.union(right.where("key = 0"))
    with session_settings(
        spark, SMALL_PARTITIONS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = skew_aware_join(left, right, ["key"], how)
        assert get_max_partition_fraction(joined) < 0.15
        assert_rows_equal(joined, left.join(right, "key", how))


@pytest.mark.parametrize(
    "key, other_key",
    [
        ("0", "0L"),
        (
            "collate(IF(id % 2 = 0, 'Maß', 'MASS'), 'UNICODE_CI_AI')",
            "'mass' COLLATE UNICODE_CI_AI",
        ),
    ],
)
def test_salted_join_handles_mixed_type_and_collated_keys(spark, key, other_key):
    df = spark.range(0, ROW_COUNT, 1, 32).selectExpr(f"{key} AS key")
    with session_settings(
        spark, SMALL_PARTITIONS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = matching(df, spark.range(1).selectExpr(f"{other_key} AS key"), "key")
        assert (
            joined.count() == ROW_COUNT
            and get_max_partition_fraction(joined.select()) < 0.2
        )


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    df = spark.range(0, 500_000, 1, 8).selectExpr("IF(id % 125 = 0, 0, id) AS key")
    for n_partitions, n_salted in (("8", 0), ("2000", 4000)):
        with session_settings(
            spark, SMALL_PARTITIONS | {"spark.sql.shuffle.partitions": n_partitions}
        ):
            salted, _ = salt_hot_keys(df, ["key"], df, ["key"])
        assert salted.where(F.col(SALT_COLUMN) > 0).count() == n_salted


def test_repeat_rows_distributes_copies_across_partitions(frame):
    repeated = repeat_rows(
        frame("value string, n bigint", ("x", 160_001), ("y", 1)), "n"
    )
    assert dict(repeated.groupBy("value").count().collect()) == {"x": 160_001, "y": 1}
    assert get_max_partition_fraction(repeated) < 0.2
