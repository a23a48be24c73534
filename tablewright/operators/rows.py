"""DataFrame helpers to union, deduplicate and replicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.keys import normalize_key
from tablewright.functions.sql import (
    all_not_null_sql,
    as_sql,
    join_identifiers,
    quote_identifiers,
)
from tablewright.session import get_shuffle_partitions

_COPIES_PER_BLOCK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as one per run, and a DDL schema.

    Rows are transferred via Arrow, so reading the result does not start Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def get_latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_by`` (nulls sort lowest).

    ``key`` accepts column names or SQL expressions. Rows with a null in the key are dropped, or
    all retained if ``keep_null_keys`` is set. Uses an aggregation rather than a window so that
    hot keys are partially aggregated before the shuffle.
    """
    key_exprs = [as_sql(df, part) for part in normalize_key(key)]
    # Select key columns from the grouping so that a downstream join on them avoids a shuffle.
    columns = [
        name if name in key_exprs else f"_winner.{name}"
        for name in quote_identifiers(df.columns)
    ]
    latest_row_sql = f"max_by(struct({join_identifiers(df.columns)}), struct({join_identifiers(order_by)})) AS _winner"
    non_null_key_df = df.where(all_not_null_sql(key_exprs))
    latest_df = (
        non_null_key_df.groupBy(*map(F.expr, key_exprs))
        .agg(F.expr(latest_row_sql))
        .selectExpr(*columns)
    )
    return (
        latest_df.unionByName(df.where(f"NOT {all_not_null_sql(key_exprs)}"))
        if keep_null_keys
        else latest_df
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be at least 1.

    Copies are generated in blocks that are repartitioned first, so a row with a billion copies
    is not expanded by a single task.
    """
    block_size = _COPIES_PER_BLOCK
    blocks = df.withColumnRenamed(count_col, "_copies").selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {block_size})) AS _first"
    )
    return (
        blocks.repartition(get_shuffle_partitions(df.sparkSession))
        .selectExpr(
            "*",
            f"explode(array_repeat(0, int(least({block_size}, _copies - _first)))) AS _copy",
        )
        .drop("_copies", "_first", "_copy")
    )
