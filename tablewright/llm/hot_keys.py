"""Join rows to per-key aggregates, salting hot keys to avoid partition skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import get_shuffle_partitions

_PARTS_PER_TASK = 16
_LEAST_ROWS_PER_SALT = 16


def salted_join(df: DataFrame, summary_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join ``df`` to a materialized ``summary_df`` with one row and ``n_rows`` count per key.

    Keys larger than 1/16 of an average partition are salted in proportion to their row counts. Only
    these hot keys are broadcast, and there are fewer than 16 of them per shuffle partition.
    """
    n_buckets = _PARTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    rows_per_salt = max(
        (summary_df.agg(F.sum("n_rows")).first()[0] or 0) / n_buckets,
        _LEAST_ROWS_PER_SALT,
    )
    salt_counts_df = summary_df.select(
        join_key, F.ceil(F.col("n_rows") / rows_per_salt).alias("salts")
    )
    hot_keys_df = F.broadcast(salt_counts_df.where("salts > 1"))
    n_salts = F.coalesce("salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*df.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_df = (
        df.join(hot_keys_df, join_key, "left")
        .withColumn("salt", row_salt)
        .drop("salts")
    )
    replicated_df = (
        summary_df.join(hot_keys_df, join_key, "left")
        .withColumn("salt", all_salts)
        .drop("salts", "n_rows")
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")
