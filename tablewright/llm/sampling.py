"""Draw size-limited samples for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by the hash of ``key``.

    Rows are pre-filtered to a small multiple of the limit to keep the final sort cheap.
    """
    key_hash = F.xxhash64(key, F.lit(seed))
    candidates_df = df.where(key_hash % max(df.count() // (2 * limit), 1) == 0)
    return candidates_df.orderBy(key_hash).limit(limit)
