"""Build a Spark session with the configuration that the library is designed for."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Fail the write on an invalid cast or overflow instead of producing null.
    "spark.sql.ansi.enabled": "true",
    # Joins are written so that adaptive execution can split a skewed key across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid a sort when one side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The library ships no JVM classes, and a per-session class loader slows each stage's codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_conf_lock = threading.Lock()
_open_blocks, _earlier_values = Counter(), {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    settings = {**SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tablewright").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. If contexts overlap, the last to exit restores it."""
    with _conf_lock:
        _earlier_values.setdefault((spark, key), spark.conf.get(key))
        _open_blocks[spark, key] += 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_lock:
            _open_blocks[spark, key] -= 1
            if not _open_blocks[spark, key]:
                del _open_blocks[spark, key]
                spark.conf.set(key, _earlier_values.pop((spark, key)))
