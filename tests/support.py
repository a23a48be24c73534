"""Test helpers for multiset row comparison, DuckDB checks, plan capture and fault injection."""

from __future__ import annotations

import functools
import inspect
import itertools
import threading
from collections import Counter, namedtuple
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.restarts import SimulatedCrash
from tablewright.sources.catalog import list_relations

MANY_SHUFFLE_TASKS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}
# Map DuckDB type names to Spark's where they differ. DuckDB sums integers as 128-bit hugeint.
SPARK_TYPES = {"integer": "int", "hugeint": "bigint", "varchar": "string"}

WrittenPlan = namedtuple("WrittenPlan", ["target", "text"])
_recording = threading.local()


def to_multiset(rows) -> Counter:
    """Count each distinct row in an iterable or DataFrame.

    DataFrame timestamp columns are converted to timezone-naive UTC.
    """
    if isinstance(rows, DataFrame):
        timestamp_columns = [
            name for name, dtype in rows.dtypes if dtype == "timestamp"
        ]
        utc_columns = {
            name: F.convert_timezone(None, F.lit("UTC"), name)
            for name in timestamp_columns
        }
        rows = rows.withColumns(utc_columns).collect()
    return Counter(map(tuple, rows))


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows are equal as multisets, reporting a sample of any mismatches."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}; missing: {missing[:5]}"


def list_relation_names(spark, schema: str) -> list[str]:
    """Return the sorted names of the persistent tables and views in ``schema``."""
    return sorted(relation.name for relation in list_relations(spark, schema))


def query_duckdb(folder: Path, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the Parquet tables in ``folder`` and return the schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        dtypes = (str(dtype).lower() for dtype in result.types)
        columns = [
            (name, SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ]
        return columns, result.fetchall()


def assert_matches_sql(result: DataFrame, folder: Path, sql: str) -> None:
    """Assert that ``result`` has the same schema and rows as DuckDB's result for ``sql``."""
    expected_dtypes, expected_rows = query_duckdb(folder, sql)
    actual_dtypes = [
        (name, dtype.removesuffix("_ntz")) for name, dtype in result.dtypes
    ]
    assert (
        actual_dtypes == expected_dtypes
    ), f"{set(actual_dtypes) - set(expected_dtypes)} is not {set(expected_dtypes) - set(actual_dtypes)}"
    assert_rows_equal(result, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of each table or path write made by this thread in the block."""
    _recording.plans = plans = []
    try:
        yield plans
    finally:
        del _recording.plans


@contextmanager
def recording_writes():
    """Temporarily patch ``DataFrameWriter`` so that ``written_plans`` can capture writes.

    Each write is recorded once, even if this context manager is nested.
    """

    def wrap_write(write):
        write = inspect.unwrap(write)

        @functools.wraps(write)
        def wrapper(writer, *args, **kwargs):
            if hasattr(_recording, "plans"):
                _recording.plans.append(
                    WrittenPlan(args[0], get_physical_plan(writer._df))
                )
            write(writer, *args, **kwargs)

        return wrapper

    patches = {
        name: wrap_write(getattr(DataFrameWriter, name))
        for name in ("insertInto", "parquet")
    }
    with mock.patch.multiple(DataFrameWriter, **patches):
        yield


@contextmanager
def session_settings(spark, settings):
    """Override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def iter_failure_points(exception=SimulatedCrash):
    """Yield context managers that each inject a failure at the next DDL statement.

    The nth one aborts its block before the nth ALTER, DROP or REPAIR statement and suppresses the
    exception. Iteration ends once a block runs to completion.
    """
    original_sql, was_interrupted = SparkSession.sql, True

    @contextmanager
    def inject_failure(failure_index: int):
        nonlocal was_interrupted
        ddl_counter = itertools.count()

        def run_or_fail(session, statement, *args, **kwargs):
            if (
                statement.startswith(("ALTER", "DROP", "REPAIR"))
                and next(ddl_counter) == failure_index
            ):
                raise exception
            return original_sql(session, statement, *args, **kwargs)

        with mock.patch.object(SparkSession, "sql", run_or_fail), suppress(exception):
            yield
            was_interrupted = False

    for failure_index in itertools.takewhile(
        lambda _: was_interrupted, itertools.count()
    ):
        yield inject_failure(failure_index)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate losing all shuffle output once per stage, then assert that a stage was retried."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    seen_stage_ids = set()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.005):
            if (
                new_stage_ids := set(status_tracker.getActiveStageIds())
                - seen_stage_ids
            ):
                seen_stage_ids.update(new_stage_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    sc._jsc.sc().env().executorId()
                )

    injector_thread = threading.Thread(target=drop_shuffle_outputs)
    injector_thread.start()
    try:
        with session_settings(spark, MANY_SHUFFLE_TASKS):
            yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert any(
        info.currentAttemptId
        for info in map(status_tracker.getStageInfo, seen_stage_ids)
        if info
    )
