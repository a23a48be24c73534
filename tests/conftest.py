"""Shared fixtures: one Spark session for the whole suite and a fresh schema for each test."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import Phase
from hypothesis import settings as hypothesis_settings

from tablewright import build_session
from tablewright.jobs.workspace import create_job_schema
from tablewright.operators.rows import create_report_df
from tests.odd_warehouse import write_warehouse
from tests.support import recording_writes

# Every example runs Spark jobs, so use a few deterministic examples and disable shrinking.
hypothesis_settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)
hypothesis_settings.load_profile("spark")

# With tables this small, JIT compilation, checksum files and file listing jobs dominate run time.
TINY_TABLE_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        **TINY_TABLE_SETTINGS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    with recording_writes():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def schema(spark) -> str:
    return create_job_schema(spark)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda ddl, *rows: create_report_df(spark, rows, ddl)


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request, tmp_path_factory) -> str:
    """Return the input table directory for each dataset the jobs are tested on."""
    if request.param != "odd":
        return str(request.getfixturevalue("data_root") / request.param)
    path = tmp_path_factory.mktemp("odd")
    write_warehouse(path)
    return str(path)
