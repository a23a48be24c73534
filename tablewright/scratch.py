"""Materialize intermediate results in the cluster's shared checkpoint directory.

DataFrames that must be computed only once are written as Parquet under ``spark.checkpoint.dir``.
These files survive executor loss and give the planner accurate size statistics, so Spark
broadcasts them only if they really are small.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import TablewrightError
from tablewright.session import is_local, session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise TablewrightError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tablewright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, kind: str) -> str:
    """Return a unique path under ``tablewright/<kind>`` in the checkpoint directory."""
    return resolve_absolute_path(
        spark, f"{get_checkpoint_dir(spark)}/tablewright/{kind}/{uuid.uuid4().hex}"
    )


def resolve_absolute_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` as a reader would. The catalog would resolve it against the warehouse."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file on any file system that Spark can write to."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that it stays readable after the calling function returns.

    Its scratch directory is deleted when the application exits.
    """
    scratch = ScratchDir(df.sparkSession)
    try:
        return scratch.materialize(df)
    finally:
        scratch.clear_at_exit()


class ScratchDir:
    """A dedicated directory for one job's intermediate results, deleted on context exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._root = generate_temp_path(spark, "scratch")
        self._used = 0

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.clear()

    def clear(self) -> None:
        """Delete the directory and its contents."""
        if self._used:
            fs, root = _resolve_filesystem(self.spark, self._root)
            fs.delete(root, True)

    def clear_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        fs, root = _resolve_filesystem(self.spark, self._root)
        fs.deleteOnExit(root)

    def new_path(self) -> str:
        """Return an unused path inside the directory."""
        self._used += 1
        return f"{self._root}/{self._used}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage.

        Upstream shuffle files are cleaned up immediately, since nothing reads them again.
        """
        path = self.new_path()
        with session_setting(self.spark, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
