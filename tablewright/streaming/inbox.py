"""A landing zone for incoming data, and a helper to run a stream until it has caught up."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablewright.operators.columns import align_columns


@dataclass(frozen=True)
class LandingZone:
    """A shared directory of Parquet files with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the landing zone."""
        align_columns(df, self.schema).write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the landing zone as a stream.

        Each micro-batch includes all new files, so a completed delivery is never split.
        """
        return self.spark.readStream.load(
            self.path, format="parquet", schema=self.schema
        )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume a stream from ``checkpoint``, process all available data, then stop it."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
