"""Run NumPy code inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.scratch import generate_temp_path, write_file
from tablewright.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 4096
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_OUTPUT_BYTES = 1 << 20
_OUTPUT_CHUNKS = 512

Batches = Iterable[pa.RecordBatch]
Columns = Sequence

_shipped = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session to run this package's Python code on its executors.

    Unless the session already sets a limit, Arrow batches are capped just below ``BLOCK_BYTES``.
    Larger batches would only waste memory, as they are held both off-heap and in the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, BLOCK_BYTES * 15 // 16)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{generate_temp_path(spark, 'library')}.zip"
    write_file(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield tuples of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Use the system allocator so Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        pending, pending_bytes = [], 0
        for columns in func(batches):
            if len(columns[0]):
                pending.append(pa.record_batch(list(columns), schema=arrow_schema))
                pending_bytes += pending[-1].get_total_buffer_size()
            if pending_bytes >= _OUTPUT_BYTES or len(pending) >= _OUTPUT_CHUNKS:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield pa.concat_batches(pending)
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    group_index: Column | None = None,
) -> DataFrame:
    """Group by the non-null integer columns ``keys`` and apply ``func`` to each group.

    The caller must bound the group size. Many groups are sent to Python in one batch, so a small
    group costs microseconds rather than a round trip. If given, ``group_index`` numbers the groups
    that share their first key. They are then assigned to partitions round-robin, whereas hash
    partitioning could send several of them to the same task.
    """
    if group_index is None:
        partitioned_df = df.repartition(*keys)
    else:
        n_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned_df = df.repartitionById(
            n_partitions,
            F.pmod(F.hash(keys[0]) + group_index, n_partitions).cast("int"),
        )
    sorted_df = partitioned_df.sortWithinPartitions(*keys)
    return map_batches(
        sorted_df, lambda batches: map(func, _iter_groups(batches, keys)), schema
    )


def _iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    group_slices, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, stop - start))
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def iter_text_blocks(
    batches: Batches, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size in bytes. A text over ``max_bytes`` gets its own block."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        end_offsets = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(batch):
            stop = np.searchsorted(
                end_offsets, end_offsets[start] - lengths[start] + max_bytes, "right"
            )
            n_rows = min(max(int(stop) - start, 1), BLOCK_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows
