"""CSV seeds: manually maintained files, each with its own header and possibly malformed records.

Seeds come as files or as a table with one row per record. Either way they are first *parsed* into
one row per record with ``record_no``, ``record_text``, the file's ``header`` names and the record's
``fields``. Record 0 is the header itself. ``header`` is null if it is missing, is malformed or has
duplicate names, and ``fields`` is null if the record's quoting is malformed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions import csv_text
from tablewright.functions.sql import quote_identifiers
from tablewright.functions.types import parse_spark_type
from tablewright.operators.rows import ensure_min_parallelism
from tablewright.operators.skew import skew_aware_join
from tablewright.scratch import ScratchDir, materialize
from tablewright.sources.csv_files import read_records

# Candidate types for schema inference, in priority order. The fallback is string.
INFERRED_TYPES = ("bigint", "double", "boolean", "date", "timestamp")

_WELL_FORMED_CONDITION = "size(header) = size(fields) AND header IS NOT NULL"
# A placeholder that is not a valid record and cannot open or close a multiline record.
_MALFORMED_LINE = 'broken"quoting'


def parse_records(records: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Parse a table of ``record_text`` values, in which ``record_no`` 0 is each file's header."""
    # Materialize the headers so Spark knows their size and can join without shuffling the records.
    headers = materialize(_extract_headers(records, file_key))
    return _with_fields(
        skew_aware_join(ensure_min_parallelism(records), headers, file_key, "left")
    )


def parse_files(path: str, scratch: ScratchDir) -> DataFrame:
    """Parse UTF-8 files of any size under ``path``, with each source path in the ``file`` column.

    A blank line is a record with one empty field, but is not a valid header.
    """
    records = read_records(path, scratch)
    headers = scratch.materialize(
        _extract_headers(records.where("record_text != ''"), ["file"])
    )
    return _with_fields(skew_aware_join(records, headers, ["file"], "left"))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files of any size that share one header and have no multiline fields.

    The files are read in a single pass. A mismatched header or malformed record fails the job.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_files(records: DataFrame, file_key: Sequence[str], path: str) -> None:
    """Write a table of records to a new directory as CSV files, partitioned by ``file_key``.

    Each task writes a sorted range of ``record_no`` to its own file, preceded by the header.
    A record with malformed quoting could absorb the lines after it. Such records, and missing
    headers, are written as a placeholder that every reader in this module rejects and counts.
    """
    key_cols = quote_identifiers(file_key)
    text = F.col("record_text")
    line = F.when(csv_text.is_well_quoted(text), text).otherwise(_MALFORMED_LINE)
    lines = records.where("record_no != 0").select(
        *key_cols, "record_no", line.alias("line")
    )
    header_line = F.coalesce(
        csv_text.join_fields(F.col("header")), F.lit(_MALFORMED_LINE)
    )
    partitioned_lines = lines.repartitionByRange(*key_cols, "record_no")
    with ScratchDir(records.sparkSession) as scratch:
        # Range boundaries are sampled, so materialize the partitions before adding their headers.
        lines = scratch.materialize(
            partitioned_lines.withColumn("_part", F.spark_partition_id())
        )
        partitions = scratch.materialize(lines.select(*key_cols, "_part").distinct())
        header_lines = (
            records.select(*key_cols)
            .distinct()
            .join(_extract_headers(records, file_key), list(file_key), "left")
            .select(F.struct(*key_cols).alias("_file"), header_line.alias("line"))
            .join(
                partitions.select(F.struct(*key_cols).alias("_file"), "_part"),
                "_file",
                "left",
            )
            .selectExpr("_file.*", "line", "coalesce(_part, 0) AS _part")
        )
        (
            lines.unionByName(header_lines, allowMissingColumns=True)
            .repartitionById(
                (partitions.agg(F.max("_part")).first()[0] or 0) + 1, "_part"
            )
            .sortWithinPartitions(*key_cols, F.asc_nulls_first("record_no"))
            .select(*key_cols, "line")
            .write.partitionBy(*file_key)
            .text(path)
        )


def cast_records(
    parsed_df: DataFrame, column_types: Mapping[str, str], trusted: Collection[str] = ()
) -> DataFrame:
    """Return non-header records with a ``row`` struct of typed values and a rejection ``reason``.

    Values follow the order of ``column_types``, and are null for empty fields and columns missing
    from the header. ``reason`` is 'header', 'shape', the first column with an invalid value, or
    null. ``trusted`` columns skip format validation, since type inference already checked them.
    """
    raw_fields = {
        f"_field{index}": F.nullif(F.get("fields", _get_header_index(name)), F.lit(""))
        for index, name in enumerate(column_types)
    }
    values = []
    reason = F.when(F.isnull("header"), "header").when(
        F.expr(f"({_WELL_FORMED_CONDITION}) IS NOT TRUE"), "shape"
    )
    for raw_col, (name, type_name) in zip(raw_fields, column_types.items()):
        convert = csv_text.cast_value if name in trusted else csv_text.parse_value
        values.append(
            convert(F.col(raw_col), parse_spark_type(type_name)).alias(raw_col)
        )
        reason = reason.when(
            F.expr(f"{raw_col} IS NOT NULL AND row.{raw_col} IS NULL"), name
        )
    records = parsed_df.where("record_no != 0").withColumns(raw_fields)
    typed_df = _with_column_evaluated_once(records, "row", F.struct(*values))
    return typed_df.withColumn("reason", reason).drop(*raw_fields)


def infer_types(parsed_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Infer, per ``column_name``, the first of ``INFERRED_TYPES`` that parses all its ``n_values``.

    Uses all well-formed records, not a sample. ``position`` is the lowest index in any header.
    """
    group_cols = quote_identifiers(group_by)
    values = (
        parsed_df.where(_WELL_FORMED_CONDITION)
        .selectExpr("*", "posexplode(header) AS (position, column_name)")
        .withColumn(
            "value", F.expr("IF(record_no = 0, NULL, nullif(fields[position], ''))")
        )
    )
    parsed_by_type = {
        name: csv_text.parse_value(F.col("value"), parse_spark_type(name))
        for name in INFERRED_TYPES
    }
    counts = values.groupBy(*group_cols, "column_name").agg(
        F.expr("min(position) AS position"),
        F.expr("count(value) AS n_values"),
        *(F.count(value).alias(f"n_{name}") for name, value in parsed_by_type.items()),
    )
    when_clauses = " ".join(f"WHEN n_{name} THEN '{name}'" for name in INFERRED_TYPES)
    # A date also counts as a valid timestamp, at midnight.
    return counts.withColumn("n_timestamp", F.expr("n_timestamp + n_date")).selectExpr(
        *group_cols,
        "column_name",
        f"CASE n_values WHEN 0 THEN 'string' {when_clauses} ELSE 'string' END AS column_type",
        "n_values",
        "position",
    )


def _with_fields(records: DataFrame) -> DataFrame:
    return _with_column_evaluated_once(
        records, "fields", csv_text.split_fields(F.col("record_text"))
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via ``explode``, so Spark won't inline it into every later filter."""
    return df.withColumn(name, F.explode(F.array(value)))


def _extract_headers(records: DataFrame, file_key: Sequence[str]) -> DataFrame:
    header = csv_text.parse_header(F.col("record_text")).alias("header")
    return records.where("record_no = 0").select(*quote_identifiers(file_key), header)


def _get_header_index(name: str) -> Column:
    return (F.array_position("header", name) - 1).cast("int")
