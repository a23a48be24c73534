"""Load CSV seed files into a table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.errors import TablewrightError
from tablewright.scratch import ScratchDir
from tablewright.sinks.quarantine import LoadResult
from tablewright.sinks.tables import Table
from tablewright.sources.seeds import infer_types, parse_files, cast_records


def load_seed(
    table: Table,
    path: str,
    column_types: Mapping[str, str] | None = None,
    *,
    infer_others: bool = True,
    quarantine: Table | None = None,
) -> LoadResult:
    """Overwrite ``table`` with the valid records from the CSV files under ``path``.

    Every data record is either loaded or counted as rejected.

    Args:
        column_types: Types by column name. They are applied to the raw text, so a code such as
            007 keeps its leading zeros when declared as a string.
        infer_others: Whether to also load undeclared columns, with inferred types.
        quarantine: A table for rejected records, each with its file, record number and reason.
    """
    with ScratchDir(table.spark) as scratch:
        parsed_df = parse_files(path, scratch)
        declared_types = dict(column_types or {})
        inferred_types = _collect_inferred_types(parsed_df) if infer_others else {}
        if not (types := inferred_types | declared_types):
            raise TablewrightError(f"no file under {path} has a usable header")
        typed_df = cast_records(
            parsed_df, types, trusted=inferred_types.keys() - declared_types.keys()
        )
        if quarantine:
            rejected_df = typed_df.where("reason IS NOT NULL")
            quarantine.replace(
                rejected_df.select("file", "record_no", "reason", "record_text")
            )
        observation = Observation()
        observed_df = typed_df.observe(observation, F.expr("count(reason) AS rejected"))
        valid_df = (
            observed_df.where("reason IS NULL")
            .select("row.*")
            .toDF(*_disambiguate_column_names(types, declared_types))
        )
        return LoadResult(
            table.replace(valid_df).rows_inserted, observation.get["rejected"]
        )


def _collect_inferred_types(parsed_df: DataFrame) -> dict[str, str]:
    columns = (
        infer_types(parsed_df)
        .select("position", "column_name", "column_type")
        .collect()
    )
    return {name: column_type for _, name, column_type in sorted(columns)}


def _disambiguate_column_names(
    headers: Collection[str], declared_columns: Collection[str]
) -> list[str]:
    """Return the header names, appending ``_`` to any that are empty or collide ignoring case."""
    names, used_names = {}, {""}
    for header in sorted(headers, key=lambda header: header not in declared_columns):
        name = header
        while name.lower() in used_names:
            name += "_"
        names[header] = name
        used_names.add(name.lower())
    return [names[header] for header in headers]
