"""Timestamp helpers. ``timestamp_ntz`` values are never converted via the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import as_column

# Patterns for yyyy-MM-dd (year 0001 onward) and HH:mm:ss. ASCII digits only.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

UNITS = (
    "microsecond",
    "millisecond",
    "second",
    "minute",
    "hour",
    "day",
    "week",
    "month",
    "quarter",
    "year",
)

_EPOCH = datetime(1970, 1, 1)


def resolve_run_time(run_at: datetime | None = None) -> datetime:
    """Return ``run_at`` or the current UTC time as a naive datetime. Aware values become UTC."""
    run_time = run_at or datetime.now(timezone.utc)
    return (
        run_time.astimezone(timezone.utc).replace(tzinfo=None)
        if run_time.tzinfo
        else run_time
    )


def time_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the local time zone offset."""
    return F.expr(f"TIMESTAMP_NTZ '{resolve_run_time(moment).isoformat(sep=' ')}'")


def parse_timestamp(text: str | Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{DATE_PATTERN} {TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def shift_timestamp(
    timestamp: str | Column, offset: int = 1, unit: str = "hour"
) -> Column:
    """Add ``offset`` units to ``timestamp``, clamping out-of-range days to the end of the month."""
    if unit.lower() not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, not {unit!r}")
    return F.timestamp_add(unit.upper(), F.lit(offset), as_column(timestamp))


def epoch_micros(timestamp: str | Column) -> Column:
    """Convert a date, timestamp or ``timestamp_ntz`` to epoch microseconds, preserving order."""
    timestamp = as_column(timestamp)
    seconds = (timestamp.cast("timestamp_ntz") - time_literal(_EPOCH)).cast(
        "decimal(20,6)"
    )
    ntz_micros = (seconds * 1_000_000).cast("bigint")
    ltz_micros = F.unix_micros(timestamp.cast("timestamp"))
    return F.when(F.typeof(timestamp) == "timestamp", ltz_micros).otherwise(ntz_micros)


def add_load_time(
    df: DataFrame,
    run_at: datetime | None = None,
    time_column: str = "loaded_at",
    date_column: str = "load_date",
) -> DataFrame:
    """Add load timestamp and date columns as literals, so they are stable across re-evaluation."""
    load_time = time_literal(resolve_run_time(run_at))
    return df.withColumns({time_column: load_time, date_column: load_time.cast("date")})
