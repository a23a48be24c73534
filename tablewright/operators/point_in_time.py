"""Point-in-time join of facts to the dimension version valid at each fact's timestamp.

A range join would compare every fact of a key with every version of that key, which is quadratic
for hot keys. Instead, keys with few versions have them collected into a short array that is
searched per fact. Keys with many versions are converted to a timeline of change points, and the
fact timestamps are merged into that timeline per time bucket. Both strategies are exact, even
when validity intervals overlap or have gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.sql import (
    all_not_null_sql,
    join_identifiers,
    quote_identifier,
    quote_identifiers,
)
from tablewright.functions.times import epoch_micros
from tablewright.operators.skew import skew_aware_join
from tablewright.scratch import materialize

# Each time bucket (slice) spans 2**32 microseconds, a little over an hour.
_SLICE_BITS = 32


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    time: str,
    columns: Sequence[str],
    max_array_versions: int = 256,
) -> DataFrame:
    """Return each fact once, with ``valid_from`` and ``columns`` from its matching version.

    Unmatched facts get nulls. If several versions are valid, the latest ``valid_from`` is used,
    with ties broken by the greatest ``columns``. ``max_array_versions`` only selects the join
    strategy for each key and does not affect the result.
    """
    key = list(key)
    versions = (
        history.where(all_not_null_sql([*quote_identifiers(key), "valid_from"]))
        .where("valid_to IS NULL OR valid_to > valid_from")
        .selectExpr(
            *quote_identifiers(key),
            f"struct({join_identifiers(['valid_from', *columns])}, valid_to AS _end) AS _version",
        )
    )
    version_counts = versions.groupBy(*quote_identifiers(key)).agg(
        F.expr("count(*) AS _versions")
    )
    hot_keys = version_counts.where(f"_versions > {max_array_versions}").drop(
        "_versions"
    )
    if hot_keys.isEmpty():
        joined = _join_via_version_arrays(facts, versions, key, time)
    else:
        hot_keys = materialize(hot_keys)
        cold_inputs = (
            skew_aware_join(df, hot_keys, key, "left_anti") for df in (facts, versions)
        )
        hot_inputs = (
            skew_aware_join(df, hot_keys, key, "left_semi") for df in (facts, versions)
        )
        joined = _join_via_version_arrays(*cold_inputs, key, time).unionByName(
            _join_via_timelines(*hot_inputs, key, time)
        )
    version_cols = (
        f"_version.{name}" for name in quote_identifiers(["valid_from", *columns])
    )
    return joined.select(*quote_identifiers(facts.columns), *version_cols)


def _join_via_version_arrays(
    facts: DataFrame, versions: DataFrame, key: list[str], time: str
) -> DataFrame:
    versions_desc = F.expr("sort_array(collect_list(_version), false) AS _versions")
    is_valid = f"_v.valid_from <= {quote_identifier(time)} AND (_v._end IS NULL OR _v._end > {quote_identifier(time)})"
    return (
        skew_aware_join(
            facts,
            versions.groupBy(*quote_identifiers(key)).agg(versions_desc),
            key,
            "left",
        )
        .withColumn("_version", F.expr(f"get(filter(_versions, _v -> {is_valid}), 0)"))
        .drop("_versions")
    )


def _join_via_timelines(
    facts: DataFrame, versions: DataFrame, key: list[str], time: str
) -> DataFrame:
    """Look up the last change at or before each distinct timestamp and join it to the facts."""
    key_cols = quote_identifiers(key)
    facts = facts.withColumn("_at", epoch_micros(time))
    changes = _build_timeline(versions, key).selectExpr(
        *key_cols, "_at", "struct(_at, _version) AS _change"
    )
    timeline = (
        changes.unionByName(facts.select(*key_cols, "_at"), allowMissingColumns=True)
        .where("_at IS NOT NULL")
        .groupBy(*key_cols, "_at")
        .agg(F.expr("max(_change) AS _change"))
        .withColumn("_slice", F.shiftright("_at", _SLICE_BITS))
    )
    prior_buckets_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        timeline.groupBy(*key_cols, "_slice")
        .agg(F.expr("max(_change) AS _change"))
        .withColumn("_change", F.max("_change").over(prior_buckets_window))
    )
    # A bucket's initial state has a null timestamp, so it sorts first within the bucket.
    forward_fill_window = Window.partitionBy(*key_cols, "_slice").orderBy("_at")
    version_lookup = (
        timeline.unionByName(initial_states, allowMissingColumns=True)
        .select(
            *key_cols,
            "_at",
            F.max("_change").over(forward_fill_window)["_version"].alias("_version"),
        )
        .where("_at IS NOT NULL")
    )
    return skew_aware_join(facts, version_lookup, [*key, "_at"], "left").drop("_at")


def _build_timeline(versions: DataFrame, key: list[str]) -> DataFrame:
    """Return the effective version, or null, at each validity interval boundary."""
    key_cols = quote_identifiers(key)
    start = F.col("_version.valid_from")
    end = F.col("_version._end")
    intervals = versions.withColumns(
        {"_from": epoch_micros(start), "_to": epoch_micros(end)}
    )
    boundaries = materialize(
        intervals.selectExpr(
            *key_cols, "stack(2, _from, _version, _to, NULL) AS (_at, _version)"
        )
        .where("_at IS NOT NULL")
        .groupBy(*key_cols, "_at")
        .agg(F.expr("max(_version) AS _version"))
    )
    expirations = boundaries.where("_version IS NULL").drop("_version")
    return boundaries.where("_version IS NOT NULL").unionByName(
        _find_covering_versions(expirations, intervals, key)
    )


def _find_covering_versions(
    expirations: DataFrame, intervals: DataFrame, key: list[str]
) -> DataFrame:
    """Find the latest version still valid at each timestamp where one ends and none starts.

    Uses a dyadic decomposition of time into cells of 1, 2, 4, ... microseconds. An interval is
    covered exactly by at most two cells per level, and a timestamp falls in one cell per level.
    An equi-join on the cell therefore finds every covering version without a range join.
    """
    key_cols = quote_identifiers(key)
    time_bounds = materialize(
        expirations.groupBy(*key_cols)
        .agg(F.expr("min(_at) AS _first"), F.expr("max(_at) + 1 AS _limit"))
        .withColumn("_levels", F.expr("sequence(0, length(bin(_limit - _first)) - 1)"))
    )
    cells = (
        skew_aware_join(intervals, time_bounds, key, "inner")
        .selectExpr("*", "explode(_levels) AS _level")
        .selectExpr(
            "*",
            "-shiftright(-greatest(_from, _first), _level) AS _low",
            "shiftright(least(_to, _limit), _level) AS _high",
        )
        .where("_low < _high")
        .selectExpr(
            *key_cols,
            "_level",
            "_version",
            "stack(2, IF(_low & 1 = 1, _low, NULL), IF(_high & 1 = 1, _high - 1, NULL)) AS _cell",
        )
        .where("_cell IS NOT NULL")
    )
    join_key = [*key, "_level", "_cell"]
    probes = (
        skew_aware_join(expirations, time_bounds, key, "inner")
        .selectExpr(*key_cols, "_at", "explode(_levels) AS _level")
        .selectExpr("*", "shiftright(_at, _level) AS _cell")
    )
    latest_version = F.expr("max(_version) AS _version")
    covering = skew_aware_join(
        probes,
        cells.groupBy(*quote_identifiers(join_key)).agg(latest_version),
        join_key,
        "left",
    )
    return covering.groupBy(*key_cols, "_at").agg(latest_version)
