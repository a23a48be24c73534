"""Test point-in-time joins and SCD2 integrity against brute force on random, overlapping versions."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import pytest

from tablewright.operators.history import find_integrity_violations
from tablewright.operators.point_in_time import point_in_time_join
from tests.support import assert_rows_equal, session_settings

COLUMNS = "key int, label string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def generate_random_timestamps(rng: random.Random) -> list:
    """Return sorted timestamps, microseconds to centuries apart, around the epoch and a DST change."""
    anchors = [datetime(1970, 1, 1), datetime(2025, 3, 9, 2, 30)]
    steps = [timedelta(microseconds=1), timedelta(minutes=20), timedelta(days=400)]
    samples = [
        rng.choice(anchors) + rng.randint(-6, 6) * rng.choice(steps) for _ in range(60)
    ]
    return sorted({datetime(1, 1, 2), datetime(9999, 12, 31), *samples})


def generate_random_versions(rng: random.Random, timestamps: list) -> list[tuple]:
    versions = []
    for _ in range(150):
        start_idx = rng.randrange(len(timestamps))
        end = timestamps[
            min(
                max(start_idx + rng.choice([-1, 0, 1, 1, 2, 3, 9]), 0),
                len(timestamps) - 1,
            )
        ]
        interval = rng.choices(
            [(timestamps[start_idx], end), (timestamps[start_idx], None), (None, end)],
            [30, 1, 1],
        )[0]
        versions.append(
            (
                rng.choice([None, 1, 1, 1, 2, 3, 4]),
                rng.choice([None, "a", "b"]),
                *interval,
            )
        )
    return versions + versions[:10]


@pytest.mark.parametrize("seed, few_versions", [(1, 1000), (1, 0), (2, 20), (3, 0)])
def test_point_in_time_join(spark, frame, seed, few_versions):
    rng = random.Random(seed)
    timestamps = generate_random_timestamps(rng)
    versions = generate_random_versions(rng, timestamps)
    event_times = [
        None,
        *timestamps,
        *(
            ts + timedelta(microseconds=offset)
            for ts in timestamps
            for offset in (-1, 1)
        ),
    ]
    facts = [*itertools.product([None, 1, 2, 3, 4, 5], event_times), (1, timestamps[5])]

    expected = []
    for key, ts in facts:
        valid_versions = [
            (start, label)
            for version_key, label, start, end in versions
            if key
            and ts
            and start
            and version_key == key
            and start <= ts
            and (not end or ts < end)
        ]
        expected.append(
            (
                key,
                ts,
                *max(
                    valid_versions,
                    key=lambda v: (v[0], v[1] or ""),
                    default=(None, None),
                ),
            )
        )

    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        facts_df = frame("key int, time timestamp_ntz", *facts)
        history_df = frame(COLUMNS, *versions)
        assert_rows_equal(
            point_in_time_join(
                facts_df, history_df, ["key"], "time", ["label"], few_versions
            ),
            expected,
        )


@pytest.mark.parametrize(
    "width", [timedelta(microseconds=2), timedelta(hours=1), timedelta(10**6)]
)
def test_integrity_counts_are_independent_of_time_bucket_width(frame, width):
    rng = random.Random(4)
    timestamps = generate_random_timestamps(rng)
    valid_versions = [
        (9, "a", timestamps[0], timestamps[30]),
        (9, "b", timestamps[30], None),
    ]
    versions = generate_random_versions(rng, timestamps) + valid_versions

    expected = []
    for key in (1, 2, 3, 4):
        intervals = [
            (start, end or datetime.max)
            for version_key, _, start, end in versions
            if version_key == key
        ]
        intervals_with_start = sorted(interval for interval in intervals if interval[0])
        boundaries = [
            (prev[1], curr[0])
            for prev, curr in itertools.pairwise(intervals_with_start)
        ]
        counts = (
            len(intervals),
            sum(end == datetime.max for _, end in intervals),
            len(intervals) - len(intervals_with_start),
            sum(end <= start for start, end in intervals_with_start),
            sum(end > start for end, start in boundaries),
            sum(end < start for end, start in boundaries),
        )
        expected.append((key, *counts))
    assert_rows_equal(
        find_integrity_violations(frame(COLUMNS, *versions), ["key"], width), expected
    )
