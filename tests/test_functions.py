"""Tests for column expressions and type widening rules."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from tablewright.functions.keys import normalize_key, row_hash, surrogate_key
from tablewright.functions.sql import quote_identifier, text_literal
from tablewright.functions.text import affix_string
from tablewright.functions.times import (
    epoch_micros,
    parse_timestamp,
    shift_timestamp,
    add_load_time,
)
from tablewright.functions.types import parse_spark_type, wider_type
from tests.support import assert_rows_equal, session_settings

# Daylight saving time starts on this date in this time zone: 02:00 jumps to 03:00.
PACIFIC = {"spark.sql.session.timeZone": "America/Los_Angeles"}
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


@pytest.mark.parametrize(
    "key, parts",
    [
        (None, []),
        (" ", []),
        ([], []),
        ("id", ["id"]),
        ("a, b", ["a", "b"]),
        ("concat(a, b)", ["concat(a, b)"]),
    ],
)
def test_normalize_key_accepts_supported_formats(key, parts):
    assert normalize_key(key) == parts


def test_quoting_escapes_special_characters(spark):
    text = 'it\'s `a`\\ "b"\n'
    result_df = spark.sql(f"SELECT {text_literal(text)} AS {quote_identifier(text)}")
    assert (result_df.columns, result_df.collect()[0][0]) == ([text], text)


def test_surrogate_keys_match_known_hashes(frame):
    timestamp_df = frame(
        "a int, b timestamp_ntz", (1, datetime(2019, 1, 1, 0, 0, 0, 999))
    )
    assert_rows_equal(
        timestamp_df.select(surrogate_key("a", "b")),
        [("451c054ec09c1797ad68d421ad40b1dc",)],
    )
    string_df = frame(
        "a string, b string", ("1", None), ("1", ""), ("a|b", "c"), ("a", "b|c")
    )
    expected = [
        ("77529b68d130d125ff07a534a7b69adb",),
        ("2e077b3ec5932ac3cf914ebdf242b4ee",),
    ]
    assert_rows_equal(string_df.select(surrogate_key("a", "b")), expected * 2)


def test_row_hash_is_sensitive_to_column_position(frame):
    df = frame(
        "a string, b string",
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
    )
    assert df.select(row_hash(["a", "b"])).distinct().count() == 5


def test_timestamp_ntz_functions_ignore_session_time_zone(spark, frame):
    def evaluate_expressions():
        df = frame("text string, time timestamp_ntz", (str(DST_GAP_TIME), DST_GAP_TIME))
        expressions = [
            parse_timestamp("text"),
            shift_timestamp("time"),
            surrogate_key("time"),
        ]
        return add_load_time(
            df.select(*expressions, epoch_micros("time")), DST_GAP_TIME
        ).collect()[0]

    with session_settings(spark, PACIFIC):
        pacific_row = evaluate_expressions()
    assert pacific_row == evaluate_expressions()
    assert pacific_row[:2] == (DST_GAP_TIME, DST_GAP_TIME + timedelta(hours=1))
    assert pacific_row[-2:] == (DST_GAP_TIME, date(2025, 3, 9))


def test_shift_timestamp_clamps_to_month_end(frame):
    leap_day_df = frame("time timestamp_ntz", (datetime(2024, 2, 29, 8),))
    shifted_df = leap_day_df.select(
        shift_timestamp("time", -1, "YEAR"), shift_timestamp("time", 1, "month")
    )
    assert_rows_equal(
        shifted_df, [(datetime(2023, 2, 28, 8), datetime(2024, 3, 29, 8))]
    )


def test_unknown_time_unit_or_affix_location_raises():
    with pytest.raises(ValueError, match="fortnight"):
        shift_timestamp("time", 1, "fortnight")
    with pytest.raises(ValueError, match="middle"):
        affix_string("text", "x", "middle")


def test_default_load_time_is_evaluated_once(spark):
    load_time_df = add_load_time(spark.range(100)).select("loaded_at").distinct()
    [first], [second] = load_time_df.collect(), load_time_df.select("*").collect()
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert first == second and now - timedelta(minutes=5) < first.loaded_at <= now


@pytest.mark.parametrize(
    "stored, offered, widened",
    [
        ("int", "bigint", "bigint"),
        ("bigint", "tinyint", "bigint"),
        ("decimal(10,2)", "decimal(14,2)", "decimal(14,2)"),
        ("decimal(10,2)", "decimal(6,4)", "decimal(12,4)"),
        ("decimal(38,0)", "decimal(38,10)", "decimal(38,0)"),
        ("int", "decimal(5,2)", "decimal(12,2)"),
        ("float", "double", "double"),
        ("bigint", "double", "bigint"),
        ("varchar(4)", "varchar(9)", "varchar(9)"),
        ("varchar(9)", "char(4)", "varchar(9)"),
        ("varchar(4)", "text", "string"),
        ("string", "date", "string"),
    ],
)
def test_type_widening_is_lossless(spark, stored, offered, widened):
    assert wider_type(
        parse_spark_type(stored), parse_spark_type(offered)
    ) == parse_spark_type(widened)
