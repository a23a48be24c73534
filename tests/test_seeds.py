"""Tests for CSV seeds. The malformed records here are synthetic test data."""

from __future__ import annotations

import csv
import io
import random
import re
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright import Table, TablewrightError, load_seed
from tablewright.scratch import ScratchDir
from tablewright.sources.seeds import parse_files, read_csv, write_files
from tests.support import assert_rows_equal, session_settings, written_plans

TINY_SPLITS = {"spark.sql.files.openCostInBytes": "16"}

fields = st.text(alphabet='a é,"\\\r\n \0', max_size=6)


@pytest.fixture
def seed(spark, schema) -> Table:
    return Table(spark, f"{schema}.seed")


def test_infers_types_across_files_unless_overridden(seed, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\ufeffid,active,day,seen_at,amount,code,note\r\n"
        '1,TRUE,2024-02-29,2024-02-29,5,007,"né, ""x""\r\ny"\r\n'
        "\r\n".encode()
    )
    (tmp_path / "b.csv").write_text(
        "id,active,day,seen_at,amount\n2,,,2024-03-01 10:00:00,0.5"
    )
    (tmp_path / "header_only.csv").write_text("id\n")
    for _ in range(2):
        result = load_seed(seed, str(tmp_path), {"code": "text"})
    assert (result.loaded, result.rejected) == (2, 1)
    expected_types = [
        "bigint",
        "boolean",
        "date",
        "timestamp",
        "double",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in seed.read().dtypes] == expected_types
    assert_rows_equal(
        seed.read(),
        [
            (
                1,
                True,
                date(2024, 2, 29),
                datetime(2024, 2, 29),
                5.0,
                "007",
                'né, "x"\r\ny',
            ),
            (2, None, None, datetime(2024, 3, 1, 10), 0.5, None, None),
        ],
    )


def test_quarantines_only_malformed_records(spark, schema, seed, tmp_path):
    (tmp_path / "a.csv").write_text('n,size\n1,5" disk\n2,ok\n3\n300,x\n4,longer\n')
    rejected = Table(spark, f"{schema}.rejected")
    load_seed(
        seed, str(tmp_path), {"n": "tinyint", "size": "varchar(3)"}, quarantine=rejected
    )
    assert_rows_equal(seed.read(), [(2, "ok")])
    expected = [(1, "shape"), (3, "shape"), (4, "n"), (5, "size")]
    assert_rows_equal(rejected.read().select("record_no", "reason"), expected)


def test_parses_timestamps_as_utc_regardless_of_session_time_zone(
    spark, seed, tmp_path
):
    (tmp_path / "a.csv").write_text("at\n2025-03-09 02:30:00\n")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        load_seed(seed, str(tmp_path))
    assert_rows_equal(seed.read(), [(datetime(2025, 3, 9, 2, 30),)])


def test_load_seed_requires_valid_header(seed, tmp_path):
    (tmp_path / "a.csv").write_text("id,id\n1,2\n")
    with pytest.raises(TablewrightError, match="usable header"):
        load_seed(seed, str(tmp_path))


@given(st.lists(st.lists(fields, min_size=2, max_size=3), min_size=1, max_size=20))
def test_parse_files_round_trips_csv_writer_output(spark, tmp_path_factory, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    path = tmp_path_factory.mktemp("csv") / "a.csv"
    path.write_bytes(buffer.getvalue().encode())
    with session_settings(spark, TINY_SPLITS), ScratchDir(spark) as scratch:
        parsed = parse_files(str(path), scratch).orderBy("record_no").collect()
    assert [row.fields for row in parsed] == records


def test_unbalanced_quote_handling_matches_sequential_parse(spark, tmp_path):
    field_pattern = '(?:"(?:[^"]|"")*"|[^",\\r\\n]*)'
    record_pattern = re.compile(
        f"({field_pattern}(?:,{field_pattern})*|[^\\n]*?)\\r?\\n"
    )
    text = "".join(random.Random(0).choices([*'""a,\n\n', "\r\n"], k=1500)) + "\n"
    (tmp_path / "a.csv").write_bytes(text.encode())
    with session_settings(spark, TINY_SPLITS), ScratchDir(spark) as scratch:
        parsed = parse_files(str(tmp_path), scratch).orderBy("record_no").collect()
    assert [row.record_text for row in parsed] == record_pattern.findall(text)


def test_every_record_is_loaded_or_rejected(frame, seed, tmp_path):
    texts = ["n", "1", "", '"', "2", '"', ""]
    records = [
        *((7, record_no, text) for record_no, text in enumerate(texts)),
        (8, 1, "no header"),
    ]
    df = frame("file int, record_no long, record_text string", *records)
    write_files(df, ["file"], str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*/part-*"))) == 2
    result = load_seed(seed, str(tmp_path / "out"))
    assert (result.loaded, result.rejected) == (4, 3)
    assert_rows_equal(seed.read(), zip([1, 2, None, None]))


def test_writes_range_partitioned_files_with_headers(spark, frame, seed, tmp_path):
    records = [
        (7, 0, "n,note"),
        *((7, n, f'{n},"a\nb"') for n in range(1, 801)),
        (8, 0, "n"),
    ]
    df = frame("file int, record_no long, record_text string", *records)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_files(df, ["file"], str(tmp_path / "out"))
    contents = [path.read_text() for path in sorted(tmp_path.glob("out/file=7/part-*"))]
    parts = [list(csv.reader(io.StringIO(text))) for text in contents]
    assert all(part[0] == ["n", "note"] and len(part) < 200 for part in parts)
    assert [int(n) for part in parts for n, _ in part[1:]] == list(range(1, 801))
    assert [path.read_text() for path in tmp_path.glob("out/file=8/part-*")] == [
        '"n"\n'
    ]
    result = load_seed(seed, str(tmp_path / "out"))
    assert (result.loaded, result.rejected) == (800, 0)


def test_parses_multiline_records_without_sorting_whole_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("note\n" + '"\n"\n' * 101)
    with session_settings(spark, TINY_SPLITS), ScratchDir(
        spark
    ) as scratch, written_plans() as plans:
        parsed = parse_files(str(tmp_path), scratch).orderBy("record_no").collect()
    assert [row.fields for row in parsed] == [["note"], *[["\n"]] * 101]
    plan_text = "".join(plan.text for plan in plans)
    assert set(re.findall(r"windowspecdefinition\(file#\d+, (\w+)#", plan_text)) == {
        "split"
    }


def test_read_csv_uses_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,note\n1,"a ""b"" \\"\n')
    assert_rows_equal(
        read_csv(spark, str(tmp_path), "n int, note string"), [(1, 'a "b" \\')]
    )
