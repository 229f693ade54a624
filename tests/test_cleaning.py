"""Cleaning rules on hand-built lines, and against a plain-Python version on the test tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from log_lines import lines_df
from pyspark.sql import functions as F

import brute_force as bf
from viewtally.functions.numbers import parse_duration
from viewtally.functions.text import csv_fields, record_fields, strip_whitespace, unquote_field, without_plain_quotes
from viewtally.operators.cleaning import classify_lines, clean_views, rejected_lines
from viewtally.operators.silver import silver_rows
from viewtally.sources.summary_shards import load_summary_records
from viewtally.sources.view_log import read_view_log

HEADER = "user_id,show_id,duration_minutes,device_type,view_date"

# Each case: a data line and what cleaning makes of it (event fields, or the reject reason).
CASES = [
    ("U1,S1,12.9,TV,2025-12-20", ("U1", "S1", 12, "TV", "2025-12-20")),
    ("U1,S1,-3.9,TV,2025-12-20", ("U1", "S1", -3, "TV", "2025-12-20")),
    ("U1,S1,.5,TV,2025-12-20", ("U1", "S1", 0, "TV", "2025-12-20")),
    ("U1,S1,1e2,TV,2025-12-20", ("U1", "S1", 100, "TV", "2025-12-20")),
    ("U1,S1,1_000,TV,2025-12-20", ("U1", "S1", 1000, "TV", "2025-12-20")),
    (" U1 ,\tS1\t, 7 ,tv\u00a0,2025-12-20", ("U1", "S1", 7, "tv", "2025-12-20")),
    ("\u3000U1\x1c,S1,\uff17,TV,2025-12-20", ("U1", "S1", 7, "TV", "2025-12-20")),
    ('U1,"S,1",7,TV,2025-12-20', ("U1", "S,1", 7, "TV", "2025-12-20")),
    ('U1,"S""1",7,TV,2025-12-20', ("U1", 'S"1', 7, "TV", "2025-12-20")),
    ('"U1"x,S1,7,TV,2025-12-20', ("U1x", "S1", 7, "TV", "2025-12-20")),
    ("U1,S1,7,TV,2025-12-20,Drama", ("U1", "S1", 7, "TV", "2025-12-20")),
    ("U1,S1,7,TV,yesterday", ("U1", "S1", 7, "TV", "yesterday")),
    ("U1,S1,7,TV,", ("U1", "S1", 7, "TV", "")),
    (",,7,,", ("", "", 7, "", "")),
    ("U1,S1,7,TV,2025-12-20\r", ("U1", "S1", 7, "TV", "2025-12-20")),
    ("U1,S1,7,TV", "too_few_fields"),
    ('U1,"S,1",7,TV', "too_few_fields"),
    ('"U1,S1,7,TV,2025-12-20', "too_few_fields"),
    ("   ", "too_few_fields"),
    ("U1,S1,,TV,2025-12-20", "bad_duration"),
    ("U1,S1,abc,TV,2025-12-20", "bad_duration"),
    ("U1,S1,nan,TV,2025-12-20", "bad_duration"),
    ("U1,S1,inf,TV,2025-12-20", "bad_duration"),
    ("U1,S1,N/A,TV,2025-12-20", "bad_duration"),
    ("U1,S1,12d,TV,2025-12-20", "bad_duration"),
    ("U1,S1,0x1p3,TV,2025-12-20", "bad_duration"),
    ("U1,S1,1__0,TV,2025-12-20", "bad_duration"),
    ("U1,S1,99999999999999999999,TV,2025-12-20", "bad_duration"),
    (HEADER, "bad_duration"),
]


def test_line_cases(spark):
    files = {f"view_log_2025-12-20_{i:04d}.csv": [HEADER, line] for i, (line, _) in enumerate(CASES)}
    got = {r.file_name: r for r in classify_lines(lines_df(spark, files)).where("line_no = 2").collect()}
    for i, (line, expected) in enumerate(CASES):
        r = got[f"view_log_2025-12-20_{i:04d}.csv"]
        if isinstance(expected, str):
            assert r.outcome == expected, line
        else:
            assert r.outcome == "clean", line
            assert (r.user_id, r.show_id, r.duration_minutes, r.device_type, r.view_date) == expected, line
            assert r.genre == "Unknown"


def test_first_line_and_blank_lines_are_skipped(spark):
    files = {
        "a.csv": ["U9,S9,5,TV,2025-12-20", "U1,S1,5,TV,2025-12-20", "", "\r", "U2,S1,6,TV,2025-12-20"],
        "b.csv": [HEADER, "U3,S2,7,TV,2025-12-21"],
    }
    lines = lines_df(spark, files)
    clean = sorted((r.file_name, r.line_no) for r in clean_views(lines).collect())
    assert clean == [("a.csv", 2), ("a.csv", 5), ("b.csv", 2)]
    assert rejected_lines(classify_lines(lines)).count() == 0


def test_first_line_is_the_smallest_line_number(spark):
    rows = [("f.csv", 7, "U1,S1,5,TV,2025-12-20"), ("f.csv", 3, HEADER), ("f.csv", 9, "bad")]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    assert [r.line_no for r in clean_views(lines).collect()] == [7]
    rejects = rejected_lines(classify_lines(lines)).collect()
    assert [(r.line_no, r.line, r.reject_reason) for r in rejects] == [(9, "bad", "too_few_fields")]


def test_rejected_line_keeps_trailing_cr(spark):
    files = {"f.csv": [HEADER, "U1,S1,x,TV,2025-12-20\r"]}
    [r] = rejected_lines(classify_lines(lines_df(spark, files))).collect()
    assert r.line == "U1,S1,x,TV,2025-12-20\r" and r.reject_reason == "bad_duration"


def test_repeated_lines_all_count(spark):
    files = {"f.csv": [HEADER] + ["U1,S1,5,TV,2025-12-20"] * 3}
    assert clean_views(lines_df(spark, files)).count() == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_plain_python(spark, data_root, folder):
    path = f"{data_root}/{folder}/view_log.parquet"
    got = {
        (r.file_name, r.line_no): (r.outcome, None if r.outcome != "clean" else
                                   (r.user_id, r.show_id, r.duration_minutes, r.device_type, r.view_date, r.genre))
        for r in classify_lines(read_view_log(spark, path)).collect()
    }
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(path).to_pylist()]
    expected = bf.classify(rows)
    assert got == expected


def test_long_whole_durations_are_exact(spark):
    values = ["9007199254740993", "9223372036854775807", "9223372036854775808", "9007199254740993.5"]
    rows = spark.createDataFrame([(v,) for v in values], "v STRING").select(parse_duration(F.col("v")).alias("n")).collect()
    assert [r["n"] for r in rows] == [9007199254740993, 9223372036854775807, None, 9007199254740993]


@pytest.mark.parametrize("line", ['{"show_id": "S1"} extra', '{"show_id": "S1"} {"show_id": "S2"}', "{'show_id': 'S1'}", '{"show_id": "S1"}, {"show_id": "S2"}'])
def test_invalid_shard_lines_fail_the_load(spark, line):
    """Lines made up for the test: each must fail, even if only the rows are counted."""
    shard = spark.createDataFrame([("viewership_summary-r-0-of-1.json", 1, line)], "file_name STRING, line_no BIGINT, line STRING")
    with pytest.raises(Exception):
        load_summary_records(shard).count()


def test_lines_split_at_once_have_the_fields_of_those_taken_apart(spark):
    lines = ["", ",", "a,b", " a,b", "a ,b", "a, b", "a,b ", "a b,c", "a\t,b", '"a","b c"', '"a ","b"', '"a",b', '"",""', '""', '"a,b","c"',
             '"a""b","c"', '"a', 'a"b,c', '"a"x,"b"', "\u00a0a,\u00e9", "a\x7f,b", None]
    line = F.col("line")
    slow = F.transform(csv_fields(line), lambda raw: strip_whitespace(unquote_field(raw)))
    rows = spark.createDataFrame([(text,) for text in lines], "line STRING").select(
        "line", record_fields(line, without_plain_quotes(line)).alias("fields"), slow.alias("slow")).collect()
    assert [r["fields"] for r in rows] == [r["slow"] for r in rows]


def test_code_that_stores_cleaned_lines_is_short_enough_to_be_compiled(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # its plans show no code before they run
    silver_rows(classify_lines(session.createDataFrame([("a.csv", 1, HEADER)], "file_name STRING, line_no BIGINT, line STRING"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer methods
