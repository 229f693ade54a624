"""Engagement summaries and rankings on a small two-day log with a returning viewer, a repeat and a tie."""

from __future__ import annotations

from log_lines import lines_df
from pyspark.sql import functions as F

from viewtally.functions.numbers import round_half_even_exact
from viewtally.operators import engagement as eng
from viewtally.operators.cleaning import events_only

LOG = [
    "user_id,show_id,duration_minutes,device_type,view_date",
    "U0001,S201,30,Mobile,2025-12-20",
    "U0001,S201,30,Mobile,2025-12-20",
    "U0002,S201,40,TV,2025-12-20",
    "U0002,S202,120,TV,2025-12-20",
    "U0001,S201,50,Laptop,2025-12-21",
    "U0003,S202,15,Tablet,2025-12-21",
    "U0003,S203,135,TV,2025-12-21",
]


def events(spark):
    return events_only(lines_df(spark, {"view_log_2025-12-21_0000.csv": LOG}))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_viewership_summary(spark):
    df = eng.viewership_summary(events(spark), "2026-01-01T00:00:00.000000")
    assert rows(df, "show_id", "view_date", "total_watch_time", "total_views", "unique_users", "avg_duration") == [
        ("S201", "2025-12-20", 100, 3, 2, 33.33),
        ("S201", "2025-12-21", 50, 1, 1, 50.0),
        ("S202", "2025-12-20", 120, 1, 1, 120.0),
        ("S202", "2025-12-21", 15, 1, 1, 15.0),
        ("S203", "2025-12-21", 135, 1, 1, 135.0),
    ]


def test_device_user_genre(spark):
    ev = events(spark)
    assert rows(eng.device_summary(ev), "device_type", *eng.METRIC_COLUMNS) == [
        ("Laptop", 50, 1, 1), ("Mobile", 60, 2, 1), ("TV", 295, 3, 2), ("Tablet", 15, 1, 1)]
    assert rows(eng.user_summary(ev), "user_id", *eng.METRIC_COLUMNS) == [
        ("U0001", 110, 3, 1), ("U0002", 160, 2, 1), ("U0003", 150, 2, 1)]
    assert rows(eng.genre_summary(ev), "genre", *eng.METRIC_COLUMNS) == [("Unknown", 420, 7, 3)]


def test_grouping_sets_equal_separate_summaries(spark):
    ev = events(spark)
    long = eng.engagement_grouping_sets(ev)
    dev = long.where("grouping = 'device'")
    assert rows(dev, "device_type", *eng.METRIC_COLUMNS) == rows(eng.device_summary(ev), "device_type",
                                                                  *eng.METRIC_COLUMNS)
    assert dev.where("show_id IS NOT NULL OR user_id IS NOT NULL").count() == 0
    assert long.where("grouping = 'show_day'").count() == 5


def test_rollup_levels(spark):
    roll = eng.daily_show_rollup(events(spark))
    assert rows(roll.where("level = 'all'"), *eng.METRIC_COLUMNS) == [(420, 7, 3)]
    assert rows(roll.where("level = 'day'"), "view_date", "unique_users") == [("2025-12-20", 2), ("2025-12-21", 2)]


def test_show_reach(spark):
    assert rows(eng.show_reach(events(spark)), "show_id", "viewers", "viewer_days", "total_views") == [
        ("S201", 2, 3, 4), ("S202", 2, 2, 2), ("S203", 1, 1, 1)]


def test_rounding_matches_python(spark):
    pairs = [(m, v) for m in range(1, 400) for v in range(1, 60)]
    df = spark.createDataFrame(pairs, "m BIGINT, v BIGINT").select(
        "m", "v", round_half_even_exact(F.col("m") / F.col("v"), 2).alias("r"))
    bad = [(r.m, r.v, r.r) for r in df.collect() if r.r != round(r.m / r.v, 2)]
    assert bad == []
    [r] = spark.createDataFrame([(81, 8), (107, 40), (201, 200)], "m BIGINT, v BIGINT").select(
        F.collect_list(round_half_even_exact(F.col("m") / F.col("v"), 2))).first()
    assert r == [10.12, 2.67, 1.0]
