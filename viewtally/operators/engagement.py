"""Engagement metrics over clean viewing events.

The three metrics are watch minutes (sum of ``duration_minutes``), views (rows,
repeats included) and distinct viewers (``user_id`` compared exactly; the empty
id is a viewer).  Distinct viewers are counted by first aggregating on
(key, user), so a hot show or date is spread over many tasks instead of landing
in one.

Within the rows of one input split, hardly any viewer comes back to the same show
or date.  Aggregating there would hold nearly every view in memory and save no
shuffle, so such views are shuffled first: then a task holds one shuffle partition,
however large the splits are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.numbers import hours_2dp, round_half_even_exact

METRIC_COLUMNS = ("total_watch_time", "total_views", "unique_users")
SHOW_DAY_COLUMNS = ("show_id", "view_date") + METRIC_COLUMNS + ("avg_duration", "processed_ts")


def metric_aggs() -> list[Column]:
    """Aggregate expressions for the three engagement metrics."""
    return [
        F.sum("duration_minutes").alias("total_watch_time"),
        F.count(F.lit(1)).alias("total_views"),
        F.count_distinct("user_id").alias("unique_users"),
    ]


def engagement(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Watch minutes, views and distinct viewers per ``keys``."""
    if "show_id" in keys or "view_date" in keys:
        events = events.repartition(*keys, "user_id")
    return events.groupBy(*keys).agg(*metric_aggs())


def in_bounded_parts(events: DataFrame) -> DataFrame:
    """The events shuffled by date and viewer into parts of the size that adaptive execution aims at."""
    return events.hint("rebalance", "view_date", "user_id")


def average_duration(minutes: Column, views: Column) -> Column:
    """Minutes per view rounded to 2 decimals from the exact quotient, halves to even."""
    return round_half_even_exact(minutes / views, 2)


def viewership_summary(events: DataFrame, processed_ts: str) -> DataFrame:
    """Show-day summary: metrics per (show_id, view_date), ``avg_duration`` and the run's ``processed_ts``."""
    return engagement(events, ["show_id", "view_date"]).select(
        "show_id",
        "view_date",
        *METRIC_COLUMNS,
        average_duration(F.col("total_watch_time"), F.col("total_views")).alias("avg_duration"),
        F.lit(processed_ts).alias("processed_ts"),
    )


def device_summary(events: DataFrame) -> DataFrame:
    """Metrics per device type (case-sensitive; the empty string is a device)."""
    return engagement(events, ["device_type"])


def user_summary(events: DataFrame) -> DataFrame:
    """Metrics per viewer; ``unique_users`` is 1 by construction.  Neither sorted nor cut."""
    return engagement(events, ["user_id"])


def genre_summary(events: DataFrame) -> DataFrame:
    """Metrics per genre value carried by the events."""
    return engagement(events, ["genre"])


GROUPINGS = {
    "show_day": ("show_id", "view_date"),
    "device": ("device_type",),
    "user": ("user_id",),
    "genre": ("genre",),
}


def engagement_grouping_sets(events: DataFrame) -> DataFrame:
    """All four engagement groupings from a single scan, labelled by ``grouping``.

    Uses ``GROUPING SETS``: Spark expands each event once per set and aggregates
    them in one job, so the events are read and cleaned once.  They are dealt into
    parts of bounded size first, as a task holds the expanded events of its part.
    """
    key_cols = ["show_id", "view_date", "device_type", "user_id", "genre"]
    gid = F.grouping_id(*key_cols)
    label = None
    for name, cols in GROUPINGS.items():
        # grouping_id has bit i set when key_cols[i] is not grouped (first column = highest bit).
        bits = sum(1 << (len(key_cols) - 1 - i) for i, c in enumerate(key_cols) if c not in cols)
        label = (F.when(gid == bits, F.lit(name)) if label is None else label.when(gid == bits, F.lit(name)))
    return (
        in_bounded_parts(events).groupingSets([list(cols) for cols in GROUPINGS.values()], *key_cols)
        .agg(*metric_aggs(), label.alias("grouping"))
        .select("grouping", *key_cols, *METRIC_COLUMNS)
    )


def daily_show_rollup(events: DataFrame) -> DataFrame:
    """Show-day metrics with a subtotal per view date and a grand total (``ROLLUP``)."""
    level = (
        F.when(F.grouping_id("view_date", "show_id") == 0, F.lit("show_day"))
        .when(F.grouping_id("view_date", "show_id") == 1, F.lit("day"))
        .otherwise(F.lit("all"))
    )
    return (
        in_bounded_parts(events).rollup("view_date", "show_id")
        .agg(*metric_aggs(), level.alias("level"))
        .select("level", "view_date", "show_id", *METRIC_COLUMNS)
    )


def daily_engagement_from_events(events: DataFrame) -> DataFrame:
    """Per view date: views, minutes, hours and true distinct viewers, latest date first."""
    return (
        engagement(events, ["view_date"])
        .select(
            "view_date",
            F.col("total_views"),
            F.col("total_watch_time").alias("total_minutes"),
            hours_2dp(F.col("total_watch_time")).alias("total_hours"),
            "unique_users",
        )
        .orderBy(F.col("view_date").desc())
    )


def show_reach(events: DataFrame) -> DataFrame:
    """Per show: distinct viewers over all dates beside viewer-days (daily distinct counts summed).

    Events are first reduced to one row per (show, date, viewer); from there
    viewer-days is a row count and viewers a distinct count, in one more aggregate.
    """
    viewer_days = events.repartition("show_id", "user_id").groupBy("show_id", "view_date", "user_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum("duration_minutes").alias("minutes")
    )
    return viewer_days.groupBy("show_id").agg(
        F.count_distinct("user_id").alias("viewers"),
        F.count(F.lit(1)).alias("viewer_days"),
        F.sum("views").alias("total_views"),
        F.sum("minutes").alias("total_watch_time"),
    )
