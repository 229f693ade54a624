"""Viewer loyalty: return visits, multi-device viewing and how far viewers get.

All reports first reduce events to one row per viewer and day (or per show,
viewer and device, or per show and duration), so a viewer's group holds at most one row per calendar day
however much they watch; no report pairs rows within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.dates import iso_date

DEFAULT_RETURN_DAYS = 7


def viewer_retention(events: DataFrame, within_days: int = DEFAULT_RETURN_DAYS) -> DataFrame:
    """Per valid view date: distinct viewers, how many watched again within ``within_days`` days, and the share.

    A viewer returns when their next viewing day after D is at most D + ``within_days``.
    The next viewing day comes from ``lead`` over the viewer's distinct days.  Dates whose ``within_days``
    days reach past the last date of the events are left out: their viewers may still return.
    """
    days = (
        events.select("user_id", iso_date(F.col("view_date")).alias("view_day"))
        .where(F.col("view_day").isNotNull())
        .distinct()
    )
    nxt = F.lead("view_day").over(Window.partitionBy("user_id").orderBy("view_day"))
    returned = F.datediff(F.col("next_day"), F.col("view_day")) <= within_days
    per_day = days.withColumn("next_day", nxt).groupBy("view_day").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count(F.when(returned, 1)).alias("returning_viewers"),
    )
    last_day = F.max("view_day").over(Window.partitionBy(F.lit(0)))  # one row per date is left here
    complete = per_day.withColumn("last_day", last_day).where(F.date_add("view_day", within_days) <= F.col("last_day"))
    return complete.select(
        F.col("view_day").alias("view_date"),
        "viewers",
        "returning_viewers",
        F.round(F.col("returning_viewers") / F.col("viewers"), 4).alias("return_rate"),
    )


def device_switching(events: DataFrame) -> DataFrame:
    """Per show: viewers, viewers who watched it on more than one device type, and their minutes.

    Spellings that differ only in case are one device; an empty device is none.
    """
    per_viewer = events.groupBy("show_id", "user_id").agg(
        F.count_distinct(F.nullif(F.lower("device_type"), F.lit(""))).alias("devices"),
        F.sum("duration_minutes").alias("minutes"),
    )
    multi = F.col("devices") > 1
    return per_viewer.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count(F.when(multi, 1)).alias("multi_device_viewers"),
        F.coalesce(F.sum(F.when(multi, F.col("minutes"))), F.lit(0)).cast("bigint").alias("multi_device_minutes"),
    )


def show_completion(events: DataFrame) -> DataFrame:
    """Views per show in buckets of their duration against the show's exact median duration.

    Buckets: ``under_half`` (below half the median), ``below_median``, ``up_to_double`` (at most twice the
    median) and ``over_double``.  Views are counted per duration first, so the median of a hot show is taken
    over its distinct durations.
    """
    counted = events.groupBy("show_id", "duration_minutes").agg(F.count(F.lit(1)).alias("views"))
    median = F.percentile("duration_minutes", F.lit(0.5), F.col("views")).over(Window.partitionBy("show_id"))
    duration = F.col("duration_minutes")
    bucket = (
        F.when(duration < F.col("median_minutes") / 2, "under_half")
        .when(duration < F.col("median_minutes"), "below_median")
        .when(duration <= F.col("median_minutes") * 2, "up_to_double")
        .otherwise("over_double")
    )
    return (
        counted.withColumn("median_minutes", median)
        .groupBy("show_id", bucket.alias("bucket"), "median_minutes")
        .agg(F.sum("views").alias("total_views"))
    )
