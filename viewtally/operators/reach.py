"""Approximate audience sizes with mergeable HyperLogLog sketches.

Per-day sketches are stored once; any longer period is answered by merging the
stored sketches of its days (``hll_union_agg``) without rescanning events.
Sketch state is a few kilobytes per (show, day) whatever the audience size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.dates import iso_date, week_start

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% relative
# standard error, comfortably inside the 3% / 5% bounds these reports promise.
SKETCH_LG_K = 14
# Relative standard deviation for Spark's HyperLogLog++: 0.01 gives 2^14 registers (about 0.8% error).
APPROX_RSD = 0.01


def show_reach_approx(events: DataFrame) -> DataFrame:
    """Per show: exact views and approximate distinct viewers over all dates."""
    return events.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("total_views"),
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_viewers"),
    )


def daily_viewer_sketches(events: DataFrame, keys: tuple[str, ...] = ("show_id",)) -> DataFrame:
    """One mergeable viewer sketch per ``keys`` and valid view day, with exact views.

    Only events whose view_date is a real ``YYYY-MM-DD`` date are kept, as
    ``view_day`` (DATE).
    """
    dated = events.withColumn("view_day", iso_date(F.col("view_date"))).where(F.col("view_day").isNotNull())
    return dated.groupBy(*keys, "view_day").agg(
        F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), SKETCH_LG_K).alias("viewer_sketch"),
        F.count(F.lit(1)).alias("total_views"),
    )


SKETCH_STATE_DDL = "show_id STRING, view_day DATE, viewer_sketch BINARY, total_views BIGINT"


def store_daily_sketches(day_sketches: DataFrame, folder: str) -> None:
    """Store per-day viewer sketches, partitioned by day; a day's partition is replaced when rewritten."""
    (day_sketches.hint("rebalance", "view_day").write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("view_day").parquet(folder))


def read_daily_sketches(spark, folder: str, ddl: str = SKETCH_STATE_DDL) -> DataFrame:
    """Stored per-day viewer sketches."""
    return spark.read.schema(ddl).parquet(folder)


def weekly_reach_from_sketches(day_sketches: DataFrame) -> DataFrame:
    """Per show and week (Monday start): merged viewer estimate and exact views, from daily sketches only."""
    return (
        day_sketches.withColumn("week_start", week_start(F.col("view_day")))
        .groupBy("show_id", "week_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("viewer_sketch", True)).cast("double").alias("approx_viewers"),
            F.sum("total_views").alias("total_views"),
        )
    )


def rolling_viewers_from_sketches(day_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Per date from the first to the last sketched day: that day's and the trailing ``days``-day viewers.

    Each day's sketch is sent to the ``days`` dates whose window holds it and
    merged there; dates with no events get exactly 0.
    """
    daily = day_sketches.groupBy("view_day").agg(F.hll_union_agg("viewer_sketch", True).alias("s"))
    bounds = daily.agg(F.min("view_day").alias("lo"), F.max("view_day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("view_date"))
    spread = daily.select(
        F.explode(F.sequence("view_day", F.date_add("view_day", days - 1))).alias("view_date"),
        F.col("view_day"),
        "s",
    )
    weekly = spread.groupBy("view_date").agg(F.hll_union_agg("s", True).alias("w"))
    return (
        calendar.join(daily.withColumnRenamed("view_day", "view_date"), "view_date", "left")
        .join(weekly, "view_date", "left")
        .select(
            "view_date",
            F.coalesce(F.hll_sketch_estimate("s").cast("double"), F.lit(0.0)).alias("daily_viewers"),
            F.coalesce(F.hll_sketch_estimate("w").cast("double"), F.lit(0.0)).alias("weekly_viewers"),
        )
    )
