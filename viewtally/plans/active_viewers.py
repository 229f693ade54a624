"""Exact daily, weekly and monthly viewers from stored days.

Every viewer has a number, and a day's viewers on a device are bits in bitmaps of 32,768 numbers each. Bitmaps of several days,
devices or deliveries are merged without counting anyone twice, so no period needs the events again, and a late file only adds the
bitmaps of the days that it touches. A store holds what each ingest added, under a version of its own; the ingest's last step, one
rename into ``commits``, makes it count::

    <store>/viewers/version=<id>    (user_id, number)
    <store>/days/version=<id>       (view_day, device_type, bucket, viewers)
    <store>/commits/<id>            (the files that were ingested)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.dates import iso_date
from viewtally.operators.cleaning import clean_views
from viewtally.operators.joins import broadcast_if_small
from viewtally.session import new_run_id
from viewtally.sources import sinks

BITMAP_BITS = 32_768
WEEK, MONTH = 7, 28
VIEWERS_DDL = "user_id STRING, number BIGINT, version STRING"
DAYS_DDL = "view_day DATE, device_type STRING, bucket BIGINT, viewers BINARY, version STRING"


def _published(spark: SparkSession, store: str, table: str, ddl: str) -> DataFrame:
    """Rows of the ingests that count; none if the store is new."""
    versions = sinks.list_names(spark, f"{store}/commits")
    if not versions:
        return spark.createDataFrame([], ddl).drop("version")
    return spark.read.schema(ddl).parquet(f"{store}/{table}").where(F.col("version").isin(versions)).drop("version")


def _ingested_files(spark: SparkSession, store: str) -> DataFrame:
    if not sinks.list_names(spark, f"{store}/commits"):
        return spark.createDataFrame([], "file_name STRING")
    return spark.read.schema("file_name STRING").parquet(f"{store}/commits/*")


def viewers_by_day(lines: DataFrame) -> DataFrame:
    """(view_day, device_type, user_id), once each, of the clean events on real dates.

    They are shuffled before repeats are dropped: a task holds the viewers of one shuffle partition, not of a whole input split.
    """
    day = iso_date(F.col("view_date")).alias("view_day")
    views = clean_views(lines).select(day, "device_type", "user_id").where("view_day IS NOT NULL")
    return views.repartition("view_day", "device_type", "user_id").distinct()


def ingest_audience(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Add the viewers of whole log files to the days that they touch; files ingested before are skipped.

    Neither the events nor the bitmaps of stored days are read. New viewers get the numbers after those in use.
    """
    fresh = lines.join(broadcast_if_small(_ingested_files(spark, store)), "file_name", "left_anti")
    version = f"v{new_run_id()}"
    seen = sinks.stored(viewers_by_day(fresh))
    known = _published(spark, store, "viewers", VIEWERS_DDL)
    last = known.agg(F.max("number")).first()[0]
    start = 0 if last is None else (last // BITMAP_BITS + 1) * BITMAP_BITS
    new = seen.select("user_id").distinct().join(known, "user_id", "left_anti")
    new.select("user_id", (F.monotonically_increasing_id() + start).alias("number")).write.parquet(f"{store}/viewers/version={version}")
    added = spark.read.schema("user_id STRING, number BIGINT").parquet(f"{store}/viewers/version={version}")
    numbered = seen.join(known.union(added), "user_id")
    bitmaps = numbered.groupBy("view_day", "device_type", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("viewers"))
    bitmaps.write.parquet(f"{store}/days/version={version}")
    fresh.select("file_name").distinct().write.parquet(f"{store}/unpublished/{version}")
    sinks.rename_folder(spark, f"{store}/unpublished/{version}", f"{store}/commits/{version}")


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """(view_day, device_type, bucket, viewers): everyone seen on a day, per device and, with device_type null, on any."""
    days = _published(spark, store, "days", DAYS_DDL)
    merged = F.bitmap_or_agg("viewers").alias("viewers")
    per_device = days.groupBy("view_day", "device_type", "bucket").agg(merged)
    return per_device.unionByName(days.groupBy("view_day", F.lit(None).cast("string").alias("device_type"), "bucket").agg(merged))


def active_viewers(spark: SparkSession, store: str) -> DataFrame:
    """Viewers on every date, and in the 7 and the 28 days that end on it, per device and (device_type null) on any device.

    There is a row for each date with a viewer in its 28 days, up to the last date on which anyone watched.
    """
    days = stored_days(spark, store)
    last = _published(spark, store, "days", DAYS_DDL).agg(F.max("view_day")).first()[0]
    # Every date that a bitmap counts for; the bitmap itself goes with its own day only.
    dates = days.select("device_type", "bucket", "view_day", "viewers", F.explode(F.sequence("view_day", F.date_add("view_day", MONTH - 1))).alias("date")).select(
        "device_type", "bucket", "date", F.when(F.col("date") == F.col("view_day"), F.col("viewers")).alias("viewers"))
    dates = dates.where(F.col("date") <= F.lit(last)).groupBy("device_type", "bucket", "date").agg(F.max("viewers").alias("viewers"))
    order = Window.partitionBy("device_type", "bucket").orderBy(F.unix_date("date"))

    def viewers(n_days: int):
        return F.bitmap_count(F.bitmap_or_agg("viewers").over(order.rangeBetween(1 - n_days, 0)))

    counted = dates.select("date", "device_type", F.coalesce(F.bitmap_count("viewers"), F.lit(0)).alias("daily"),
                           viewers(WEEK).alias("weekly"), viewers(MONTH).alias("monthly"))
    return counted.groupBy(F.col("date").alias("view_date"), "device_type").agg(
        *[F.sum(period).alias(f"{period}_viewers") for period in ("daily", "weekly", "monthly")])
