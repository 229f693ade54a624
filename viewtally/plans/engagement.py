"""Engagement summaries and rankings computed from a data folder's view log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import engagement as eng
from viewtally.operators import loyalty, rankings
from viewtally.operators.cleaning import events_only
from viewtally.plans import inputs
from viewtally.session import utc_run_timestamp


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six event columns of the clean events."""
    return events_only(inputs.view_log(spark, data_dir))


def viewership_summary(spark: SparkSession, data_dir: str, processed_ts: str | None = None) -> DataFrame:
    """Show-day engagement: minutes, views, distinct viewers, average duration and run time."""
    return eng.viewership_summary(events(spark, data_dir), processed_ts or utc_run_timestamp())


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per device type."""
    return eng.device_summary(events(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per viewer (every viewer, unsorted)."""
    return eng.user_summary(events(spark, data_dir))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per genre as cleaning sets it (always ``Unknown``)."""
    return eng.genre_summary(events(spark, data_dir))


def engagement_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four engagement groupings from one pass, in one long result."""
    return eng.engagement_grouping_sets(events(spark, data_dir))


def device_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per view date and device type."""
    return eng.engagement(events(spark, data_dir), ["view_date", "device_type"])


def show_device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per show and device type over all dates."""
    return eng.engagement(events(spark, data_dir), ["show_id", "device_type"])


def daily_show_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show-day engagement with per-day subtotals and a grand total."""
    return eng.daily_show_rollup(events(spark, data_dir))


def daily_engagement_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views, minutes, hours and true distinct viewers, latest date first."""
    return eng.daily_engagement_from_events(events(spark, data_dir))


def show_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """True audience per show beside summed daily viewer counts."""
    return eng.show_reach(events(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 viewers with the most watch minutes."""
    return rankings.top_users(eng.user_summary(events(spark, data_dir)))


def top_shows_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 shows with the most watch minutes, with true distinct viewers."""
    return rankings.top_shows_from_events(events(spark, data_dir))


def top_shows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most-watched shows of each view date."""
    return rankings.top_shows_per_day(eng.engagement(events(spark, data_dir), ["show_id", "view_date"]))


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view date: viewers, those who watched again within 7 days, and the return rate."""
    return loyalty.viewer_retention(events(spark, data_dir))


def device_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show: viewers, viewers on more than one device type, and those viewers' minutes."""
    return loyalty.device_switching(events(spark, data_dir))


def show_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show and bucket: views by how long they lasted against the show's median duration."""
    return loyalty.show_completion(events(spark, data_dir))
