"""Input tables of a data folder: ``view_log``, ``summary_shards`` and ``shows`` stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.sources.summary_shards import read_summary_shards
from viewtally.sources.view_log import read_view_log

CATALOG_DDL_COLUMNS = ("show_id", "title", "genre", "release_year", "episode_count", "language", "updated_at")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw view log: one row per physical line of each exported file."""
    return read_view_log(spark, table_path(data_dir, "view_log"))


def summary_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the files found in the summary folder of earlier runs."""
    return read_summary_shards(spark, table_path(data_dir, "summary_shards"))


def shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The show catalogue export, one row per catalogue version."""
    return spark.read.parquet(table_path(data_dir, "shows")).select(*CATALOG_DDL_COLUMNS)
