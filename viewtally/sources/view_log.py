"""Readers that produce view-log rows: ``file_name``, ``line_no``, ``line``.

The view log is a table with one row per physical line of each exported CSV
file.  Line order inside a file is carried by ``line_no``, so the cleaning rules
(which skip each file's first line) never depend on how Spark splits the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEW_LOG_COLUMNS = ("file_name", "line_no", "line")
VIEW_LOG_DDL = "file_name STRING, line_no BIGINT, line STRING"


def read_view_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a view-log table stored as Parquet, keeping only its three columns."""
    return spark.read.parquet(path).select(*VIEW_LOG_COLUMNS)
