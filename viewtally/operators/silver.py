"""The stored clean-events and quarantine tables (silver), written in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from viewtally.operators.cleaning import CLEAN, CLEAN_COLUMNS, EVENT_COLUMNS, REJECT_COLUMNS, REJECT_REASONS
from viewtally.session import RECOMMENDED_CONF, settings

VIEWS_TABLE = "silver_views"
REJECTS_TABLE = "silver_rejects"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def silver_rows(classified: DataFrame) -> DataFrame:
    """Clean events and rejected lines as rows of both silver tables, told apart by ``table_name``.

    Clean rows do not carry the raw line, rejects carry no event fields. Each line's row is chosen once, not column by column:
    the JVM compiles only short methods, and Spark puts all of this into one.
    """
    outcome = F.col("outcome")
    rejected = {"line": F.col("line"), "reject_reason": outcome}
    events = {c: F.col(c) for c in EVENT_COLUMNS}
    types = dict(field.split() for field in SILVER_DDL.split(", "))

    def row(table: str, values: dict[str, Column]) -> Column:
        filled = [values.get(c, F.lit(None).cast(types[c])).alias(c) for c in (*rejected, *events)]
        return F.array(F.struct("file_name", "line_no", *filled, F.lit(table).alias("table_name")))

    return classified.select(F.inline(
        F.when(outcome == CLEAN, row(VIEWS_TABLE, events)).when(outcome.isin(*REJECT_REASONS), row(REJECTS_TABLE, rejected))))


def write_silver(classified: DataFrame, folder: str, mode: str = "errorifexists", **partitions: Column) -> None:
    """Write clean events and rejected lines from one pass over the classified lines.

    Rows land in ``<folder>/table_name=silver_views`` and
    ``<folder>/table_name=silver_rejects``; each folder is one table.  ``partitions``
    names further partition columns, computed from the event columns (null for rejects
    where they depend on them).  A task keeps a file open for each folder, so it does
    not sort its rows by folder first, which would hold all of them in memory.
    """
    rows = silver_rows(classified)
    if partitions:
        rows = rows.withColumns(partitions).hint("rebalance", "table_name", *partitions)
    with settings(rows.sparkSession, {OPEN_FILES: RECOMMENDED_CONF[OPEN_FILES]}):
        rows.write.mode(mode).partitionBy("table_name", *partitions).parquet(folder)


def silver_table_path(folder: str, table: str) -> str:
    """Location of one silver table inside a folder written by ``write_silver``."""
    return f"{folder}/table_name={table}"


SILVER_DDL = (
    "file_name STRING, line_no BIGINT, line STRING, reject_reason STRING, user_id STRING, show_id STRING, "
    "duration_minutes BIGINT, device_type STRING, view_date STRING, genre STRING"
)


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One silver table; a table with no rows was never written and reads as empty."""
    path = silver_table_path(folder, table)
    try:
        return spark.read.schema(SILVER_DDL).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], SILVER_DDL)


def read_silver_views(spark: SparkSession, folder: str) -> DataFrame:
    """Stored clean events: ``file_name, line_no`` and the six event columns."""
    return _read_table(spark, folder, VIEWS_TABLE).select(*CLEAN_COLUMNS)


def read_silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored quarantine: ``file_name, line_no, line, reject_reason``."""
    return _read_table(spark, folder, REJECTS_TABLE).select(*REJECT_COLUMNS)
