"""Show-day summary records from the JSON Lines shards earlier runs left behind.

A shard is a file named ``viewership_summary-*.json``; ``.json.tmp`` leftovers
and ``backup_`` copies in the same folder are not read.  Each non-blank line is
one JSON object read by key; a missing key is null and unknown keys are
ignored.  Loading fails loudly when no shard exists, when the shards hold no
record, or when a record is not valid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.functions.text import strip_whitespace

SUMMARY_RECORD_DDL = (
    "show_id STRING, view_date STRING, total_watch_time BIGINT, total_views BIGINT, "
    "unique_users BIGINT, avg_duration DOUBLE, processed_ts STRING"
)
RECORD_COLUMNS = ("show_id", "view_date", "total_watch_time", "total_views", "unique_users",
                  "avg_duration", "processed_ts")
SHARD_PREFIX = "viewership_summary-"
SHARD_SUFFIX = ".json"
SHARD_GLOB = "viewership_summary-*.json"


class NoSummaryShards(FileNotFoundError):
    """No file in the summary folder is a summary shard."""


class EmptySummary(ValueError):
    """The summary shards hold no record."""


def read_summary_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the summary-shard table (``file_name, line_no, line``) stored as Parquet."""
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def is_shard(file_name: Column) -> Column:
    """True for files the loaders read: ``viewership_summary-*.json``."""
    return file_name.startswith(SHARD_PREFIX) & file_name.endswith(SHARD_SUFFIX)


def is_blank(line: Column) -> Column:
    """True for lines that are empty after stripping white space."""
    return strip_whitespace(line) == ""


def strict_record(line: Column) -> Column:
    """The record of a line that must hold exactly one valid JSON object; anything else fails the job.

    The line is read as the only element of an array, so text after the object is an error too.
    """
    schema = T.ArrayType(T.StructType.fromDDL(SUMMARY_RECORD_DDL))
    records = F.from_json(F.concat(F.lit("["), line, F.lit("]")), schema, {"mode": "FAILFAST", "allowSingleQuotes": "false"})
    return F.when(F.size(records) == 1, F.get(records, F.lit(0))).otherwise(F.raise_error(F.lit("a shard line must hold one JSON object")))


def parse_records(lines: DataFrame) -> DataFrame:
    """``file_name, line_no`` and the record columns of every non-blank shard line.

    JSON is parsed with ``from_json`` in FAILFAST mode, so a malformed record
    fails the job when the rows are computed.
    """
    records = lines.where(is_shard(F.col("file_name")) & ~is_blank(F.col("line")))
    parsed = strict_record(F.col("line"))
    return records.select("file_name", "line_no", parsed.alias("r")).select("file_name", "line_no", "r.*")


def check_loadable(lines: DataFrame) -> None:
    """Fail when no shard file exists, when the shards hold no record, or when a record is not valid JSON."""
    is_record = is_shard(F.col("file_name")) & ~is_blank(F.col("line"))
    stats = lines.agg(
        F.max(is_shard(F.col("file_name")).cast("int")).alias("shards"),
        F.max(F.when(is_record, strict_record(F.col("line")).isNotNull().cast("int"))).alias("records"),
    ).first()
    if not stats["shards"]:
        raise NoSummaryShards("the summary folder has no shard to load")
    if not stats["records"]:
        raise EmptySummary("Summary shards hold no record")


def load_summary_records(lines: DataFrame) -> DataFrame:
    """Checked load of show-day records from shard lines; see the module notes for the rules."""
    check_loadable(lines)
    return parse_records(lines)


def read_summary_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read show-day records from a folder of JSON Lines shards, by the same rules as from the table of their lines."""
    lines = spark.read.option("pathGlobFilter", SHARD_GLOB).option("lineSep", "\n").text(folder)
    records = lines.where(~is_blank(F.col("value"))).select(F.col("_metadata.file_name").alias("file_name"), strict_record(F.col("value")).alias("r"))
    return records.select("file_name", "r.*")


def load_summary_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Checked load from a shard folder: fails when no shard matches or no record is present."""
    try:
        df = read_summary_folder(spark, folder)
    except Exception as exc:  # Spark raises its own error type for a path with no matching file
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            raise NoSummaryShards(f"{folder} has no summary shard to load") from exc
        raise
    if df.isEmpty():
        files = df.inputFiles()
        if not files:
            raise NoSummaryShards(f"{folder} has no summary shard to load")
        raise EmptySummary(f"Summary shards in {folder} hold no record")
    return df
