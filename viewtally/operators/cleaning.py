"""Cleaning: turn raw view-log lines into typed viewing events and a quarantine.

Rules, applied to each line of each file:

* the file's first line (smallest ``line_no``) is skipped whatever it holds;
* one trailing carriage return is removed, and lines then empty are ignored;
* the line is split as one CSV record; fewer than five fields is a reject
  (``too_few_fields``) and fields past the fifth are ignored;
* fields 1, 2, 4 and 5 lose edge white space; field 3 must be a decimal number
  that truncates to a BIGINT, else the line is a reject (``bad_duration``);
* every accepted line is one event with ``genre`` = ``'Unknown'``.

All of it is one narrow projection over the lines plus a small per-file
aggregate (the first line number) joined back by broadcast when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.numbers import parse_duration
from viewtally.functions.text import drop_one_trailing_cr, record_fields, without_plain_quotes
from viewtally.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

DEFAULT_GENRE = "Unknown"

EVENT_COLUMNS = ("user_id", "show_id", "duration_minutes", "device_type", "view_date", "genre")
CLEAN_COLUMNS = ("file_name", "line_no") + EVENT_COLUMNS
REJECT_COLUMNS = ("file_name", "line_no", "line", "reject_reason")

# Line outcomes.
SKIPPED_FIRST = "first_line"
SKIPPED_EMPTY = "empty"
CLEAN = "clean"
TOO_FEW_FIELDS = "too_few_fields"
BAD_DURATION = "bad_duration"
REJECT_REASONS = (TOO_FEW_FIELDS, BAD_DURATION)


def first_line_numbers(lines: DataFrame) -> DataFrame:
    """``file_name, first_line_no`` of files whose smallest line number is not 1: normally none."""
    return lines.groupBy("file_name").agg(F.min("line_no").alias("first_line_no")).where("first_line_no <> 1")


def record_columns(body: Column) -> dict[str, Column]:
    """Parse a line body (trailing CR removed) into the record's outcome and event fields.

    Returns expressions for ``n_fields``, the five stripped fields and the parsed
    duration; the caller selects them in one projection.
    """
    fields = F.col("_fields")
    text = [F.try_element_at(fields, F.lit(i)) for i in range(1, 6)]
    return {
        "_unquoted": without_plain_quotes(body),
        "_fields": record_fields(body, F.col("_unquoted")),
        "n_fields": F.size(fields),
        "user_id": text[0],
        "show_id": text[1],
        "duration_minutes": parse_duration(text[2]),
        "device_type": text[3],
        "view_date": text[4],
    }


def parse_lines(lines: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``n_fields``, the event fields and ``outcome_reason`` (null when clean) parsed from ``body_col``."""
    exprs = record_columns(F.col(body_col))
    parsed = lines.withColumn("_unquoted", exprs.pop("_unquoted")).withColumn("_fields", exprs.pop("_fields"))
    parsed = parsed.withColumns(exprs).drop("_unquoted", "_fields")
    reason = (
        F.when(F.col("n_fields") < 5, F.lit(TOO_FEW_FIELDS))
        .when(F.col("duration_minutes").isNull(), F.lit(BAD_DURATION))
    )
    return parsed.withColumn("outcome_reason", reason)


def classify_lines(lines: DataFrame, max_broadcast_files: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every view-log line with its ``outcome`` and, for clean lines, the event fields.

    Output columns: ``file_name, line_no, line, outcome`` and the six event
    columns, which are meaningful only when the outcome is clean.  ``outcome``
    is one of ``first_line``, ``empty``, ``clean``, ``too_few_fields``,
    ``bad_duration``.
    """
    firsts = broadcast_if_small(first_line_numbers(lines), max_broadcast_files)
    with_first = lines.join(firsts, "file_name", "left").withColumn("body", drop_one_trailing_cr(F.col("line")))
    parsed = parse_lines(with_first)
    outcome = (
        F.when(F.col("line_no") == F.coalesce("first_line_no", F.lit(1)), F.lit(SKIPPED_FIRST))
        .when(F.col("body") == "", F.lit(SKIPPED_EMPTY))
        .otherwise(F.coalesce(F.col("outcome_reason"), F.lit(CLEAN)))
    )
    event = [c for c in EVENT_COLUMNS if c != "genre"]
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        outcome.alias("outcome"),
        *event,
        F.lit(DEFAULT_GENRE).alias("genre"),
    )


def keep_rows(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    Written as a generator (``inline`` of a zero- or one-element array) rather
    than a filter: the optimizer pushes filters below projections by inlining
    them, which would evaluate the line parser's regular expressions again
    inside the condition.  A generator keeps the parse evaluated once per line.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def clean_events(classified: DataFrame) -> DataFrame:
    """The clean viewing events: ``file_name, line_no`` and the six event columns."""
    return keep_rows(classified, F.col("outcome") == CLEAN, [F.col(c) for c in CLEAN_COLUMNS])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: rejected lines as stored, with ``reject_reason``."""
    cols = [F.col("file_name"), F.col("line_no"), F.col("line"), F.col("outcome").alias("reject_reason")]
    return keep_rows(classified, F.col("outcome").isin(*REJECT_REASONS), cols)


def clean_views(lines: DataFrame) -> DataFrame:
    """Clean viewing events parsed from view-log lines."""
    return clean_events(classify_lines(lines))


def events_only(lines: DataFrame) -> DataFrame:
    """The six event columns of the clean events (what the engagement summaries group)."""
    return clean_views(lines).select(*EVENT_COLUMNS)
