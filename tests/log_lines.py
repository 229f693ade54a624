"""View-log rows built by hand."""

from __future__ import annotations


def lines_df(spark, files: dict[str, list[str]]):
    """View-log rows (file_name, line_no, line) from files given as lists of lines."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
