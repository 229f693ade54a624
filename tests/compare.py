"""Helpers to compare Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("view_log", "summary_shards", "shows")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the data folder's tables registered as views; returns columns and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(value):
    """A comparable form of one value: floats rounded, dates and times as text."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normal_rows(rows) -> list[tuple]:
    return [tuple(normal(v) for v in r) for r in rows]


def diff(spark_rows, duck_rows, ordered: bool) -> str | None:
    """None when equal, else a short description of the first differences."""
    a, b = normal_rows(spark_rows), normal_rows(duck_rows)
    if ordered:
        if a == b:
            return None
        bad = [(i, x, y) for i, (x, y) in enumerate(zip(a, b)) if x != y][:3]
        return f"ordered rows differ (spark {len(a)}, duckdb {len(b)}): {bad}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
