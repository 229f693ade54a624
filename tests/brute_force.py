"""Plain-Python versions of the cleaning rules, used as an independent check.

They read lines one at a time with the standard ``csv`` module and Python's own
``str.strip`` / ``float`` / ``int``, so they share no code with the Spark jobs.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict

BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1


def parse_line(body: str):
    """Outcome of one non-first, non-empty line body: ``('clean', fields)`` or ``(reason, None)``."""
    row = next(csv.reader(io.StringIO(body, newline="")), [""])
    if len(row) < 5:
        return "too_few_fields", None
    dur_text = row[2].strip()
    try:
        value = int(float(dur_text))
    except (ValueError, OverflowError):
        return "bad_duration", None
    if not BIGINT_MIN <= value <= BIGINT_MAX:
        return "bad_duration", None
    return "clean", (row[0].strip(), row[1].strip(), value, row[3].strip(), row[4].strip(), "Unknown")


def classify(rows):
    """``rows`` of (file_name, line_no, line) -> dict (file_name, line_no) -> (outcome, fields)."""
    first = {}
    for f, n, _ in rows:
        first[f] = min(n, first.get(f, n))
    out = {}
    for f, n, line in rows:
        body = line[:-1] if line.endswith("\r") else line
        if n == first[f]:
            out[(f, n)] = ("first_line", None)
        elif body == "":
            out[(f, n)] = ("empty", None)
        else:
            out[(f, n)] = parse_line(body)
    return out


def engagement(events, key):
    """Minutes, views and distinct users per key over event tuples."""
    acc = defaultdict(lambda: [0, 0, set()])
    for e in events:
        a = acc[key(e)]
        a[0] += e[2]
        a[1] += 1
        a[2].add(e[0])
    return {k: (v[0], v[1], len(v[2])) for k, v in acc.items()}
