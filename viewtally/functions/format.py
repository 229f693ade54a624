"""Report formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.functions.numbers import fixed_text

# Layout of one leaderboard line: show id left-aligned in 6, hours right-aligned
# in 8, views in 6 and users in 5 (with thousands separators), average in 5.
LEADERBOARD_LINE = "%-6s | %8s hrs | %6s views | %5s users | Avg %5s min"


def leaderboard_line(show_id: Column, watch_minutes: Column, views: Column, users: Column, avg: Column) -> Column:
    """One formatted leaderboard line; a missing user count prints as ``-``."""
    return F.format_string(
        LEADERBOARD_LINE,
        show_id,
        fixed_text(watch_minutes / F.lit(60.0), 1),
        F.format_number(views, 0),
        F.coalesce(F.format_number(users, 0), F.lit("-")),
        F.coalesce(fixed_text(avg, 1), F.lit("-")),
    )
