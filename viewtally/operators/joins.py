"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension-like side may have to be broadcast.  Rows
# here are narrow (an id and a few short strings, under 100 bytes), so a
# million rows stay well under the memory a broadcast may take on an executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Sides up to this size are fetched once and broadcast as a local table, which
# saves computing them a second time; larger ones are broadcast by Spark itself.
LOCAL_ROWS = 20_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to a shuffle join.

    A small side of up to ``LOCAL_ROWS`` rows is fetched once and broadcast as
    it is (the same trip through the driver a broadcast join makes anyway);
    a larger one is counted and broadcast by Spark if it has at most
    ``max_rows`` rows.  The large side of the join is then never shuffled.
    Beyond the bound the original plan is returned for a sort-merge join,
    which adaptive execution splits if skewed.
    """
    local = min(LOCAL_ROWS, max_rows)
    rows = df.limit(local + 1).collect()
    if len(rows) <= local:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
