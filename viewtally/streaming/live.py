"""Continuously updated engagement results over the ingested event stream.

The ingested events and rejects (see :mod:`viewtally.streaming.ingest`) are
read again as file streams and aggregated with Spark's state store, so each
micro-batch costs in proportion to its own rows.  No date is ever closed, so
the aggregations keep every key (no watermark) and run in update mode: each
micro-batch writes only the keys it changed, with their new totals, into
``batch_id=<n>``.  The current result takes every key's row from the newest
complete batch that holds it; ``compact_live_aggregate`` stores that result up
to a batch so later reads scan only the compaction and the batches after it.

Distinct viewers are counted exactly: a second query drops repeated
(key, viewer) pairs with ``dropDuplicates`` and counts what is left.  Two
queries are needed because a streaming query may hold only one aggregation.
The pairs seen are about as many as the events, so state is kept on the
executors' disks, with a fixed share of their memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import export_date
from viewtally.functions.numbers import hours_2dp
from viewtally.operators.engagement import average_duration
from viewtally.operators.rankings import DEFAULT_TOP_N
from viewtally.session import RECOMMENDED_CONF
from viewtally.sources import sinks
from viewtally.streaming.ingest import EVENTS_STREAM_DDL, MAX_FILE_AGE, REJECTS_STREAM_DDL, IngestPaths

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_PROVIDER: RECOMMENDED_CONF[STATE_PROVIDER],
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class LiveAggregate:
    """A keyed, continuously updated count: row metrics plus exact distinct ``distinct_of`` per key."""

    name: str
    keys: tuple[str, ...]
    source: str  # "events" or "rejects"
    metrics: tuple[tuple[str, str], ...]  # (output column, "sum:<col>" or "count")
    distinct_of: str
    distinct_name: str


SHOW_DAY = LiveAggregate("show_day", ("show_id", "view_date"), "events",
                         (("total_watch_time", "sum:duration_minutes"), ("total_views", "count")),
                         "user_id", "unique_users")
DAILY = LiveAggregate("daily", ("view_date",), "events",
                      (("total_minutes", "sum:duration_minutes"), ("total_views", "count")),
                      "user_id", "unique_users")
PER_SHOW = LiveAggregate("per_show", ("show_id",), "events",
                         (("total_minutes", "sum:duration_minutes"), ("total_views", "count")),
                         "user_id", "unique_users")
REJECT_COUNTS = LiveAggregate("rejects", ("export_date", "reject_reason"), "rejects",
                              (("n_lines", "count"),), "file_name", "n_files")


def _stream(spark: SparkSession, paths: IngestPaths, agg: LiveAggregate) -> DataFrame:
    # The ingest may not have written its first batch yet; the stream then starts on an empty folder.
    sinks.make_folder(spark, paths.events if agg.source == "events" else paths.rejects)
    if agg.source == "events":
        return spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(EVENTS_STREAM_DDL).parquet(paths.events)
    rejects = spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(REJECTS_STREAM_DDL).parquet(paths.rejects)
    return rejects.withColumn("export_date", export_date(F.col("file_name")))


def _metric(spec: str) -> Column:
    if spec == "count":
        return F.count(F.lit(1))
    return F.sum(spec.split(":", 1)[1])


def _snapshot_writer(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return handle


def _snapshots(paths: IngestPaths, agg: LiveAggregate, part: str) -> str:
    return f"{paths.output}/live/{agg.name}/{part}"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk: a query copies the session's settings when it starts."""
    before = {key: spark.conf.get(key) for key in STATE_ON_DISK if spark.conf.get(key, None) is not None}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in STATE_ON_DISK:
            if key in before:
                spark.conf.set(key, before[key])
            else:
                spark.conf.unset(key)


def start_live_aggregate(spark: SparkSession, paths: IngestPaths, agg: LiveAggregate, available_now: bool = True):
    """Start the two streaming queries of ``agg`` (row metrics, distinct count); returns both."""
    stream = _stream(spark, paths, agg)
    metrics = stream.groupBy(*agg.keys).agg(*[_metric(spec).alias(name) for name, spec in agg.metrics])
    distinct = (
        stream.dropDuplicates([*agg.keys, agg.distinct_of])
        .groupBy(*agg.keys)
        .agg(F.count(F.lit(1)).alias(agg.distinct_name))
    )
    queries = []
    for part, df in (("metrics", metrics), ("distinct", distinct)):
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(_snapshot_writer(_snapshots(paths, agg, part)))
            .option("checkpointLocation", f"{paths.checkpoint}/live_{agg.name}_{part}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        with _state_on_disk(spark):
            queries.append(writer.start())
    return queries


def run_live_aggregate(spark: SparkSession, paths: IngestPaths, agg: LiveAggregate) -> None:
    """Bring ``agg`` up to date with every ingested row, then return."""
    for q in start_live_aggregate(spark, paths, agg):
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _complete_batches(spark: SparkSession, folder: str, after: int = -1) -> list[str]:
    return [f"{folder}/{name}" for name in sinks.list_names(spark, folder)
            if name.startswith("batch_id=") and int(name.split("=", 1)[1]) > after
            and sinks.path_exists(spark, f"{folder}/{name}/_SUCCESS")]


def _latest_compaction(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    done = [int(n.split("=", 1)[1]) for n in sinks.list_names(spark, f"{folder}/_compacted")
            if n.startswith("upto=") and sinks.path_exists(spark, f"{folder}/_compacted/{n}/_SUCCESS")]
    return (max(done), f"{folder}/_compacted/upto={max(done)}") if done else None


def _current_part(spark: SparkSession, agg: LiveAggregate, folder: str, part: str) -> tuple[DataFrame, int]:
    """Newest totals per key from the latest compaction plus the update batches after it."""
    compacted = _latest_compaction(spark, folder)
    upto = compacted[0] if compacted else -1
    batches = _complete_batches(spark, folder, after=upto)
    frames = []
    if compacted:
        frames.append(spark.read.parquet(compacted[1]))
    if batches:
        frames.append(spark.read.option("basePath", folder).parquet(*batches))
    if not frames:
        return _empty_part(spark, agg, part), upto
    updates = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    values = [c for c in updates.columns if c not in agg.keys and c != "batch_id"]
    # Each key's newest totals: a partial aggregate per key over the update batches.
    latest = F.max_by(F.struct(*values), "batch_id").alias("v")
    newest = max([upto] + [int(b.rsplit("=", 1)[1]) for b in batches])
    return updates.groupBy(*agg.keys).agg(latest).select(*agg.keys, "v.*"), newest


def compact_live_aggregate(spark: SparkSession, paths: IngestPaths, agg: LiveAggregate) -> None:
    """Store each key's current totals as one compaction, so readers skip the batches it covers."""
    for part in ("metrics", "distinct"):
        folder = _snapshots(paths, agg, part)
        current, newest = _current_part(spark, agg, folder, part)
        if newest < 0 or (_latest_compaction(spark, folder) or (-1,))[0] == newest:
            continue
        current.withColumn("batch_id", F.lit(newest)).write.mode("overwrite").parquet(
            f"{folder}/_compacted/upto={newest}")


def _key_type(key: str) -> str:
    return "DATE" if key == "export_date" else "STRING"


def _empty_part(spark: SparkSession, agg: LiveAggregate, part: str) -> DataFrame:
    values = [n for n, _ in agg.metrics] if part == "metrics" else [agg.distinct_name]
    ddl = ", ".join([f"{k} {_key_type(k)}" for k in agg.keys] + [f"{v} BIGINT" for v in values])
    return spark.createDataFrame([], ddl)


def read_live_aggregate(spark: SparkSession, paths: IngestPaths, agg: LiveAggregate) -> DataFrame:
    """The current result of ``agg``: keys, row metrics and the distinct count, joined on the keys."""
    parts = {part: _current_part(spark, agg, _snapshots(paths, agg, part), part)[0]
             for part in ("metrics", "distinct")}
    metrics, distinct = parts["metrics"], parts["distinct"]
    # Both sides hold one row per key; null-safe keys keep rows whose key is null (an undated file).
    cond = [metrics[k].eqNullSafe(distinct[k]) for k in agg.keys]
    joined = metrics.join(distinct, cond, "left")
    return joined.select(*[metrics[k] for k in agg.keys], *[metrics[n] for n, _ in agg.metrics],
                         F.coalesce(distinct[agg.distinct_name], F.lit(0)).alias(agg.distinct_name))


def live_show_day_summary(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Current show-day summary: minutes, views, distinct viewers and average duration."""
    df = read_live_aggregate(spark, paths, SHOW_DAY)
    return df.select("show_id", "view_date", "total_watch_time", "total_views", "unique_users",
                     average_duration(F.col("total_watch_time"), F.col("total_views")).alias("avg_duration"))


def live_daily_engagement(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Current daily views, minutes, hours and distinct viewers."""
    df = read_live_aggregate(spark, paths, DAILY)
    return df.select("view_date", "total_views", "total_minutes", hours_2dp(F.col("total_minutes")).alias("total_hours"),
                     "unique_users")


def live_top_shows(spark: SparkSession, paths: IngestPaths, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Current top ``n`` shows by watch minutes, with true distinct viewers."""
    df = read_live_aggregate(spark, paths, PER_SHOW)
    return (
        df.orderBy(F.col("total_minutes").desc(), F.col("show_id").asc())
        .limit(n)
        .select("show_id", "total_minutes", hours_2dp(F.col("total_minutes")).alias("total_hours"),
                "total_views", "unique_users")
    )


def live_reject_counts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Current rejected lines and files per export date and reason."""
    return read_live_aggregate(spark, paths, REJECT_COUNTS).select(
        "export_date", "reject_reason", "n_lines", "n_files"
    )


def run_all(spark: SparkSession, paths: IngestPaths, aggregates: Sequence[LiveAggregate]) -> None:
    """Bring several live aggregates up to date."""
    for agg in aggregates:
        run_live_aggregate(spark, paths, agg)
