"""The batch jobs: ETL, output checks, SQL analytics, report and daily run.

Jobs write into fresh run folders under an output root and publish a run only
after all of its outputs are complete, so a failed run leaves the previous
outputs readable.  Library functions take the root as an argument; the
``(spark, data_dir)`` entry points use :func:`viewtally.session.output_root`.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.text import csv_fields, drop_one_trailing_cr, unquote_field
from viewtally.operators import engagement as eng
from viewtally.operators import rankings
from viewtally.operators import summaries as sums
from viewtally.operators.cleaning import (BAD_DURATION, CLEAN, EVENT_COLUMNS, SKIPPED_EMPTY, SKIPPED_FIRST,
                                         TOO_FEW_FIELDS, classify_lines, events_only, first_line_numbers)
from viewtally.operators.joins import broadcast_if_small
from viewtally.operators.silver import read_silver_views, write_silver
from viewtally.plans import inputs
from viewtally.session import new_run_id, output_root, utc_run_timestamp
from viewtally.sources import sinks
from viewtally.sources.log_files import read_log_files
from viewtally.sources.summary_shards import RECORD_COLUMNS, load_summary_folder, load_summary_records

# Summary datasets of the ETL and the folder each is written to.
SUMMARY_FOLDERS = {
    "viewership_summary": "summary",
    "device_summary": "device_summary",
    "user_summary": "top_user",
    "genre_summary": "genre_summary",
}
SUMMARY_DDL = {
    "viewership_summary": "show_id STRING, view_date STRING, total_watch_time BIGINT, total_views BIGINT, "
    "unique_users BIGINT, avg_duration DOUBLE, processed_ts STRING",
    "device_summary": "device_type STRING, total_watch_time BIGINT, total_views BIGINT, unique_users BIGINT",
    "user_summary": "user_id STRING, total_watch_time BIGINT, total_views BIGINT, unique_users BIGINT",
    "genre_summary": "genre STRING, total_watch_time BIGINT, total_views BIGINT, unique_users BIGINT",
}

REPORT_FILE = "analysis_report.txt"


class OutputCheckFailed(RuntimeError):
    """A written summary is missing rows or disagrees with the clean events."""


# ---------------------------------------------------------------- ETL


@dataclass(frozen=True)
class EtlRun:
    """Where one ETL run wrote its outputs, and how its lines were classified."""

    folder: str
    run_id: str
    processed_ts: str
    line_counts: dict = field(default_factory=dict)

    @property
    def silver(self) -> str:
        return f"{self.folder}/silver"

    def summary_path(self, name: str) -> str:
        return f"{self.folder}/{SUMMARY_FOLDERS[name]}"


def summaries_from_events(events: DataFrame, processed_ts: str) -> dict[str, DataFrame]:
    """The four ETL summaries of a set of clean events."""
    return {
        "viewership_summary": eng.viewership_summary(events, processed_ts),
        "device_summary": eng.device_summary(events),
        "user_summary": eng.user_summary(events),
        "genre_summary": eng.genre_summary(events),
    }


def run_view_log_etl(spark: SparkSession, lines: DataFrame, root: str, processed_ts: str | None = None) -> EtlRun:
    """Clean the log, store events and quarantine, write the four summaries as JSON Lines, then publish.

    The lines are parsed once into the stored silver tables; the summaries are
    computed from the stored events (which also cuts the lineage), and the
    run's completion marker is written last.
    """
    run_id = new_run_id()
    run = EtlRun(sinks.run_folder(root, "etl", run_id), run_id, processed_ts or utc_run_timestamp())
    observed = Observation(f"etl_lines_{run_id}")
    outcome = F.col("outcome")
    classified = classify_lines(lines).observe(
        observed,
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(outcome == name, 1)).alias(name)
          for name in (SKIPPED_FIRST, SKIPPED_EMPTY, CLEAN, TOO_FEW_FIELDS, BAD_DURATION)],
    )
    write_silver(classified, run.silver)
    # Line counts by outcome, gathered while silver was written (no extra pass over the log).
    run = replace(run, line_counts=dict(observed.get))
    events = read_silver_views(spark, run.silver).select(*EVENT_COLUMNS)
    # The four summaries are independent jobs over stored silver; submitting them together lets
    # the scheduler overlap their stages instead of leaving cores idle between small jobs.
    writes = [(df, run.summary_path(name), "top_user" if name == "user_summary" else name)
              for name, df in summaries_from_events(events, run.processed_ts).items()]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(sinks.write_json_lines, *w) for w in writes]:
            done.result()
    sinks.mark_complete(spark, run.folder, run_id)
    return run


def latest_etl_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete ETL run under ``root``."""
    return sinks.latest_complete_run(spark, root, "etl")


def read_run_summary(spark: SparkSession, run: EtlRun, name: str) -> DataFrame:
    """One written summary of a run, read back with its schema."""
    return spark.read.schema(SUMMARY_DDL[name]).json(run.summary_path(name))


def view_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL over a data folder's view log; returns the written show-day summary read back."""
    run = run_view_log_etl(spark, inputs.view_log(spark, data_dir), output_root(spark))
    return read_run_summary(spark, run, "viewership_summary")


# ---------------------------------------------------------------- output checks


def output_checks_for_run(spark: SparkSession, run: EtlRun) -> DataFrame:
    """Per written summary: rows, summed views and minutes, and whether they match the stored clean events."""
    expected = read_silver_views(spark, run.silver).agg(
        F.count(F.lit(1)).alias("views"), F.sum("duration_minutes").alias("minutes")
    ).first()
    exp_views, exp_minutes = int(expected["views"]), expected["minutes"]
    parts = [
        read_run_summary(spark, run, name).agg(
            F.lit(name).alias("dataset"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("total_views").alias("total_views"),
            F.sum("total_watch_time").alias("total_watch_time"),
        )
        for name in SUMMARY_FOLDERS
    ]
    checks = reduce(DataFrame.unionByName, parts)
    ok = (F.col("n_rows") > 0) & (F.col("total_views") == F.lit(exp_views)) & F.col("total_watch_time").eqNullSafe(
        F.lit(exp_minutes).cast("bigint")
    )
    return checks.withColumn("ok", ok)


def assert_checks_ok(checks: DataFrame) -> None:
    """Fail when any output check is not ok (the checks table has one row per summary)."""
    bad = [r["dataset"] for r in checks.collect() if not r["ok"]]
    if bad:
        raise OutputCheckFailed(f"Output checks failed for: {', '.join(bad)}")


def output_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, read each written summary back and check it; fails when a check is not ok."""
    run = run_view_log_etl(spark, inputs.view_log(spark, data_dir), output_root(spark))
    checks = output_checks_for_run(spark, run)
    assert_checks_ok(checks)
    return checks


# ---------------------------------------------------------------- SQL analytics


def raw_log_rows(lines: DataFrame) -> DataFrame:
    """The log uncleaned: the first five CSV fields as text (unstripped, null when missing).

    A file's first line is taken as its header and lines empty after one
    trailing CR is removed are left out; nothing is rejected or deduplicated.
    """
    firsts = broadcast_if_small(first_line_numbers(lines))
    body = drop_one_trailing_cr(F.col("line"))
    with_body = lines.join(firsts, "file_name", "left").where(F.col("line_no") != F.coalesce("first_line_no", F.lit(1))).withColumn(
        "body", body
    ).where(F.col("body") != "")
    fields = with_body.withColumn("_f", csv_fields(F.col("body")))
    names = ["user_id", "show_id", "duration_minutes", "device_type", "view_date"]
    return fields.select(
        "file_name", "line_no",
        *[unquote_field(F.try_element_at(F.col("_f"), F.lit(i + 1))).alias(n) for i, n in enumerate(names)],
    )


def publish_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Store ``df`` as Parquet in a fresh ``folder``, publish it as catalog table ``name`` and read it back."""
    df.write.mode("errorifexists").parquet(folder)
    stored = df.sparkSession.read.parquet(folder)
    sinks.point_table(stored, name, folder)
    return stored


@dataclass(frozen=True)
class AnalyticsResult:
    """The two stored results of the analytics step."""

    top_shows: DataFrame
    daily_engagement: DataFrame


def run_sql_analytics(spark: SparkSession, records: DataFrame, lines: DataFrame | None, root: str) -> AnalyticsResult:
    """Publish the show-day records and the raw log as tables, then compute and store both reports in order.

    All tables stay in the session's catalog: ``viewership_summary``, ``raw_logs``, ``top_shows`` and
    ``daily_engagement``.  Without a log (``lines`` is None) an earlier ``raw_logs`` is left as it is.
    """
    folder = sinks.run_folder(root, "tables", new_run_id())
    summary = publish_table(records.select(*RECORD_COLUMNS), "viewership_summary", f"{folder}/viewership_summary")
    if lines is not None:
        publish_table(raw_log_rows(lines), "raw_logs", f"{folder}/raw_logs")
    top_shows = publish_table(rankings.top_shows(summary), "top_shows", f"{folder}/top_shows")
    daily = publish_table(rankings.daily_totals(summary), "daily_engagement", f"{folder}/daily_engagement")
    return AnalyticsResult(top_shows.orderBy(F.desc("total_minutes"), "show_id"), daily.orderBy(F.desc("view_date")))


def summary_sql_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics job over the stored summary shards; returns the top-shows result."""
    records = load_summary_records(inputs.summary_shards(spark, data_dir))
    has_log = sinks.path_exists(spark, inputs.table_path(data_dir, "view_log"))
    lines = inputs.view_log(spark, data_dir) if has_log else None
    return run_sql_analytics(spark, records, lines, output_root(spark)).top_shows


def raw_logs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uncleaned log as table ``raw_logs`` (replacing any earlier one) and return it."""
    folder = sinks.run_folder(output_root(spark), "tables", new_run_id())
    return publish_table(raw_log_rows(inputs.view_log(spark, data_dir)), "raw_logs", f"{folder}/raw_logs")


# ---------------------------------------------------------------- report


def local_now_text() -> str:
    """Local wall-clock time of the caller, as the report prints it."""
    return str(_dt.datetime.now())


def write_report(spark: SparkSession, records: DataFrame, root: str, title: str = sums.DEFAULT_REPORT_TITLE) -> str:
    """Write the six-line platform report into a fresh folder, which it returns.

    Table ``platform_report`` leads to the newest report's file.
    """
    run_id = new_run_id()
    folder = sinks.run_folder(root, "report", run_id)
    lines = sums.report_lines(sums.platform_kpis(records), title, local_now_text())
    sinks.write_text_file(lines, folder, REPORT_FILE)
    sinks.mark_complete(spark, folder, run_id)
    sinks.point_table(spark.read.text(folder), "platform_report", folder, "text")
    return folder


def run_report(spark: SparkSession, records: DataFrame, root: str, title: str = sums.DEFAULT_REPORT_TITLE) -> DataFrame:
    """Store the leaderboard as table ``show_leaderboard``, then write the report; returns the leaderboard's lines."""
    folder = sinks.run_folder(root, "tables", new_run_id())
    leaderboard = publish_table(sums.show_leaderboard(records), "show_leaderboard", f"{folder}/show_leaderboard")
    write_report(spark, records, root, title)
    return leaderboard.orderBy("position")


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """A written report read back as ``line_no, line``; it is far too short to be read in several splits."""
    return spark.read.text(f"{folder}/{REPORT_FILE}").select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), F.col("value").alias("line"))


def summary_report(spark: SparkSession, data_dir: str, title: str = sums.DEFAULT_REPORT_TITLE) -> DataFrame:
    """Reporting job: write the report file from the stored shards; returns the leaderboard lines."""
    records = load_summary_records(inputs.summary_shards(spark, data_dir)).select(*RECORD_COLUMNS)
    return run_report(spark, records, output_root(spark), title)


def report_text(spark: SparkSession, data_dir: str, title: str = sums.DEFAULT_REPORT_TITLE) -> DataFrame:
    """Write the platform report from the stored shards and read its six lines back."""
    records = load_summary_records(inputs.summary_shards(spark, data_dir)).select(*RECORD_COLUMNS)
    return read_report(spark, write_report(spark, records, output_root(spark), title))


# ---------------------------------------------------------------- daily end-to-end run


def run_scheduled_refresh(spark: SparkSession, lines: DataFrame, root: str,
                          title: str = sums.DEFAULT_REPORT_TITLE) -> AnalyticsResult:
    """Input check, ETL, output check, analytics, leaderboard and report.

    Every step stores its result before the next one starts, and the first failing step stops the run.
    """
    if lines.isEmpty():
        raise FileNotFoundError("No view-log input: the log holds no file")
    run = run_view_log_etl(spark, lines, root)
    assert_checks_ok(output_checks_for_run(spark, run))
    records = load_summary_folder(spark, run.summary_path("viewership_summary")).select(*RECORD_COLUMNS)
    result = run_sql_analytics(spark, records, lines, root)
    run_report(spark, records, root, title)
    return result


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily end-to-end run over a data folder; returns top shows over the freshly written summary."""
    return run_scheduled_refresh(spark, inputs.view_log(spark, data_dir), output_root(spark)).top_shows


# ---------------------------------------------------------------- hand-off formats


def summary_json_roundtrip(spark: SparkSession, data_dir: str,
                           processed_ts: str = "2026-01-01T00:00:00.000000") -> DataFrame:
    """Write the show-day summary as JSON Lines shards into a fresh folder and read it back by the loader rules."""
    summary = eng.viewership_summary(
        events_only(inputs.view_log(spark, data_dir)), processed_ts
    )
    run_id = new_run_id()
    folder = sinks.run_folder(output_root(spark), "summary_json_roundtrip", run_id)
    sinks.write_summary_shards(summary, folder, run_id)
    return load_summary_folder(spark, folder).select(*RECORD_COLUMNS)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean events as a headed CSV log, then re-ingest it through the cleaning rules."""
    events = events_only(inputs.view_log(spark, data_dir))
    folder = sinks.run_folder(output_root(spark), "csv_export", new_run_id())
    sinks.write_csv_log(events.drop("genre"), f"{folder}/files")
    return events_only(read_log_files(spark, f"{folder}/files", f"{folder}/lines"))


# ---------------------------------------------------------------- merge into the stored summary


def merge_into_store(spark: SparkSession, source: DataFrame, store: str, earlier: DataFrame) -> DataFrame:
    """Upsert show-day rows into the newest summary in ``store``, which the result replaces as the newest one.

    A store without a complete summary starts from the ``earlier`` records.
    """
    newest = sinks.latest_complete_run(spark, store, "summary")
    target = load_summary_folder(spark, newest) if newest else earlier
    run_id = new_run_id()
    folder = sinks.run_folder(store, "summary", run_id)
    sinks.write_summary_shards(sums.merge_show_days(target, source), folder, run_id)
    sinks.mark_complete(spark, folder, run_id)
    return load_summary_folder(spark, folder).select(*RECORD_COLUMNS)


def show_day_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the log's show-day summary into ``store`` (default: a fresh one that starts from the summary shards)."""
    source = eng.viewership_summary(events_only(inputs.view_log(spark, data_dir)), utc_run_timestamp())
    store = store or sinks.run_folder(output_root(spark), "merged", new_run_id())
    return merge_into_store(spark, source, store, load_summary_records(inputs.summary_shards(spark, data_dir)))


__all__ = [
    "EtlRun", "AnalyticsResult", "OutputCheckFailed", "run_view_log_etl", "view_log_etl", "output_checks",
    "summary_sql_analytics", "raw_logs_table", "summary_report", "report_text", "scheduled_refresh",
    "summary_json_roundtrip", "csv_roundtrip", "show_day_merge",
]
