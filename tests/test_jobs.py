"""Batch jobs: summary loading rules and failures, ETL publishing, refresh laws and reach estimates."""

from __future__ import annotations

import json
import os

import pytest
from log_lines import lines_df
from pyspark.sql import functions as F

from viewtally.operators import engagement as eng
from viewtally.operators import reach
from viewtally.operators.cleaning import events_only
from viewtally.plans import inputs, jobs
from viewtally.sources import sinks
from viewtally.sources.summary_shards import EmptySummary, NoSummaryShards, load_summary_folder, load_summary_records

SHARD_DDL = "file_name STRING, line_no BIGINT, line STRING"


def shard_lines(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SHARD_DDL)


def record(show, day, minutes, views, users=None, ts="2026-01-02T00:00:00.000000"):
    rec = {"show_id": show, "view_date": day, "total_watch_time": minutes, "total_views": views,
           "avg_duration": round(minutes / views, 2), "processed_ts": ts}
    if users is not None:
        rec["unique_users"] = users
    return json.dumps(rec)


def test_shard_load_reads_only_shards_and_skips_blanks(spark):
    files = {
        "viewership_summary-000001-00000-of-00002.json": [record("S1", "2026-01-01", 10, 2, 1), "  ", ""],
        "viewership_summary-000001-00001-of-00002.json": [record("S2", "2026-01-01", 5, 1)],
        "viewership_summary-000002-00000-of-00001.json.tmp": [record("S9", "2026-01-01", 99, 9, 9)],
        "backup_viewership_summary-000001-00000-of-00002.json": [record("S8", "2026-01-01", 99, 9, 9)],
    }
    got = sorted((r.show_id, r.unique_users) for r in load_summary_records(shard_lines(spark, files)).collect())
    assert got == [("S1", 1), ("S2", None)]


def test_shard_load_failures(spark):
    with pytest.raises(NoSummaryShards):
        load_summary_records(shard_lines(spark, {"backup_viewership_summary-1.json": [record("S", "d", 1, 1)]}))
    with pytest.raises(EmptySummary):
        load_summary_records(shard_lines(spark, {"viewership_summary-1.json": ["", "   "]}))
    # A truncated record, made up for the test.
    with pytest.raises(Exception):
        load_summary_records(shard_lines(spark, {"viewership_summary-1.json": ['{"show_id": "S1", "view']}))


@pytest.mark.parametrize("line", ["{'show_id': 'S1'}", '{"show_id": "S1"} trailing', '{"show_id": "S1", "view'])
def test_folders_reject_the_lines_that_tables_reject(spark, tmp_path, line):
    # Invalid records, made up for the test.
    (tmp_path / "viewership_summary-1.json").write_text(f'{record("S2", "2026-01-01", 5, 1)}\n\n{line}\n')
    with pytest.raises(Exception):
        load_summary_folder(spark, str(tmp_path)).collect()
    with pytest.raises(Exception):
        load_summary_records(shard_lines(spark, {"viewership_summary-1.json": [line]})).collect()


def test_summary_folder_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(
        [("Sé中", "2026-01-01", 10, 3, None, 3.33, "2026-01-01T00:00:00.000000")],
        "show_id STRING, view_date STRING, total_watch_time BIGINT, total_views BIGINT, unique_users BIGINT, "
        "avg_duration DOUBLE, processed_ts STRING")
    folder = f"{scratch}/roundtrip-{os.getpid()}"
    sinks.write_summary_shards(df, folder, "run1")
    assert all(n.startswith("viewership_summary-") for n in os.listdir(folder) if n.endswith(".json"))
    back = load_summary_folder(spark, folder).drop("file_name").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]
    with pytest.raises(NoSummaryShards):
        load_summary_folder(spark, f"{scratch}/does-not-exist")


LOG = {
    "view_log_2026-01-02_0000.csv": ["user_id,show_id,duration_minutes,device_type,view_date",
                                     "U1,S1,10,TV,2026-01-02", "U2,S1,20,TV,2026-01-01", "U1,S2,x,TV,2026-01-02"],
    "view_log_2026-01-03_0000.csv": ["user_id,show_id,duration_minutes,device_type,view_date",
                                     "U1,S1,5,TV,2026-01-03", "U3,S1,7,TV,2026-01-01", "U3,S2,1,TV,bad-date"],
    "view_log_2026-01-03_0000_resent.csv": ["user_id,show_id,duration_minutes,device_type,view_date",
                                            "U1,S1,5,TV,2026-01-03"],
}


def _show_days(df):
    return sorted((r.show_id, r.view_date, r.total_watch_time, r.total_views, r.unique_users) for r in df.collect())


def test_etl_writes_four_summaries_and_checks_them(spark, scratch):
    lines = lines_df(spark, LOG)
    root = f"{scratch}/etl-{os.getpid()}"
    run = jobs.run_view_log_etl(spark, lines, root)
    checks = {r.dataset: r for r in jobs.output_checks_for_run(spark, run).collect()}
    assert set(checks) == set(jobs.SUMMARY_FOLDERS) and all(r.ok for r in checks.values())
    assert checks["viewership_summary"].total_views == 6
    assert sinks.latest_complete_run(spark, root, "etl") == run.folder
    second = jobs.run_view_log_etl(spark, lines, root)
    assert sinks.latest_complete_run(spark, root, "etl") == second.folder
    a = _show_days(jobs.read_run_summary(spark, run, "viewership_summary"))
    assert a == _show_days(jobs.read_run_summary(spark, second, "viewership_summary"))
    summary_files = os.listdir(run.summary_path("viewership_summary"))
    assert any(n.startswith("viewership_summary-") and n.endswith(".json") for n in summary_files)


def test_etl_counts_lines_while_writing(spark, scratch):
    run = jobs.run_view_log_etl(spark, lines_df(spark, LOG), f"{scratch}/etl-obs-{os.getpid()}")
    assert run.line_counts == {"lines": 10, "first_line": 3, "empty": 0, "clean": 6, "too_few_fields": 0,
                               "bad_duration": 1}


def test_failed_run_leaves_previous_summaries(spark, scratch):
    root = f"{scratch}/etl-fail-{os.getpid()}"
    good = jobs.run_view_log_etl(spark, lines_df(spark, LOG), root)
    broken = spark.createDataFrame([("f.csv", 1, "x")], "file_name STRING, line_no BIGINT, line STRING").withColumn(
        "line_no", F.raise_error(F.lit("lost the input")).cast("bigint"))
    with pytest.raises(Exception):
        jobs.run_view_log_etl(spark, broken, root)
    assert sinks.latest_complete_run(spark, root, "etl") == good.folder


def _lose_executors(*args, **kwargs):
    raise OSError("lost the executors")


def test_reach_estimates_within_bounds(spark, data_root):
    ev = events_only(inputs.view_log(spark, f"{data_root}/sf0.01"))
    exact = {r.show_id: r.n for r in ev.groupBy("show_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.show_id: r.approx_viewers for r in reach.show_reach_approx(ev).collect()}
    errors = [abs(approx[s] - n) / max(n, 1) for s, n in exact.items()]
    assert all(abs(approx[s] - n) <= max(2, 0.10 * n) for s, n in exact.items())
    assert sum(abs(approx[s] - n) <= max(1, 0.05 * n) for s, n in exact.items()) >= 0.99 * len(exact)
    assert max(errors) < 0.1

    daily = reach.daily_viewer_sketches(ev)
    weekly = {(r.show_id, r.week_start): r.approx_viewers for r in reach.weekly_reach_from_sketches(daily).collect()}
    dated = ev.withColumn("d", F.try_to_date("view_date", "yyyy-MM-dd")).where(
        F.col("view_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.col("d").isNotNull())
    wk = dated.groupBy("show_id", F.next_day(F.date_sub("d", 7), "Mon").alias("w")).agg(
        F.count_distinct("user_id").alias("n")).collect()
    assert len(wk) == len(weekly)
    assert all(abs(weekly[(r.show_id, r.w)] - r.n) <= max(2, 0.10 * r.n) for r in wk)

    rolling = {r.view_date: r for r in reach.rolling_viewers_from_sketches(reach.daily_viewer_sketches(ev, keys=())).collect()}
    days = sorted(rolling)
    assert days == [days[0] + (days[1] - days[0]) * i for i in range(len(days))]
    exact_daily = {r.d: r.n for r in dated.groupBy("d").agg(F.count_distinct("user_id").alias("n")).collect()}
    exact_week = {r.t: r.n for r in dated.select(F.explode(F.sequence("d", F.date_add("d", 6))).alias("t"), "user_id")
                  .groupBy("t").agg(F.count_distinct("user_id").alias("n")).collect()}
    for day, r in rolling.items():
        for est, n in ((r.daily_viewers, exact_daily.get(day, 0)), (r.weekly_viewers, exact_week.get(day, 0))):
            assert est == 0 if n == 0 else abs(est - n) <= max(2, 0.06 * n)


def test_weekly_reach_from_stored_states(spark, scratch, data_root):
    ev = events_only(inputs.view_log(spark, f"{data_root}/sf0.001"))
    folder = f"{scratch}/sketches-{os.getpid()}"
    reach.store_daily_sketches(reach.daily_viewer_sketches(ev), folder)
    stored = reach.weekly_reach_from_sketches(reach.read_daily_sketches(spark, folder))
    direct = reach.weekly_reach_from_sketches(reach.daily_viewer_sketches(ev))
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in direct.collect())


RECORD_DDL = ("show_id STRING, view_date STRING, total_watch_time BIGINT, total_views BIGINT, unique_users BIGINT, "
              "avg_duration DOUBLE, processed_ts STRING")


def test_report_file_lines(spark, scratch):
    records = spark.createDataFrame([
        ("S1", "2026-01-01", 45, 3, 2, 15.0, "t"),
        ("S2", "2026-01-01", 15, 1, None, 15.0, "t"),
        ("S1", "2026-01-02", 30, 2, 2, 15.0, "t"),
    ], RECORD_DDL)
    folder = jobs.write_report(spark, records, f"{scratch}/report-{os.getpid()}", title="Weekly report")
    lines = [tuple(r) for r in jobs.read_report(spark, folder).orderBy("line_no").collect()]
    assert [n for n, _ in lines] == [1, 2, 3, 4, 5, 6]
    text = [t for _, t in lines]
    assert text[0] == "Weekly report" and text[1] == "=" * 80 and text[2].startswith("Generated: 20")
    # 90 minutes is 1.5 hours; 15 minutes alone would be 0.25, which rounds half to even to 0.2.
    assert text[3:] == ["", "Total Watch Time: 1.5 hrs", "Active Shows: 2"]
    one = spark.createDataFrame([("S9", "2026-01-01", 15, 1, 1, 15.0, "t")], RECORD_DDL)
    folder = jobs.write_report(spark, one, f"{scratch}/report-one-{os.getpid()}")
    assert jobs.read_report(spark, folder).where("line_no = 5").first().line == "Total Watch Time: 0.2 hrs"


def test_analytics_without_raw_log_keeps_earlier_raw_table(spark, scratch):
    records = spark.createDataFrame([("S1", "2026-01-01", 120, 4, 3, 30.0, "t")], RECORD_DDL)
    jobs.run_sql_analytics(spark, records, lines_df(spark, LOG), f"{scratch}/sql-{os.getpid()}")
    before = spark.table("raw_logs").count()
    result = jobs.run_sql_analytics(spark, records, None, f"{scratch}/sql-{os.getpid()}")
    assert [tuple(r) for r in result.top_shows.collect()] == [("S1", 120, 2.0, 4, 3)]
    assert [tuple(r) for r in result.daily_engagement.collect()] == [("2026-01-01", 4, 120, 2.0)]
    assert spark.table("raw_logs").count() == before == 7


def test_reach_estimates_ignore_partitioning(spark, data_root):
    ev = events_only(inputs.view_log(spark, f"{data_root}/sf0.001"))
    shuffled = ev.repartition(5, "user_id").sortWithinPartitions(F.col("duration_minutes").desc())
    for df in (reach.show_reach_approx, lambda e: reach.weekly_reach_from_sketches(reach.daily_viewer_sketches(e))):
        assert sorted(tuple(r) for r in df(ev).collect()) == sorted(tuple(r) for r in df(shuffled.coalesce(1)).collect())
        assert sorted(tuple(r) for r in df(ev).collect()) == sorted(tuple(r) for r in df(shuffled).collect())
    weekly = {(r.show_id, r.week_start): r.total_views
              for r in reach.weekly_reach_from_sketches(reach.daily_viewer_sketches(ev)).collect()}
    dated = ev.where(F.col("view_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")).withColumn(
        "d", F.try_to_date("view_date", "yyyy-MM-dd")).where(F.col("d").isNotNull())
    exact = {(r.show_id, r.w): r.n for r in dated.groupBy(
        "show_id", F.next_day(F.date_sub("d", 7), "Mon").alias("w")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert weekly == exact


def test_daily_run_stops_at_the_first_failing_step(spark, scratch, monkeypatch):
    root = f"{scratch}/stopped-{os.getpid()}"
    lines = lines_df(spark, {"a.csv": ["h", "U1,S1,10,TV,2026-01-01"]})
    with pytest.raises(FileNotFoundError):
        jobs.run_scheduled_refresh(spark, lines.where("false"), root)
    assert sinks.list_names(spark, root) == []
    # Fewer minutes are stored in the device summary than were watched.
    monkeypatch.setattr(jobs.eng, "device_summary", lambda events: eng.engagement(events.limit(0), ["device_type"]))
    with pytest.raises(jobs.OutputCheckFailed, match="device_summary"):
        jobs.run_scheduled_refresh(spark, lines, root)
    assert sinks.list_names(spark, root) == ["etl"]


def test_merges_build_on_the_stored_summary(spark, scratch):
    store = f"{scratch}/merges-{os.getpid()}"
    row = lambda show, minutes: spark.createDataFrame([(show, "2026-01-01", minutes, 1, 1, float(minutes), "t")], RECORD_DDL)
    jobs.merge_into_store(spark, row("S2", 2), store, earlier=row("S1", 1))
    merged = jobs.merge_into_store(spark, row("S3", 3), store, earlier=row("S9", 9))
    assert sorted(r.show_id for r in merged.collect()) == ["S1", "S2", "S3"]


def test_retention_leaves_out_unfinished_dates(spark):
    from viewtally.operators.loyalty import viewer_retention

    events = spark.createDataFrame([("U1", "2026-01-01"), ("U2", "2026-01-01"), ("U1", "2026-01-03"), ("U2", "2026-01-09")],
                                   "user_id STRING, view_date STRING")
    assert [(str(r.view_date), r.viewers, r.returning_viewers) for r in viewer_retention(events).collect()] == [("2026-01-01", 2, 1)]


def test_completion_buckets_meet_at_their_bounds(spark):
    from viewtally.operators.loyalty import show_completion

    views = [("S1", m) for m in (4, 5, 10, 10, 20, 21)] + [("S2", 1), ("S2", 4)] + [("S3", -6)]
    rows = show_completion(spark.createDataFrame(views, "show_id STRING, duration_minutes BIGINT")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("S1", "below_median", 10.0, 1), ("S1", "over_double", 10.0, 1), ("S1", "under_half", 10.0, 1), ("S1", "up_to_double", 10.0, 3),
        ("S2", "under_half", 2.5, 1), ("S2", "up_to_double", 2.5, 1),
        ("S3", "under_half", -6.0, 1),  # -6 is below -3
    ]
