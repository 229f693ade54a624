"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

import compare
from viewtally.plans import  engagement, jobs, layers
from viewtally.plans.duckdb_sql import ORACLE_SQL, ORDERED_QUERIES

QUERIES = {
    "raw_logs_table": jobs.raw_logs_table,
    "output_checks": jobs.output_checks,
    "summary_sql_analytics": jobs.summary_sql_analytics,
    "summary_report": jobs.summary_report,
    "scheduled_refresh": jobs.scheduled_refresh,
    "medallion_build": layers.medallion_build,
    "summary_json_roundtrip": jobs.summary_json_roundtrip,
    "csv_roundtrip": jobs.csv_roundtrip,
    "device_summary": engagement.device_summary,
    "user_summary": engagement.user_summary,
    "genre_summary": engagement.genre_summary,
    "engagement_grouping_sets": engagement.engagement_grouping_sets,
    "device_day_summary": engagement.device_day_summary,
    "show_device_summary": engagement.show_device_summary,
    "daily_show_rollup": engagement.daily_show_rollup,
    "daily_engagement_from_log": engagement.daily_engagement_from_log,
    "show_reach": engagement.show_reach,
    "top_users": engagement.top_users,
    "top_shows_from_log": engagement.top_shows_from_log,
    "top_shows_per_day": engagement.top_shows_per_day,
    "viewer_retention": engagement.viewer_retention,
    "device_switching": engagement.device_switching,
    "show_completion": engagement.show_completion,
}

# The core of the cleaning and the main summary are also checked on the mid-size tables.
LARGER = [ "device_summary", "top_shows_from_log", "viewer_retention"]


def _check(spark, data_dir, name):
    cols, expected = compare.duckdb_rows(data_dir, ORACLE_SQL[name])
    df = QUERIES[name](spark, data_dir)
    assert df.columns == cols
    problem = compare.diff([tuple(r) for r in df.collect()], expected, name in ORDERED_QUERIES)
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_small(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", LARGER)
def test_odd_rows(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)


@pytest.mark.parametrize("name", LARGER)
def test_mid_size(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.01", name)


@pytest.mark.parametrize("name", ["viewership_summary", "view_log_etl", "show_day_merge"])
def test_run_stamped_queries(spark, data_root, name):
    from viewtally.plans.duckdb_sql import SHOW_DAY_MERGE_ROWS, SHOW_DAY_SUMMARY_NO_TS

    data_dir = f"{data_root}/sf0.001"
    fn = {"viewership_summary": engagement.viewership_summary, "view_log_etl": jobs.view_log_etl,
          "show_day_merge": jobs.show_day_merge}[name]
    sql = SHOW_DAY_MERGE_ROWS if name == "show_day_merge" else SHOW_DAY_SUMMARY_NO_TS
    _, expected = compare.duckdb_rows(data_dir, sql)
    df = fn(spark, data_dir)
    assert df.columns[-1] == "processed_ts"
    problem = compare.diff([tuple(r)[:6] for r in df.collect()], expected, False)
    assert problem is None, problem
