"""Physical-plan properties and invariants that hold whatever the data."""

from __future__ import annotations

import os

import pytest
from log_lines import lines_df
from pyspark.sql import DataFrameWriter
from viewtally.operators import engagement as eng
from viewtally.operators.cleaning import classify_lines, events_only
from viewtally.operators.silver import OPEN_FILES, write_silver
from viewtally.plans import active_viewers, engagement, inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_without_full_sort(spark, data_root):
    text = plan_text(engagement.top_shows_from_log(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in text
    assert "Sort [" not in text


def test_results_ignore_partitioning(spark, data_root):
    lines = inputs.view_log(spark, f"{data_root}/sf0.001")
    a = sorted(tuple(r) for r in eng.viewership_summary(events_only(lines), "t").collect())
    b = sorted(tuple(r) for r in eng.viewership_summary(events_only(lines.repartition(3, "line")), "t").collect())
    c = sorted(tuple(r) for r in eng.viewership_summary(events_only(lines.coalesce(1)), "t").collect())
    assert a == b == c


def test_broadcast_only_behind_a_size_check(spark):
    from viewtally.operators.joins import broadcast_if_small

    big = spark.range(5000).withColumnRenamed("id", "k")
    assert broadcast_if_small(big, max_rows=1000) is big
    small = broadcast_if_small(spark.range(10).withColumnRenamed("id", "k"), max_rows=1000)
    joined = spark.range(100).withColumnRenamed("id", "k").join(small, "k")
    assert "BroadcastHashJoin" in plan_text(joined) and joined.count() == 10


def assert_shuffled_before_counting(df):
    """The deepest aggregate reads a shuffle, so no task holds the views of a whole input split."""
    steps = [line for line in plan_text(df).splitlines() if "Aggregate(" in line or "Exchange " in line]
    assert "Exchange " in steps[-1], "\n".join(steps)


@pytest.mark.parametrize("summary", [engagement.viewership_summary, engagement.daily_engagement_from_log, engagement.show_reach])
def test_views_are_shuffled_before_viewers_are_counted(spark, data_root, summary):
    assert_shuffled_before_counting(summary(spark, f"{data_root}/sf0.001"))


def test_days_are_shuffled_before_repeated_viewers_are_dropped(spark, data_root):
    assert_shuffled_before_counting(active_viewers.viewers_by_day(inputs.view_log(spark, f"{data_root}/sf0.001")))


def test_views_are_in_bounded_parts_before_grouping_sets(spark, data_root):
    assert_shuffled_before_counting(engagement.engagement_grouping_sets(spark, f"{data_root}/sf0.001"))


def test_views_are_in_bounded_parts_before_rollup(spark, data_root):
    assert_shuffled_before_counting(engagement.daily_show_rollup(spark, f"{data_root}/sf0.001"))


def test_clean_events_and_rejects_are_written_without_a_sort(spark, monkeypatch, tmp_path):
    during = []
    spark.conf.set(OPEN_FILES, "0")
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, path: during.append(spark.conf.get(OPEN_FILES)))
    write_silver(classify_lines(lines_df(spark, {"f.csv": ["h", "U1,S1,1,TV,2026-01-01"]})), f"{tmp_path}/silver")
    assert int(during[0]) > 0
    assert spark.conf.get(OPEN_FILES) == "0"
