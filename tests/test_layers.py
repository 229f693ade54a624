"""The stored layers: what they hold, how changes to them are noticed, and how viewers are erased."""

from __future__ import annotations

import glob

import pytest
from log_lines import lines_df
from pyspark.sql import functions as F

from viewtally.plans import layers

# Made-up exports: U7 is named as a viewer, in a reject, in a headerless file's first line, and inside longer ids.
LOG = {
    "a.csv": ["header", "U7,S1,10,TV,2026-01-05", "U1,S1,20,TV,2026-01-05", "u7 cut off", "XU7,S1,1,TV,2026-01-05", "U77,S2,2,TV,2026-01-05"],
    "b.csv": ["U7,S1,5,TV,2026-01-05", "U2,S1,7,TV,2026-01-06", "U3,S2,x,TV,2026-01-06", "U3,S2,3,TV,2026-01-06,by u7"],
    "c.csv": ["header", "U4,S9,4,TV,2026-01-07"],
}


def snapshot(spark, store):
    return {t: sorted(map(str, layers.read_layer(spark, store, t).collect())) for t in layers.TABLES}


def stored_bytes(store):
    return b"".join(open(f, "rb").read() for f in glob.glob(f"{store}/**/*.parquet", recursive=True))


@pytest.fixture
def store(spark, tmp_path):
    # One data file per log file, without compression, so that tests can look for text in the files.
    session_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
    layers.build_layers(spark, lines_df(spark, LOG).repartitionByRange(3, "file_name"), f"{tmp_path}/store", "run 1")
    yield f"{tmp_path}/store"
    spark.conf.set("spark.sql.parquet.compression.codec", session_codec)


def test_catalog_tables_hold_their_own_columns(spark, store):
    later = spark.newSession()
    assert later.table("silver_views").count() == 7 and "line" not in later.table("silver_views").columns
    assert later.table("silver_rejects").columns == ["file_name", "line_no", "line", "reject_reason"]
    assert later.table("silver_rejects").count() == 2 and later.table("gold_user_summary").count() == 7


def test_erased_viewer_leaves_every_layer(spark, store):
    before = snapshot(spark, store)
    untouched = [f for f in glob.glob(f"{store}/bronze/**/*.parquet", recursive=True) if b"U4,S9" in open(f, "rb").read()]
    erased = (b"U7,S1,10", b"u7 cut off", b"U7,S1,5", b"by u7")
    assert all(text in stored_bytes(store) for text in erased)
    result = layers.erase_viewers(spark, store, ["U7"], "run 2")
    assert result.version and result.left_behind == []
    lines = {(r["file_name"], r["line_no"]) for r in layers.read_layer(spark, store, "bronze_view_lines").collect()}
    assert lines == {("a.csv", 1), ("a.csv", 3), ("a.csv", 5), ("a.csv", 6), ("b.csv", 2), ("b.csv", 3), ("c.csv", 1), ("c.csv", 2)}
    # b.csv's second line stays an event although it is the first one left.
    assert sorted(r["user_id"] for r in layers.read_layer(spark, store, "silver_views").collect()) == ["U1", "U2", "U4", "U77", "XU7"]
    assert [r["line"] for r in layers.read_layer(spark, store, "silver_rejects").collect()] == ["U3,S2,x,TV,2026-01-06"]
    days = {(r["show_id"], r["view_date"]): (r["total_watch_time"], r["unique_users"]) for r in spark.table("gold_viewership_summary").collect()}
    assert days == {("S1", "2026-01-05"): (21, 2), ("S2", "2026-01-05"): (2, 1), ("S1", "2026-01-06"): (7, 1), ("S9", "2026-01-07"): (4, 1)}
    left = stored_bytes(store)
    assert not any(text in left for text in erased) and untouched and all(glob.glob(f) for f in untouched)
    assert all(r["ok"] for r in layers.check_contents(spark, store).collect())
    after = snapshot(spark, store)
    assert after != before and layers.erase_viewers(spark, store, ["u7"]).version is None and snapshot(spark, store) == after


def test_failed_erasure_changes_no_table(spark, store, monkeypatch):
    before = snapshot(spark, store)
    with monkeypatch.context() as patch:
        patch.setattr(layers, "_publish", lambda *a: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            layers.erase_viewers(spark, store, ["U7"])
    assert snapshot(spark, store) == before and all(r["ok"] for r in layers.check_contents(spark, store).collect())
    assert layers.erase_viewers(spark, store, ["U7"]).version


def test_files_of_earlier_processes_are_left_to_the_operator(spark, store, monkeypatch):
    monkeypatch.setattr(layers, "_own_versions", set())
    result = layers.erase_viewers(spark, store, ["U7"])
    assert len(result.left_behind) == 4 + 4 + 1 and "U7" not in {r["user_id"] for r in spark.table("silver_views").collect()}


def test_ids_are_matched_as_whole_words(spark):
    texts = ["U7", "a,u7,b", "xU7", "U77", "éU7é", '"U7"', "A.B!", "A.B", "xA.B", "AxB", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "line STRING")
    found = [r["line"] for r in df.where(layers.names_any(F.col("line"), ["U7", "a.b"])).collect()]
    assert found == ["U7", "a,u7,b", "éU7é", '"U7"', "A.B!", "A.B"]
    with pytest.raises(ValueError):
        layers.names_any(F.col("line"), ["U7", ""])


def test_content_tells_nulls_swaps_and_repeats_apart(spark):
    ddl = "a STRING, b STRING"
    tables = [[("x", None), ("y", "1")], [(None, "x"), ("y", "1")], [("x", ""), ("y", "1")], [("x", "1"), ("y", None)],
              [("x", None), ("y", "1"), ("y", "1")], [("x", None), ("x", None)], []]
    found = [tuple(spark.createDataFrame(rows, ddl).agg(*layers.content(("a", "b"))).first()) for rows in tables]
    assert len(set(found)) == len(tables)
    assert tuple(spark.createDataFrame(tables[0][::-1], ddl).repartition(2).agg(*layers.content(("a", "b"))).first()) == found[0]


def test_erased_lines_are_found_without_shuffling_the_events(spark):
    numbers = [0, 1, 4095, 4096, 4097, 32768, 40960]
    rows = spark.createDataFrame([(f, n) for f in ("a.csv", "b.csv") for n in numbers], "file_name STRING, line_no BIGINT")
    erased = {("a.csv", 4095), ("a.csv", 4096), ("b.csv", 40960)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = layers._mark_lines(rows, layers._line_blocks(spark.createDataFrame([*erased, ("a.csv", 4095)], rows.schema)))
        assert {tuple(r) for r in marked.where("gone").select("file_name", "line_no").collect()} == erased and marked.count() == len(numbers) * 2
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_many_ids_are_matched_like_few(spark):
    df = spark.createDataFrame([("u7,S1",), ("U77,S1",), ("é-U12é",)], "line STRING")
    named = layers.names_any(F.col("line"), ["U7", "U12", *[f"X{i}" for i in range(layers.FEW_IDS)]])
    assert [r["line"] for r in df.where(named).collect()] == ["u7,S1", "é-U12é"]
