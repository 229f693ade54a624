"""Daily, weekly and monthly viewers from stored days, with files that arrive late."""

from __future__ import annotations

import datetime as dt

from log_lines import lines_df

from viewtally.plans import active_viewers as av


def exports(*files):
    """One made-up export per list of (user, device, day of January)."""
    return {f"f{i}.csv": ["header", *[f"{u},S1,10,{device},2026-01-{day:02d}" for u, device, day in rows]] for i, rows in enumerate(files)}


def counts(spark, store):
    return {(r["view_date"].day if r["view_date"].month == 1 else r["view_date"], r["device_type"]): tuple(r)[2:] for r in av.active_viewers(spark, store).collect()}


def test_late_files_only_add_to_their_days(spark, tmp_path):
    on_time = [("U1", "TV", 1), ("U1", "Mobile", 1), ("", "TV", 2), ("U1", "TV", 9), ("U1", "TV", 9)]
    late = [("U2", "TV", 1), ("U1", "TV", 1), ("U3", "TV", 8), ("U3", "TV", 31)]
    files = exports(on_time, late, [("U4", "TV", 99)])
    one, other = f"{tmp_path}/one", f"{tmp_path}/other"
    av.ingest_audience(spark, lines_df(spark, {"f0.csv": files["f0.csv"], "f2.csv": files["f2.csv"]}), one)
    assert counts(spark, one)[9, None] == (1, 1, 2)
    av.ingest_audience(spark, lines_df(spark, files), one)
    found = counts(spark, one)
    assert found[1, None] == (2, 2, 2) and found[1, "TV"] == (2, 2, 2) and found[1, "Mobile"] == (1, 1, 1)
    assert found[8, None] == (1, 2, 4)  # U3; with the empty id of the 2nd; with U1 and U2 of the 1st
    assert found[9, "TV"] == (1, 2, 4) and found[7, "TV"] == (0, 3, 3)
    assert found[28, "Mobile"] == (0, 0, 1) and (29, "Mobile") not in found and found[31, "TV"] == (1, 1, 2)
    assert max(d for d, _ in found) == 31
    # Any order of arrival gives the same, and files that were stored before are skipped.
    for name in ("f1.csv", "f0.csv", "f1.csv"):
        av.ingest_audience(spark, lines_df(spark, {name: files[name]}), other)
    assert counts(spark, other) == found


def test_new_store_without_views(spark, tmp_path):
    av.ingest_audience(spark, lines_df(spark, {"a.csv": ["header"]}), f"{tmp_path}/store")
    assert av.active_viewers(spark, f"{tmp_path}/store").count() == 0


def test_viewers_beyond_one_bitmap(spark, tmp_path):
    users = spark.range(70_000).selectExpr("'a.csv' AS file_name", "id + 2 AS line_no", "concat('U', id, ',S,1,TV,2026-01-05') AS line")
    av.ingest_audience(spark, users.union(lines_df(spark, {"a.csv": ["header"]})), f"{tmp_path}/store")
    day = av.active_viewers(spark, f"{tmp_path}/store").where("device_type IS NULL").collect()
    assert [tuple(r) for r in day] == [(dt.date(2026, 1, 5), None, 70_000, 70_000, 70_000)]
