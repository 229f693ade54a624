"""The corpus pipeline over a small folder with odd rows."""

from __future__ import annotations

import corpus_pipeline

LINE = " ".join(f"word{i}" for i in range(25))
ITEM = "Seven quiet ships sailed from the northern harbour before the first morning light reached the old stone bridge"


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    clean = [" ".join(f"{w}{i}" for w in ("tree", "lake", "road", "hill", "farm")) + f" number{i} stands alone" for i in range(12)]
    texts = clean + [f"first {LINE}\n{LINE}", f"{LINE}", clean[0] + "", f"they say {ITEM} and so on", None, ""]
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in enumerate(texts)] + [(3, clean[3], "en", "again", 1)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (None, 1, 1), (99, 0, None)], "doc_id LONG, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id LONG, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    kept = [r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()]
    # Document 13 repeats a line of 12, 14 is a copy, 15 holds the item, and of the two empty texts one stays.
    assert sorted(kept) == [*range(13), 16]
