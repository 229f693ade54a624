"""Importance resampling against a plain version over all rows at once."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

from viewtally.llm import queries, resampling


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_sample(documents, target):
    corpus, aim = [0] * 10000, [0] * 10000
    for counts, texts in ((corpus, [t for _, t in documents]), (aim, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 10000) / ((s + 1) * (sum(aim) + 10000)))) for s, t in zip(corpus, aim)]
    rows = []
    for doc_id, text in documents:
        n_words, buckets = features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(buckets), weight, score, n_words))
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {r[0]: i for i, r in enumerate(fit[:25 * len(fit) // 100], 1)}
    return sorted(((*r[:4], rank.get(r[0])) for r in rows), key=str)


def test_sample_matches_the_plain_version(spark, tmp_path):
    rng = random.Random(5)
    words = ["Tree", "tree", "l'eau", "été", "日本", "x-ray", "no.7", "the", "the", "the", "of", "SHIP_s"]
    documents = [(i * 3, " ".join(rng.choices(words, k=rng.randint(1, 90)))) for i in range(400)]
    # Odd rows: no text, no words, one very long text, no id.
    documents += [(9001, None), (9002, ""), (9003, "?!  \n"), (9004, "tree of ships " * 20000), (None, "the ship " * 30)]
    target = ["The ships of the sea", "tree ships", None]
    spark.createDataFrame([(i, t, 1, 2) for i, t in documents], "doc_id LONG, text STRING, rank INT, score INT").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(t,) for t in target], "text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_like_sample(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == plain_sample(documents, target)


def test_ranks_of_ties_and_empty_tables(spark):
    rows = spark.range(5000).selectExpr("id % 3 AS score", "IF(id = 77, NULL, id * 7919 % 5000) AS key", "id AS other").repartition(7)
    ranked = resampling.add_rank(rows, "score", "key").collect()
    expected = sorted(ranked, key=lambda r: (-r["score"], r["key"] is None, r["key"]))
    assert [r["rank"] for r in expected] == list(range(1, 5001))
    assert resampling.add_rank(rows.limit(0), "score", "key").count() == 0
    empty = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert resampling.resample(empty, empty).count() == 0
