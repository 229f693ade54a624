"""Mixing sources: the schedule against plain counting, and whole mixes against their targets."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from viewtally.llm import mixing, queries
from viewtally.llm.storage import stored


def test_points_are_ranked_as_if_counted():
    slots = np.arange(700)
    points = mixing.points(slots)
    assert len(set(points)) == 700 and points[1] == 1 << (mixing.POINT_BITS - 1)
    for share in (0, 0.1, 1 / 3, 0.5, 0.875, 1):
        bound = np.full(700, int(share * (1 << mixing.POINT_BITS)))
        assert mixing.points_below(slots, bound).tolist() == [int((points[:i] < bound[0]).sum()) for i in slots]


def test_excess_is_shared_again():
    assert mixing.capped_shares([3, 1, 2], [100, 100, 100], 60) == [30, 10, 20]
    assert mixing.capped_shares([3, 1, 2], [10, 100, 100], 60) == pytest.approx([10, 50 / 3, 100 / 3])
    assert mixing.capped_shares([3, 1, 2], [10, 100, 20], 60) == pytest.approx([10, 30, 20])
    assert mixing.capped_shares([1, 1], [0, 0], 0) == [0, 0]


def corpus(spark, seed=3):
    """Documents of invented words: a hot source, a long document, empty texts, no source, and repeated rows."""
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 30, 90])), rng.choice(["a", "a", "a", "b", "c", None, "é"]), 1) for i in range(600)]
    rows += [(900, "w\n" * 30_000, "b", 1), (901, None, "c", 1), (902, "", "only empty", 1), (None, "w w w", "a", 1)] + rows[:5]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, size INT")


def test_mix_takes_what_the_targets_say(spark, tmp_path):
    documents = corpus(spark)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), r["size"]) for r in rows) == sorted((str(d["doc_id"]), len((d["text"] or "").split())) for d in documents.collect())
    assert sorted(map(str, rows)) == sorted(map(str, queries.source_mix(spark, str(tmp_path)).collect()))
    total, by_target = sum(r["size"] for r in rows), collections.defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"]
        by_target[r["source_size"], r["target"]] += r["taken"]
    assert sum(by_target.values()) == pytest.approx(1.5 * total, abs=6)
    assert all(taken == round(target) for (_, target), taken in by_target.items())


def test_every_part_of_the_mix_keeps_the_shares(spark):
    measured = mixing.measure(corpus(spark))
    sizes = mixing.source_sizes(measured)
    assert list(sizes) == ["a", "b", "c", "only empty", "é", None]
    sources = mixing.plan_sources(sizes, dict.fromkeys(sizes, 1), 0.5, 2)
    placed = stored(mixing.lay_out(measured, sources))
    pieces = mixing.mix(placed, sources, block_words=50).orderBy("position", "start").collect()
    # The words of a slot are neighbours in the shuffled source, and no word of a turn comes twice.
    words = [(p["source_no"], p["turn"], p["start"] + p["first_word"] + i) for p in pieces for i in range(p["n_words"])]
    assert len(words) == len(set(words)) == sum(round(s.target) for s in sources)
    for part in (0.25, 0.5, 0.75):
        seen = collections.Counter(w[0] for w in words[:int(part * len(words))])
        for i, s in enumerate(sources):
            assert seen[i] == pytest.approx(part * s.target, abs=50 * 6)


def test_empty_corpus(spark, tmp_path):
    corpus(spark).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.source_mix(spark, str(tmp_path)).count() == 0
