"""What filters remove in every order, against a plain simulation of each order."""

from __future__ import annotations

import itertools
import random

from viewtally.llm import filter_audit, queries

TEXT = " ".join(f"word{i}" for i in range(120))


def simulate(rows, filters="ABCDE"):
    """{(part, order, step): counts} by running the filters one after the other over (part, failing letters, good, toxic)."""
    result, removed_by = {}, {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in itertools.permutations(filters):
            left = mine
            for step, name in enumerate(order, 1):
                gone, kept = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                earlier = sum(name in r[1] for r in mine) - len(gone)
                result[part, "".join(order), step] = [len(kept), len(gone), earlier, sum(r[1] == name for r in mine),
                                                      sum(r[2] for r in gone), sum(r[3] for r in gone)]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                left = kept
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def as_dict(df):
    rows = df.collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_order_matches_running_the_filters(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["en", "de", None]), "".join(c for c in "ABCDE" if rng.random() < 0.4), rng.random() < 0.5, rng.random() < 0.2)
            for _ in range(300)]
    table = [(part, *[c in failing for c in "ABCDE"], good, toxic) for part, failing, good, toxic in rows]
    df = spark.createDataFrame(table, "part STRING, A BOOLEAN, B BOOLEAN, C BOOLEAN, D BOOLEAN, E BOOLEAN, good BOOLEAN, toxic BOOLEAN")
    audited = filter_audit.filter_interactions(df, "ABCDE", measures=("good", "toxic"))
    assert as_dict(audited) == simulate(rows)
    assert filter_audit.filter_interactions(df.limit(0), "ABCDE").count() == 0


def test_neighbour_swaps_visit_every_order_once():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for i in filter_audit.neighbour_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert seen == set(itertools.permutations(range(n))) and len(list(filter_audit.neighbour_swaps(n))) == len(seen) - 1


def test_documents_with_odd_rows(spark, tmp_path):
    # Made-up texts: a good one and its copies, shouting, repetition, signs, empty and missing ones.
    texts = {1: TEXT, 2: TEXT, 3: TEXT.upper(), 4: "same " * 150, 5: f"{TEXT} 5%", 6: "", 7: None, 8: "two words", None: TEXT}
    rows = [(i, t, "fr" if i == 8 else None, "clash", True) for i, t in texts.items()] + [(1, TEXT, "fr", "clash", True)]
    spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, part STRING, A BOOLEAN").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(1, 1, 0), (2, 1, None), (2, 1, 1), (8, None, 1), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    failing = {1: "", 2: "E", 3: "C", 4: "B", 5: "D", 6: "A", 7: "AE", 8: "A", None: "E"}
    expected = [("fr" if i == 8 else "", f, i in (1, 2), i in (2, 8)) for i, f in failing.items()] + [("fr", "", True, False)]
    assert as_dict(queries.filter_order_effects(spark, str(tmp_path))) == simulate(expected)
