"""How quality filters interact: what each one removes, for every order in which they can run.

Every document has a mask of the filters that it fails. Spark counts the masks per part of the corpus; what is
left per part is at most one row a mask. A decision diagram holds those counts: each level tests one filter,
each node knows how many documents reach it, and equal branches are one node. Exchanging two neighbouring filters
rewrites two levels and leaves the rest alone, so a walk through all orders by such exchanges is cheap. In any
order, the path on which every filter passes tells what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.storage import stored
from viewtally.llm.training import workers_find_package

CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
# Orders grow with the factorial of the filters: 7 filters have 5,040.
MAX_FILTERS = 7


class Diagram:
    """A decision diagram over failure masks; every node carries the weights of the documents that reach it."""

    def __init__(self, weights: np.ndarray):
        """``weights`` has one row per mask; the first filter tested is the mask's highest bit."""
        self.weights: list[np.ndarray] = []
        self.branches: list[tuple[int, int] | None] = []
        self.levels: list[list[int]] = []
        shared: dict[bytes, int] = {}
        nodes = []
        for row in weights:
            if row.tobytes() not in shared:
                shared[row.tobytes()] = self._add(row, None)
            nodes.append(shared[row.tobytes()])
        while len(nodes) > 1:
            level: dict[tuple[int, int], int] = {}
            nodes = [self._node(level, passed, failed) for passed, failed in zip(nodes[::2], nodes[1::2])]
            self.levels.insert(0, list(level.values()))
        self.root = nodes[0]

    def _add(self, weights: np.ndarray, branches: tuple[int, int] | None) -> int:
        self.weights.append(weights)
        self.branches.append(branches)
        return len(self.weights) - 1

    def _node(self, level: dict[tuple[int, int], int], passed: int, failed: int) -> int:
        """The level's node with these branches; nodes with equal branches are one."""
        if (passed, failed) not in level:
            level[passed, failed] = self._add(self.weights[passed] + self.weights[failed], (passed, failed))
        return level[passed, failed]

    def swap(self, upper: int) -> None:
        """Exchange the filters of levels ``upper`` and ``upper + 1``; all other levels stay as they are."""
        lower: dict[tuple[int, int], int] = {}
        for node in self.levels[upper]:
            (both_pass, second_fails), (first_fails, both_fail) = (self.branches[n] for n in self.branches[node])
            self.branches[node] = self._node(lower, both_pass, first_fails), self._node(lower, second_fails, both_fail)
        self.levels[upper + 1] = list(lower.values())

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(kept, removed) weights of every level, along the path on which all filters pass."""
        node = self.root
        while self.branches[node]:
            node, failed = self.branches[node]
            yield self.weights[node], self.weights[failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions whose exchange with the next one leads through all orders of ``n`` items, each visited once."""
    if n < 2:
        return
    others, leftwards = neighbour_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if leftwards else range(n - 1)
        position = next(others, None)
        if position is None:
            return
        yield position + leftwards
        leftwards = not leftwards


def audit_orders(weights: np.ndarray, names: str) -> list[tuple[str, int, np.ndarray, np.ndarray]]:
    """(order, step, kept, removed) for every order of the filters ``names`` (one letter each) and every step."""
    diagram, order = Diagram(weights), list(names)
    rows = [("".join(order), i, *step) for i, step in enumerate(diagram.steps(), 1)]
    for position in neighbour_swaps(len(order)):
        diagram.swap(position)
        order[position], order[position + 1] = order[position + 1], order[position]
        rows += [("".join(order), i, *step) for i, step in enumerate(diagram.steps(), 1)]
    return rows


def filter_interactions(documents: DataFrame, filters: str, part: str = "part", measures: Sequence[str] = ()) -> DataFrame:
    """What every filter removes in every order, per part of the corpus.

    ``filters`` names boolean columns of one letter each, true where a document fails (null: passes); ``measures``
    names boolean columns whose documents are also counted as lost. One row per part, order and step, zeros
    included: part, filter_order, step, kept (after the step), removed (by it), redundant (failing the step's filter,
    removed earlier), unique_fails (failing that filter only), ``<measure>_lost`` (removed by the step), and shapley
    (removed by that filter, summed over all orders). A null part is one part. No documents: no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited")
    workers_find_package(documents)
    bits = [F.when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(reversed(filters))]
    mask = sum(bits[1:], bits[0]).alias("mask")
    weights = [F.count("*").alias("n"), *[F.count(F.when(F.col(m), 1)).alias(f"n{i}") for i, m in enumerate(measures)]]
    counts = documents.groupBy(F.col(part).alias("part"), mask).agg(*weights)
    columns = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in measures], "shapley"]

    def audit(part_counts: pd.DataFrame) -> pd.DataFrame:
        by_mask = np.zeros((1 << len(filters), 1 + len(measures)), np.int64)
        by_mask[part_counts["mask"]] = part_counts.drop(columns=["part", "mask"])
        rows = audit_orders(by_mask, filters)
        failing, only, total = {}, {}, dict.fromkeys(filters, 0)
        for order, step, _, removed in rows:
            name = order[step - 1]
            total[name] += removed[0]
            if step == 1:
                failing[name] = removed[0]
            if step == len(filters):
                only[name] = removed[0]
        audited = [
            (order, step, kept[0], removed[0], failing[name] - removed[0], only[name], *removed[1:], total[name])
            for order, step, kept, removed in rows for name in order[step - 1]
        ]
        result = pd.DataFrame(audited, columns=["filter_order", "step", *columns])
        result.insert(0, "part", part_counts["part"].iloc[0])
        return result

    part_type = counts.schema["part"].dataType.simpleString()
    ddl = f"part {part_type}, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in columns)
    return counts.groupBy("part").applyInPandas(audit, ddl)


def text_failures(text: str | None) -> tuple[bool, bool, bool, bool]:
    """Whether a text is A short, B repetitive, C shouting, D full of markup-like signs; an empty one is only short.

    Words are parted by ASCII white space and compared exactly.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text or ""),
            len(raw.translate(None, SIGNS)) < len(raw))


def mark_failures(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, A, B, C, D, E, …) per document: the text filters, and E for texts that a smaller doc_id has too.

    Null texts count as empty ones. A null doc_id is greater than all others; rows that share id and text are
    both the first copy. Texts are compared by their SHA-256, and only the digests are shuffled: once to find the
    smallest id of each, and once by digest and id together, so copies of one text spread over all tasks.
    """
    workers_find_package(documents)

    @F.pandas_udf("A boolean, B boolean, C boolean, D boolean")
    def failures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_failures(t) for t in texts], columns=list("ABCD"), dtype=bool)

    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    marks = stored(documents.select("doc_id", *keep, failures("text").alias("_failures"), digest.alias("_digest")))
    first = marks.groupBy("_digest").agg(F.min("doc_id").alias("_first")).withColumnRenamed("_digest", "_same")
    is_first = (F.col("_digest") == F.col("_same")) & F.col("doc_id").eqNullSafe(F.col("_first"))
    return marks.join(first, is_first, "left").select("doc_id", *keep, "_failures.*", F.col("_same").isNull().alias("E"))
