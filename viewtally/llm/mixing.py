"""Mixing sources into one training order that keeps their target shares at every point.

The mix is a row of slots of equal length. Slot i belongs to the source into whose stretch of the cumulative weights
the i-th van der Corput point falls: such points fill the line evenly from the start, so every part of the mix is near
the target shares, not only the whole. How many earlier slots a source had follows from the binary digits of i, so
slots are ranked without sorting or counting them. Every source's documents are shuffled and cut into blocks of equal
length, and a source's n-th slot takes its n-th block, starting over when all are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.storage import stored
from viewtally.llm.training import workers_find_package
from viewtally.operators.joins import broadcast_if_small

POINT_BITS = 40
ROWS_PER_STRETCH = 100_000


@dataclass(frozen=True)
class Source:
    """A source's name, its words, and how many words the mix shall take of it."""

    name: str | None
    size: int
    target: float


def capped_shares(weights: Sequence[float], limits: Sequence[float], total: float) -> list[float]:
    """Share ``total`` by weight; shares stop at their limit, and what is over is shared by weight among the others."""
    shares, open_ones = [0.0] * len(weights), {i for i, w in enumerate(weights) if w > 0}
    while open_ones:
        unit = total / sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if unit * weights[i] > limits[i]}
        for i in full or open_ones:
            shares[i] = float(limits[i]) if full else unit * weights[i]
        if not full:
            break
        total -= sum(limits[i] for i in full)
        open_ones -= full
    return shares


def measure(documents: DataFrame, text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """Stored (doc_id, source, size, shuffled) per document: its words (parted by ASCII white space; null: none) and a hash to sort by."""
    workers_find_package(documents)

    @F.pandas_udf("long")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([len((t or "").encode("utf-8", "replace").split()) for t in texts], dtype="int64")

    return stored(documents.select("doc_id", F.col(source).alias("source"), words(text).alias("size"),
                                   F.xxhash64(F.lit(seed), "doc_id", text).alias("shuffled")))


def source_sizes(measured: DataFrame) -> dict[str | None, int]:
    """Words per source, by name in code point order, null last. Sources are few: each is given a weight by hand."""
    sizes = dict(measured.groupBy("source").agg(F.sum("size")).collect())
    return {name: sizes[name] for name in sorted(sizes, key=lambda name: (name is None, name or ""))}


def plan_sources(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float, max_repeats: float) -> list[Source]:
    """Targets that sum to ``share`` times all words, by weight, none above ``max_repeats`` times its source."""
    targets = capped_shares([weights[name] for name in sizes], [max_repeats * n for n in sizes.values()], share * sum(sizes.values()))
    return [Source(name, size, target) for (name, size), target in zip(sizes.items(), targets)]


def points(slots: np.ndarray) -> np.ndarray:
    """Van der Corput points of slot numbers, as whole numbers: their binary digits in reverse order."""
    reverse = np.zeros_like(slots)
    for bit in range(POINT_BITS):
        reverse |= (slots >> bit & 1) << (POINT_BITS - 1 - bit)
    return reverse


def points_below(slots: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """How many slots before each given one have a point below ``bound``.

    The numbers before a slot are one run of 2^k numbers for each binary digit k that it has; the points of such a run lie at equal
    distances, so those below the bound are counted by a division.
    """
    reverse, count = points(slots), np.zeros_like(slots)
    for k in range(POINT_BITS):
        first = reverse & ((1 << (POINT_BITS - 1 - k)) - 1)
        below = np.clip(-((first - bound) >> (POINT_BITS - k)), 0, 1 << k)
        count += np.where(slots >> k & 1, below, 0)
    return count


def schedule(documents: DataFrame, sources: Sequence[Source], block_words: int) -> DataFrame:
    """The slots of the mix: (position, source_no, turn, block, start, stop), the last two in words of the source's shuffled text.

    Sources that the points leave short of slots, by a few at most, get these at the end.
    """
    workers_find_package(documents)
    size = np.array([s.size for s in sources], np.int64)
    words = np.array([round(s.target) for s in sources], np.int64)
    blocks = -(-size // block_words)
    turns, rest = np.divmod(words, np.maximum(size, 1))
    needed = turns * blocks - (-rest // block_words)
    slots = int(needed.sum())
    edges = np.array([(int(n) << POINT_BITS) // max(slots, 1) for n in np.concatenate([[0], np.cumsum(needed)])], np.int64)
    got = np.diff(points_below(np.full(len(edges), slots, np.int64), edges))
    missing = np.repeat(np.arange(len(sources)), np.maximum(needed - got, 0))

    def describe(position: np.ndarray, source: np.ndarray, rank: np.ndarray) -> pd.DataFrame:
        turn, block = np.divmod(rank, blocks[source])
        start = block * block_words
        stop = np.minimum(start + block_words, np.where(turn == turns[source], rest[source], size[source]))
        slot = pd.DataFrame({"position": position, "source_no": source, "turn": turn, "block": block, "start": start, "stop": stop})
        return slot[rank < needed[source]]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["id"].to_numpy()
            source = np.searchsorted(edges, points(slot), side="right") - 1
            yield describe(slot, source, points_below(slot, edges[source + 1]) - points_below(slot, edges[source]))

    spark, ddl = documents.sparkSession, "position long, source_no long, turn long, block long, start long, stop long"
    dealt = spark.range(slots).mapInPandas(deal, ddl)
    if not len(missing):
        return dealt
    nth = np.arange(len(missing)) - np.searchsorted(missing, missing)
    return dealt.union(spark.createDataFrame(describe(slots + np.arange(len(missing)), missing, got[missing] + nth), ddl))


def lay_out(measured: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Add source_no, source_size, target and ``start``: the words before a document in its source's shuffled order.

    Sources are cut into stretches of the hash that shuffles them; sums of whole stretches come first, then sums within each,
    so no source is sorted in one task.
    """
    spark = measured.sparkSession
    table = spark.createDataFrame([(i, s.name, s.size, s.target) for i, s in enumerate(sources)],
                                  "source_no LONG, _name STRING, source_size LONG, target DOUBLE")
    stretches = max(int(spark.conf.get("spark.sql.shuffle.partitions")), measured.count() // ROWS_PER_STRETCH)
    numbered = measured.join(broadcast_if_small(table), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    numbered = numbered.withColumn("_stretch", F.shiftright("shuffled", 32) * stretches / F.lit(1 << 32)).withColumn("_stretch", F.floor("_stretch"))
    earlier = Window.partitionBy("source_no").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = numbered.groupBy("source_no", "_stretch").agg(F.sum("size").alias("_sum")).select(
        "source_no", "_stretch", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source_no", "_stretch").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = numbered.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return placed.join(before, ["source_no", "_stretch"]).withColumn("start", F.col("_before") + F.col("_within")).drop(
        "_stretch", "_before", "_within", "shuffled")


def mix(placed: DataFrame, sources: Sequence[Source], block_words: int = 8192) -> DataFrame:
    """The mix in pieces of documents: (position, source_no, turn, doc_id, start, first_word, n_words).

    Sorted by position and start, the pieces are the training order; ``first_word`` counts from 0 within the document. ``placed``
    comes from ``lay_out`` and should be stored. Documents without words have no piece.
    """
    last = F.col("start") + F.col("size") - 1
    pieces = placed.where("size > 0").select(
        "source_no", "doc_id", "size", F.col("start").alias("doc_start"),
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))).alias("block"))
    first = F.greatest("start", "doc_start")
    n_words = F.least("stop", F.col("doc_start") + F.col("size")) - first
    return pieces.join(schedule(placed, sources, block_words), ["source_no", "block"]).select(
        "position", "source_no", "turn", "doc_id", F.col("doc_start").alias("start"), (first - F.col("doc_start")).alias("first_word"),
        n_words.alias("n_words")).where("n_words > 0")


def words_taken(placed: DataFrame, mixed: DataFrame) -> DataFrame:
    """Add ``taken`` to the documents: their words in the mix, repeats counted. A place in a source's order identifies a document."""
    taken = mixed.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    with_words = placed.where("size > 0").join(taken, ["source_no", "start"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return with_words.unionByName(placed.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
