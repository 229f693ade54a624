"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.storage import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each link (node, other) with ``least``: the smallest of the node and all its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node points its larger neighbours, then its smaller
    ones and itself, at the smallest node it knows. Chains shorten by half or more each time, and the number
    of links never grows. Links of a hot node stay spread out: only minima per node are gathered.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if summary[0] == 0 or summary == before:
            break
        before = summary
        both = links.union(links.select("other", "node"))
        larger = _smallest_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _smallest_neighbour(larger.where("node <> other").distinct())
        pointed = smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        links = stored(pointed.where("node <> other").distinct())
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).union(roots)
