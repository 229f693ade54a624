"""Near-duplicate documents by SimHash: links between 64-bit fingerprints that differ in few bits.

Fingerprints are embedded as bit counts of sixteen 4-bit segments. The Manhattan distance of two such
vectors never exceeds the number of differing bits, so a range join on the grid of vectors drops every
fingerprint that cannot have a partner. What is left is joined once more with the bits dealt differently to
the segments, as vectors alike by chance in one grid are rarely so in both. The rest are verified exactly: two fingerprints differ in at most
two bits just when some 64-bit value is within one bit of both. Either join gathers a bounded number of
rows per key (33 and 65), whatever the size of a group of copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.components import connected_components
from viewtally.llm.storage import stored
from viewtally.llm.training import release_memory, workers_find_package

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
MAX_BITS = 2
SEGMENTS = 16
STRIDES = (1, 17)
ONE_PER_SEGMENT = 0x1111111111111111


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a whole text, 0 if it has no words.

    A-Z is lower-cased; all runs of ``shingle_words`` words count, repeats included (a shorter text is one
    run). A bit is set if more than half of the runs' XXH64 hashes have it.
    """
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprint(documents: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add ``simhash``: the fingerprint of every whole text as a signed 64-bit number (null text: 0)."""
    workers_find_package(documents)

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64))
        texts = None
        release_memory()

    return documents.withColumn("simhash", fingerprint(F.col(text)))


def _bit_counts(fingerprint: str, stride: int):
    """Bit counts of sixteen segments, each plus one, in one number: four bits per segment.

    A segment's four bits lie ``stride`` positions apart, around the end of the fingerprint; every stride that
    is one more than a multiple of four puts each bit into exactly one segment.
    """
    counts = F.lit(ONE_PER_SEGMENT)
    for shift in (0, stride, 2 * stride, 3 * stride):
        turned = F.shiftrightunsigned(fingerprint, shift).bitwiseOR(F.shiftleft(fingerprint, 64 - shift))
        counts = counts + turned.bitwiseAND(F.lit(ONE_PER_SEGMENT))
    return counts


def _with_near_counts(fingerprints: DataFrame, stride: int) -> DataFrame:
    """The distinct ``simhash`` values whose bit counts lie within a Manhattan distance of two of another one's."""
    cells = fingerprints.select("simhash", _bit_counts("simhash", stride).alias("cell"))
    steps = [F.lit(0)] + [F.lit(sign * 16**k) for k in range(SEGMENTS) for sign in (1, -1)]
    occupied = cells.groupBy("cell").agg((F.count("*") > 1).alias("shared"))
    near = (
        occupied.select("cell", F.explode(F.array(*[F.col("cell") + step for step in steps])).alias("between"))
        .groupBy("between").agg(F.collect_list("cell").alias("cells"))
        .where(F.size("cells") > 1)
        .select(F.explode("cells").alias("cell"))
    )
    return cells.join(near.union(occupied.where("shared").select("cell")).distinct(), "cell", "left_semi").select("simhash")


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``simhash`` values differing in at most two bits.

    Within a set of values that are all within two bits of each other, each is linked to the smallest.
    """
    candidates = fingerprints
    for stride in STRIDES:
        candidates = stored(_with_near_counts(candidates, stride))
    flips = [F.col("simhash")] + [F.col("simhash").bitwiseXOR(F.lit((1 << k) - (1 << 64 if k == 63 else 0))) for k in range(64)]
    return (
        candidates.select("simhash", F.explode(F.array(*flips)).alias("between"))
        .groupBy("between").agg(F.collect_list("simhash").alias("values"))
        .where(F.size("values") > 1)
        .select(F.array_min("values").alias("a"), F.explode("values").alias("b"))
        .where("a <> b").distinct()
    )


def near_duplicate_groups(documents: DataFrame, text: str = "text", shingle_words: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, simhash, component_id, …) per document: the smallest doc_id linked to it, itself included.

    Documents link if their fingerprints differ in at most two bits; groups are what links connect. Ids may
    be null or repeat: a component's id is its smallest non-null one. ``keep`` names columns to carry along.
    """
    marked = stored(add_fingerprint(documents, text, shingle_words).select("doc_id", "simhash", *keep))
    values = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(fingerprint_links(values.select("simhash")))
    joined = values.join(members.withColumnRenamed("node", "simhash"), "simhash", "left")
    joined = joined.withColumn("component", F.coalesce("component", "simhash"))
    first = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(first, "component").select("simhash", "component_id", "component")
    return marked.join(groups, "simhash")
