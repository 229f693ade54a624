"""Importance resampling: draw the documents whose words look most like those of a target set.

Word n-grams are hashed into buckets, and a bucket is worth more the more common it is in the target texts than in
the corpus. A document's weight is the mean worth of its n-grams; random noise of the Gumbel distribution, fixed by
the document's id, turns the highest scores into a random draw in proportion to the weights.

Ranks come from parallel sorting by regular sampling: every partition sorts its rows and gives samples at regular
distances, the sorted samples give splitters, the segments between splitters are exchanged and sorted, and the
segments' sizes tell where each one's ranks start.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from viewtally.llm.storage import stored
from viewtally.llm.training import workers_find_package

# Lower-cases A-Z; ASCII characters other than letters and digits become blanks.
WORD_BYTES = b"".join(c if c.isalnum() or c > b"\x7f" else b" " for c in (bytes([b]).lower() for b in range(256)))
SEGMENT_ROWS, SAMPLES_PER_SEGMENT = 1_000_000, 32


@dataclass(frozen=True)
class Settings:
    """``buckets`` of the hashed n-grams of 1 to ``longest`` words; ``percent`` of the documents with ``min_words`` words are drawn."""

    buckets: int = 10_000
    longest: int = 2
    min_words: int = 20
    percent: int = 25
    seed: int = 7


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def feature_buckets(words: list[bytes], settings: Settings) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words, joined by one space; repeats count."""
    hashes = runs = [crc32(w) for w in words]
    for length in range(1, settings.longest):
        # The checksum of a longer run continues that of the run without its last word.
        runs = [crc32(b" " + word, start) for start, word in zip(runs, words[length:])]
        hashes = hashes + runs
    return np.array(hashes, np.int64) % settings.buckets


def count_buckets(texts: DataFrame, settings: Settings, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    workers_find_package(texts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            for value in batch[text]:
                total += np.bincount(feature_buckets(words_of(value), settings), minlength=settings.buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    summed = texts.select(text).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(settings.buckets, np.int64)
    counts[summed["bucket"]] = summed["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of every bucket's smoothed share in the target to that in the corpus, rounded down."""
    ratio = (target + 1) * float(corpus.sum() + len(corpus)) / ((corpus + 1) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def add_weights(documents: DataFrame, gains: np.ndarray, settings: Settings, text: str = "text") -> DataFrame:
    """Add struct ``weighed``: n_words, n_features, and weight, the features' mean gain rounded down (none: 0)."""
    workers_find_package(documents)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = words_of(value)
            buckets = feature_buckets(words, settings)
            rows.append((len(words), len(buckets), int(gains[buckets].sum()) // max(len(buckets), 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype=np.int64)

    return documents.withColumn("weighed", weigh(text))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down, fixed by the key and the seed (a null key reads as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share)))


def splitters(rows: DataFrame, score: str, key: str, segments: int) -> list[tuple]:
    """Positions that cut ``rows`` into about equal segments, from regular samples of the sorted partitions."""
    distance = F.lit(max(rows.count() // (segments * SAMPLES_PER_SEGMENT), 1))
    # The lower 33 bits of the id number a partition's rows; partitions start to count at different places.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + F.pmod(F.xxhash64(F.spark_partition_id()), distance)
    runs = rows.select(score, key).sortWithinPartitions(F.desc(score), F.asc_nulls_last(key)).withColumn("_place", place)
    samples = sorted(position(s, k) for s, k in runs.where(F.col("_place") % distance == 0).select(score, key).collect())
    return [samples[i * len(samples) // segments] for i in range(1, segments)] if samples else []


def position(score: int, key: object) -> tuple:
    """Orders rows by falling score, then rising key, nulls last."""
    return -score, key is None, key


def add_rank(rows: DataFrame, score: str, key: str) -> DataFrame:
    """Add ``rank``: 1 for the highest score, ties to the smaller key (nulls last; rows equal in both in any order).

    ``rows`` should be stored, as it is read several times. There are as many segments as shuffle partitions, more if they
    would exceed ``SEGMENT_ROWS``; the driver gets ``SAMPLES_PER_SEGMENT`` samples and one count for each.
    """
    spark = rows.sparkSession
    workers_find_package(rows)
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // SEGMENT_ROWS)
    bounds = splitters(rows, score, key, segments)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch.column(score).to_pylist(), batch.column(key).to_pylist())
            segment = pa.array([bisect_right(bounds, position(s, k)) for s, k in places], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, segment], names=[*batch.schema.names, "_segment"])

    dealt = rows.mapInArrow(deal, StructType([*rows.schema.fields, StructField("_segment", IntegerType())]))
    sizes = dict(dealt.groupBy("_segment").count().collect())
    starts = list(accumulate((sizes.get(i, 0) for i in range(segments)), initial=0))
    first = spark.createDataFrame(list(enumerate(starts)), "_segment INT, _start LONG")
    within = F.row_number().over(Window.partitionBy("_segment").orderBy(F.desc(score), F.asc_nulls_last(key)))
    ranked = dealt.withColumn("_within", within).join(F.broadcast(first), "_segment")
    return ranked.select(*rows.columns, (F.col("_start") + F.col("_within")).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, settings: Settings = Settings(), text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) per document; rank is null for those not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn (rounded down): those with the
    highest score, the weight plus noise. Null and empty texts have no features and weigh 0.
    """
    gains = bucket_gains(count_buckets(documents, settings, text), count_buckets(target, settings, text))
    weighed = add_weights(documents.select("doc_id", text), gains, settings, text).select("doc_id", "weighed.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), settings.seed)))
    eligible = F.col("n_words") >= settings.min_words
    ranked = add_rank(scored.where(eligible), "score", "doc_id")
    drawn = scored.where(eligible).count() * settings.percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
