"""Document fingerprints that stay similar when a text is edited.

Byte triplets, taken at small distances from each other, are hashed into 256 buckets. A bucket's count
becomes the quartile it falls in (two bits), and the length is added on a logarithmic scale. Two
fingerprints are compared by how far their quartiles and lengths are apart.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.training import workers_find_package

BUCKETS = 256
TRIPLET = (0, 4, 9)  # distances of the three bytes: across word borders, so that common syllables say little
UNRELATED = 1.25 * BUCKETS  # expected sum of quartile differences of unrelated texts


def fingerprint(text: str | None) -> str:
    """130 hexadecimal digits: the length class and the quartile of every bucket; null is an empty text."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(BUCKETS, np.int64)
    if data:
        padded = np.frombuffer(data + bytes(TRIPLET[-1]), np.uint8).astype(np.uint32)
        first, second, third = (padded[d:d + len(data)] for d in TRIPLET)
        mixed = (first | second << np.uint32(8) | third << np.uint32(16)) * np.uint32(0x9E3779B1)
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        counts = np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    borders = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartiles = (counts[:, None] > borders).sum(axis=1).reshape(-1, 4)
    packed = (quartiles << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8)
    return f"{min(255, round(8 * np.log2(len(data) + 1))):02x}{packed.tobytes().hex()}"


def likeness(first: Sequence[str], second: Sequence[str]) -> np.ndarray:
    """Likeness (0 to 1) of pairs of fingerprints: 1 if equal, about 0 for unrelated texts."""
    a, b = (np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(side), -1).astype(np.int64) for side in (first, second))
    difference = np.maximum(0, np.abs(a[:, 0] - b[:, 0]) - 8).astype(float)  # a length within a factor of two is no difference
    for shift in (0, 2, 4, 6):
        difference += np.abs((a[:, 1:] >> shift & 3) - (b[:, 1:] >> shift & 3)).sum(axis=1)
    return 1 - np.minimum(1, difference / UNRELATED)


def add_fingerprint(documents: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text."""
    workers_find_package(documents)

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype=object)

    return documents.withColumn(output, digest(F.col(text)))


def add_likeness(pairs: DataFrame, first: str, second: str, output: str) -> DataFrame:
    """Add the likeness of two fingerprint columns (neither null)."""
    workers_find_package(pairs)

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness(a.tolist(), b.tolist()))

    return pairs.withColumn(output, compare(F.col(first), F.col(second)))
