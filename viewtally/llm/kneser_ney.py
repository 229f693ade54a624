"""Interpolated modified Kneser-Ney model of word pairs, counted in Spark and memory-mapped for scoring.

Tasks count the word pairs of their documents and send them, packed as arrays of hashes, to the shard of
their first word. A shard so holds everything about its words as contexts; it writes its pairs as sorted
hash arrays to the shared folder. Word totals and the number of contexts each word follows are summed in a
second, smaller exchange. Scoring tasks map the arrays read-only and look pairs up by binary search, so no
task holds the model in its own memory.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.storage import stored
from viewtally.llm.training import workers_find_package
from viewtally.session import checkpoint_root

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
END, START = (np.uint64(xxhash.xxh64_intdigest(mark)) for mark in (b"\n", b"\r"))
BYTES_PER_SHARD = 16 << 20


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the corpus totals: discounts for pairs and for words seen once, twice, more often."""

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    continuations: int
    backoff: float


def hash_tokens(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words (A-Z in lower case), each text closed by an end token, and the token count of each."""
    parts = []
    for text in texts:
        words = WORD.findall((text or "").encode("utf-8", "replace").lower())
        parts += [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.array([END])]
    sizes = np.array([len(p) for p in parts], np.int64)
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), sizes[::2] + 1


def _contexts(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(sizes) - sizes] = START
    return before


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (word + np.uint64(0x632BE59BD9B4E019))
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ (mixed >> np.uint64(32))


def _runs(values: np.ndarray) -> np.ndarray:
    """Starts of runs of equal values."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, where each first stands, and the sums of ``values`` per key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = _runs(keys)
    return keys[starts], order[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v[:0] for v in values)


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array so that a repeated or parallel attempt of the task leaves the same complete file."""
    draft = f"{folder}/{name}.{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        np.save(file, array)
    os.replace(draft, f"{folder}/{name}.npy")


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> np.ndarray:
    path = f"{folder}/{name}.npy"
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.empty(0, np.uint64)


def _count_pairs(shards: int):
    """Packs the word pairs of each batch of texts by shard: contexts with run lengths, next words, counts up to 255."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, sizes = hash_tokens(batch.iloc[:, 0].tolist())
            if not len(tokens):
                continue
            before = _contexts(tokens, sizes)
            _, place, counts = _summed(_pair_key(before, tokens), np.ones(len(tokens), np.int64))
            before, words = before[place], tokens[place]
            if counts.max() > 255:  # larger counts take several entries
                times = (counts + 254) // 255
                last = np.cumsum(times) - 1
                before, words = np.repeat(before, times), np.repeat(words, times)
                rest = counts - 255 * (times - 1)
                counts = np.full(len(words), 255)
                counts[last] = rest
            shard = before % np.uint64(shards)
            order = np.lexsort((before, shard))
            before, words, counts, shard = before[order], words[order], counts[order].astype(np.uint8), shard[order]
            cuts = np.append(_runs(shard), len(shard))
            for start, end in zip(cuts[:-1], cuts[1:]):
                own = before[start:end]
                runs = _runs(own)
                yield pd.DataFrame({
                    "shard": [int(shard[start])], "contexts": [own[runs].tobytes()],
                    "runs": [np.diff(np.append(runs, len(own))).astype(np.uint32).tobytes()],
                    "words": [words[start:end].tobytes()], "counts": [counts[start:end].tobytes()],
                })

    return pack


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _build_contexts(folder: str, shards: int):
    """Sums one shard's pairs, writes them, and returns each word's count and number of contexts by word shard."""

    def build(key: tuple, blobs: pd.DataFrame) -> pd.DataFrame:
        before = np.repeat(_joined(blobs["contexts"], np.uint64), _joined(blobs["runs"], np.uint32))
        words = _joined(blobs["words"], np.uint64)
        keys, place, counts = _summed(_pair_key(before, words), _joined(blobs["counts"], np.uint8).astype(np.int64))
        before, words, once = before[place], words[place], counts == 1
        _save(folder, f"once-{key[0]}", keys[once])
        _save(folder, f"more-{key[0]}", keys[~once])
        _save(folder, f"counts-{key[0]}", counts[~once])
        kinds = [(counts == 1).astype(np.int64), (counts == 2).astype(np.int64), (counts > 2).astype(np.int64)]
        contexts, _, *sums = _summed(before, counts, *kinds)
        _save(folder, f"contexts-{key[0]}", contexts)
        _save(folder, f"context_sums-{key[0]}", np.stack(sums, axis=1).astype(np.uint32 if max(s.max() for s in sums) < 1 << 32 else np.int64))
        words, _, totals, followed = _summed(words, counts, np.ones(len(words), np.int64))
        shard = words % np.uint64(shards)
        rows = []
        for number in np.unique(shard):
            own = shard == number
            rows.append((int(number), words[own].tobytes(), totals[own].tobytes(), followed[own].astype(np.uint32).tobytes(), 0, 0, 0, 0))
        rows[0] = rows[0][:4] + tuple(int((counts == n).sum()) for n in (1, 2, 3, 4))
        return pd.DataFrame(rows, columns=["shard", "words", "totals", "followed", "n1", "n2", "n3", "n4"])

    return build


def _build_words(folder: str):
    """Sums one shard's words, writes them, and returns the corpus totals they add."""

    def build(key: tuple, blobs: pd.DataFrame) -> pd.DataFrame:
        words, _, totals, followed = _summed(_joined(blobs["words"], np.uint64), _joined(blobs["totals"], np.int64),
                                             _joined(blobs["followed"], np.uint32).astype(np.int64))
        _save(folder, f"words-{key[0]}", words)
        _save(folder, f"word_sums-{key[0]}", np.stack([totals, followed], axis=1))
        sums = [int(totals.sum()), len(words), int(followed.sum())] + [int((followed == n).sum()) for n in (1, 2, 3, 4)]
        return pd.DataFrame([sums], columns=["tokens", "vocabulary", "continuations", "n1", "n2", "n3", "n4"])

    return build


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken off counts of one, two, and more, from how many events occur one to four times."""
    if not n1 or not n2:
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    two = 2 - 3 * y * n3 / n2
    more = 3 - 4 * y * n4 / n3 if n3 else two
    return min(max(1 - 2 * y * n2 / n1, 0.05), 0.95), min(max(two, 0.05), 1.95), min(max(more, 0.05), 2.95)


def fit(documents: DataFrame, text: str = "text") -> Model:
    """Count every whole text of ``documents``; null texts count as empty ones (an end token each).

    The arrays go to the cluster's shared checkpoint folder, which all executors must see under one path.
    """
    workers_find_package(documents)
    spark = documents.sparkSession
    folder = f"{re.sub('^file:/+', '/', checkpoint_root(spark))}/kneser-ney-{uuid.uuid4().hex}"
    os.makedirs(folder)
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_PER_SHARD))
    packed = documents.select(text).mapInPandas(_count_pairs(shards), "shard int, contexts binary, runs binary, words binary, counts binary")
    schema = "shard int, words binary, totals binary, followed binary, n1 long, n2 long, n3 long, n4 long"
    by_word = stored(packed.groupBy("shard").applyInPandas(_build_contexts(folder, shards), schema))
    pairs = by_word.agg(*(F.sum(f"n{n}") for n in (1, 2, 3, 4))).first()
    sums = by_word.select("shard", "words", "totals", "followed").groupBy("shard").applyInPandas(
        _build_words(folder), "tokens long, vocabulary long, continuations long, n1 long, n2 long, n3 long, n4 long")
    tokens, vocabulary, continuations, *seen = [int(x or 0) for x in sums.agg(*(F.sum(c) for c in sums.columns)).first()]
    word_discounts = discounts(*seen)
    kinds = (seen[0], seen[1], vocabulary - seen[0] - seen[1])
    backoff = sum(d * k for d, k in zip(word_discounts, kinds)) / continuations if continuations else 1.0
    return Model(folder, shards, tokens, vocabulary, discounts(*(int(n or 0) for n in pairs)), word_discounts, continuations, backoff)


def _find(model: Model, name: str, shard: np.ndarray, keys: np.ndarray, sums: str | None, width: int) -> np.ndarray:
    """Values stored for ``keys`` (0 where missing), shard by shard; keys are looked up in order, which reads each array once."""
    out = np.zeros((len(keys), width), np.int64)
    order = np.lexsort((keys, shard))
    cuts = np.append(_runs(shard[order]), len(order))
    for start, end in zip(cuts[:-1], cuts[1:]):
        own = order[start:end]
        number = int(shard[own[0]])
        known = _mapped(model.folder, f"{name}-{number}")
        if len(known):
            at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            hit = known[at] == keys[own]
            out[own[hit]] = _mapped(model.folder, f"{sums}-{number}")[at[hit]].reshape(-1, width) if sums else 1
    return out


def _discounted(counts: np.ndarray, steps: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *steps])[np.minimum(counts, 3)], 0)


def chances(before: np.ndarray, tokens: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token after the one before it, and how often the token occurs in training."""
    distinct, back = np.unique(tokens, return_inverse=True)
    word = _find(model, "words", distinct % np.uint64(model.shards), distinct, "word_sums", 2)[back]
    pair, place, pair_back = np.unique(_pair_key(before, tokens), return_index=True, return_inverse=True)
    shard = before[place] % np.uint64(model.shards)
    pair_count = (_find(model, "once", shard, pair, None, 1) + _find(model, "more", shard, pair, "counts", 1))[pair_back, 0]
    contexts, context_back = np.unique(before, return_inverse=True)
    context = _find(model, "contexts", contexts % np.uint64(model.shards), contexts, "context_sums", 4)[context_back]

    unknown = 1 / (model.vocabulary + 1)
    lower = _discounted(word[:, 1], model.word_discounts) / max(model.continuations, 1) + model.backoff * unknown
    total = np.maximum(context[:, 0], 1)
    weight = np.where(context[:, 0] > 0, context[:, 1:] @ np.array(model.pair_discounts) / total, 1.0)
    return _discounted(pair_count, model.pair_discounts) / total + weight * lower, word[:, 0]


def score_texts(texts: Sequence[str | None], model: Model) -> pd.DataFrame:
    """Token counts and log10 probabilities of whole texts, under the model and under add-one word frequencies."""
    tokens, sizes = hash_tokens(texts)
    chance, count = chances(_contexts(tokens, sizes), tokens, model)
    base = (count + 1) / (model.tokens + model.vocabulary + 1)
    per_text = lambda values: np.add.reduceat(values, np.cumsum(sizes) - sizes)
    return pd.DataFrame({"n_tokens": sizes, "n_known": per_text((count > 0).astype(np.int64)),
                         "base_score": per_text(np.log10(base)), "score": per_text(np.log10(chance))})


def log_probability(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities) for every whole text; null is empty."""
    workers_find_package(documents)

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        parts = [score_texts(texts.iloc[i:i + 1000].tolist(), model) for i in range(0, len(texts), 1000)]
        return pd.concat(parts, ignore_index=True)

    return documents.withColumn("_scores", score(F.col(text))).select("*", "_scores.*").drop("_scores")
