"""Quality scores from compression against good and bad example text.

Two zstandard dictionaries are built from labelled texts, one from good and one from bad documents. A
text compresses better with the dictionary of the kind it resembles. The difference of the two compressed
sizes, as a share of their sum, is turned into a probability by a logistic curve fitted on labelled texts
that were not used for the dictionaries; how far the text shrinks at all is the curve's second input, as
endless repetition shrinks alike with either dictionary. Texts are compressed in short blocks, so that
matches within a long text do not drown those with the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.training import collect_texts, sample_per_label, workers_find_package


@dataclass(frozen=True)
class Settings:
    """Training parameters; the sample holds about ``documents_per_label`` good and as many bad texts, of ``max_chars`` characters in all."""

    documents_per_label: int = 2000
    max_chars: int = 40_000_000
    dictionary_bytes: int = 1 << 17
    block_bytes: int = 512


@dataclass(frozen=True)
class Model:
    """Dictionary contents for good and bad text, the block size, and the logistic curve (a weight per input, offset)."""

    good: bytes
    bad: bytes
    block_bytes: int
    weights: tuple[float, float]
    offset: float


def _dictionary(texts: Sequence[str], size: int, seed: int = 7) -> bytes:
    """``size`` bytes of pieces, one from a random place in each text: raw content that the compressor may refer to."""
    rng = np.random.default_rng(seed)
    share = max(64, size // max(1, len(texts)))
    data = [t.encode("utf-8", "replace") for t in texts]
    starts = [rng.integers(max(len(d) - share, 0) + 1) for d in data]
    return b"".join(d[s:s + share] for d, s in zip(data, starts))[:size]


def build_compressors(model: Model) -> list[zstandard.ZstdCompressor]:
    kinds = []
    for content in (model.good, model.bad):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            3, dict_size=len(content), source_size=model.block_bytes, min_match=3,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False,
        )
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=parameters)
        kinds.append(zstandard.ZstdCompressor(dict_data=data, compression_params=parameters))
    return kinds


def compressed_sizes(texts: Sequence[str | None], model: Model, compressors: Sequence[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text: (bad - good) / (bad + good) compressed size, above 0 if it resembles good text, and the log of the mean size's share."""
    good, bad = compressors
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        if text:
            data = text.encode("utf-8", "replace")
            blocks = [data[k:k + model.block_bytes] for k in range(0, len(data), model.block_bytes)]
            g, b = (sum(len(c.compress(block)) for block in blocks) for c in (good, bad))
            out[i] = (b - g) / (b + g), np.log((g + b) / (2 * len(data) + 20))
    return out


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[tuple[float, float], float]:
    """Weights and offset of a lightly regularised logistic curve, by Newton's method on standardised inputs."""
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    design = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-2 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(3)
        beta += np.linalg.solve(curve, slope)
    weights = beta[:2] / scale
    return (float(weights[0]), float(weights[1])), float(beta[2] - weights @ mean)


def train(texts: Sequence[str], labels: Sequence[int], settings: Settings = Settings(), good_share: float = 0.5) -> Model:
    """Build the dictionaries from three quarters of the texts and calibrate on the rest.

    ``good_share`` is the share of good documents in the whole labelled set, so that a sample with as many
    bad as good texts still gives true probabilities. With one class only, the score is that class.
    """
    texts, labels = list(texts), np.asarray(labels, dtype=float)
    if not len(labels) or labels.min() == labels.max():
        return Model(b" " * 64, b" " * 64, settings.block_bytes, (0.0, 0.0), -20.0 if len(labels) and labels[0] == 0 else 20.0)
    calibrate = np.arange(len(texts)) % 4 == 3
    if len(set(labels[calibrate])) < 2 or len(set(labels[~calibrate])) < 2:
        calibrate[:] = True
    source = ~calibrate if not calibrate.all() else calibrate
    kinds = [_dictionary([t for t, y, s in zip(texts, labels, source) if s and y == k], settings.dictionary_bytes) for k in (1, 0)]
    model = Model(*kinds, settings.block_bytes, (0.0, 0.0), 0.0)
    x = compressed_sizes([t for t, c in zip(texts, calibrate) if c], model, build_compressors(model))
    y = labels[calibrate]
    weight = np.where(y == 1, good_share / y.mean(), (1 - good_share) / (1 - y.mean()))
    return Model(*kinds, settings.block_bytes, *_logistic(x, y, weight))


def score_texts(texts: Sequence[str | None], model: Model, compressors: Sequence[zstandard.ZstdCompressor]) -> np.ndarray:
    """Probability that each text is of good quality."""
    margin = compressed_sizes(texts, model, compressors) @ np.array(model.weights) + model.offset
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Train on a bounded sample of ``documents`` (doc_id, text) that ``labels`` (doc_id, label 0/1) covers."""
    sample = collect_texts(documents, sample_per_label(labels, settings.documents_per_label), settings.max_chars)
    share = labels.agg(F.avg("label")).first()[0]
    return train(sample["text"], sample["label"], settings, 0.5 if share is None else min(max(share, 0.01), 0.99))


def quality_score(documents: DataFrame, model: Model, text: str = "text", output: str = "score") -> DataFrame:
    """Add ``output``: the probability (0 to 1) that the whole text is good; null and empty texts get the neutral score."""
    workers_find_package(documents)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = build_compressors(model)
        for texts in batches:
            yield pd.Series(score_texts(texts.tolist(), model, compressors))

    return documents.withColumn(output, score(F.col(text)))
