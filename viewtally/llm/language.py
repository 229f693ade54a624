"""Language identification in two steps: the language family first, then the language within it.

Texts become histograms of hashed character 1- to 3-grams. One-versus-one linear support vector machines
choose the family; others, trained only on closely related languages, choose the language within it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.training import collect_texts, sample_per_label, workers_find_package

LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"

# Families of common languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "baltic": "lt lv",
    "turkic": "tr az kk uz",
    "indic": "hi mr ne bn pa gu",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}


@dataclass(frozen=True)
class Settings:
    """Training parameters; the sample holds about ``documents_per_language`` texts of each language.

    It holds fewer of each where all would exceed ``max_chars`` characters, or ``matrix_bytes`` as histograms.
    """

    documents_per_language: int = 500
    max_chars: int = 40_000_000
    matrix_bytes: int = 256 << 20
    buckets: int = 1 << 13
    epochs: int = 200
    penalty: float = 1e-4
    family_of: Mapping[str, str] = field(default_factory=lambda: FAMILY_OF)


@dataclass(frozen=True)
class Model:
    """Languages with their families, and one column of weights per pair of classes."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray


def histogram(text: str, buckets: int) -> np.ndarray:
    """Square roots of the shares of hashed 1- to 3-grams over letters; words are parted by one space."""
    letters = " " + NOT_LETTERS.sub(" ", text.lower()).strip() + " "
    chars = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32)
    grams = [chars]
    for n in (2, 3):
        grams.append(grams[-1][:-1] * np.uint32(69_069) + chars[n - 1:] + np.uint32(n))
    hashed = np.concatenate(grams) * np.uint32(0x9E3779B1) >> np.uint32(12)
    counts = np.bincount((hashed % np.uint32(buckets)).astype(np.int64), minlength=buckets)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def _support_vectors(x: np.ndarray, y: np.ndarray, settings: Settings) -> tuple[np.ndarray, float]:
    """Linear support vector machine (labels -1, 1) by averaged subgradient steps on the class-balanced hinge loss."""
    w, b, mean_w, mean_b = np.zeros(x.shape[1], x.dtype), 0.0, np.zeros(x.shape[1]), 0.0
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(x.dtype)
    y = y.astype(x.dtype)
    for step in range(1, settings.epochs + 1):
        active = weight * y * (y * (x @ w + b) < 1)
        rate = 20 / step**0.5
        w += rate * (x.T @ active - settings.penalty * w)
        b += 0.1 * rate * active.sum()
        mean_w += (w - mean_w) / step
        mean_b += (b - mean_b) / step
    return mean_w, mean_b


def train(texts: Sequence[str], languages: Sequence[str], settings: Settings = Settings()) -> Model:
    """Fit one machine per pair of families, and one per pair of languages of the same family."""
    usable = [(t, l) for t, l in zip(texts, languages) if t and LETTER.search(t)]
    x = np.empty((len(usable), settings.buckets), np.float32)
    for row, (text, _) in zip(x, usable):
        row[:] = histogram(text, settings.buckets)
    language = np.array([l for _, l in usable], dtype=object)
    family = np.array([settings.family_of.get(l, l) for l in language], dtype=object)
    families = {f: sorted(set(language[family == f])) for f in sorted(set(family))}
    tasks = [(family, pair) for pair in combinations(families, 2)]
    tasks += [(language, pair) for members in families.values() for pair in combinations(members, 2)]
    fitted = []
    for labels, (first, second) in tasks:
        rows = (labels == first) | (labels == second)
        fitted.append(_support_vectors(x[rows], np.where(labels[rows] == first, 1.0, -1.0), settings))
    weights = np.array([w for w, _ in fitted], dtype=np.float32).reshape(len(fitted), settings.buckets)
    return Model(families, [pair for _, pair in tasks], weights.T, np.array([b for _, b in fitted]))


def _vote(classes: Sequence[str], first_pair: int, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class with the largest sum of pairwise probabilities for each row, and its mean probability."""
    if len(classes) == 1:
        return np.zeros(len(margins), int), np.ones(len(margins))
    votes = np.zeros((len(margins), len(classes)))
    for k, (i, j) in enumerate(combinations(range(len(classes)), 2)):
        p = 1 / (1 + np.exp(-np.clip(2 * margins[:, first_pair + k], -30, 30)))
        votes[:, i] += p
        votes[:, j] += 1 - p
    best = votes.argmax(axis=1)
    return best, votes[np.arange(len(votes)), best] / (len(classes) - 1)


def identify_texts(texts: Sequence[str | None], model: Model) -> pd.DataFrame:
    """Language and confidence per text; ``und`` with score 0 if a text is null, has no letter, or nothing was learnt."""
    predicted, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    rows = [i for i, t in enumerate(texts) if model.families and t and LETTER.search(t)]
    buckets = len(model.weights)
    for start in range(0, len(rows), 256):
        part = rows[start:start + 256]
        x = np.array([histogram(texts[i], buckets) for i in part], dtype=np.float32)
        margins = x @ model.weights + model.offsets
        names = list(model.families)
        family, sure = _vote(names, 0, margins)
        first_pair = len(names) * (len(names) - 1) // 2
        for f, name in enumerate(names):
            members = model.families[name]
            language, within = _vote(members, first_pair, margins)
            first_pair += len(members) * (len(members) - 1) // 2
            own = np.flatnonzero(family == f)
            predicted[np.array(part)[own]] = np.array(members, dtype=object)[language[own]]
            score[np.array(part)[own]] = (sure * within)[own]
    return pd.DataFrame({"lang_pred": predicted, "score": score})


def fit(documents: DataFrame, settings: Settings = Settings()) -> Model:
    """Train on a bounded sample of ``documents`` (doc_id, text, lang) that have a language."""
    labelled = documents.select("doc_id", F.col("lang").alias("label"))
    max_rows = settings.matrix_bytes // (4 * settings.buckets)
    sample = collect_texts(documents, sample_per_label(labelled, settings.documents_per_language, max_rows), settings.max_chars)
    return train(sample["text"], sample["label"], settings)


def identify_language(documents: DataFrame, model: Model, text: str = "text", outputs: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and its score (0 to 1) for every whole text, as ``outputs``; columns of these names are replaced."""
    workers_find_package(documents)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield identify_texts(texts.tolist(), model)

    kept = [c for c in documents.columns if c not in outputs]
    found = documents.select(*kept, identify(F.col(text)).alias("_language"))
    return found.select(*kept, F.col("_language.lang_pred").alias(outputs[0]), F.col("_language.score").alias(outputs[1]))
