"""Toxicity scores from subword-bag embeddings.

Every word is a bag of hashed character n-grams, so a misspelling never seen in training still
shares most of its vectors with the words it imitates. A passage (a run of consecutive words) is the
average of its words' vectors, and one starts at every word; a linear softmax on top is trained jointly with the embeddings. A text
is as toxic as its most toxic passage, so a few insults in a long text are not averaged away.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.training import collect_texts, release_memory, sample_per_label, slices, workers_find_package

WORD = re.compile(r"[^\W\d_]+")
# Longer runs of letters (scripts without spaces, run-together text) are cut into pieces that overlap by half.
LONGEST_WORD, PIECE = 40, 16
# Words whose logits a worker remembers.
KEPT_WORDS = 100_000


@dataclass(frozen=True)
class Settings:
    """Training parameters; the sample holds about ``documents_per_label`` toxic and as many clean texts, of ``max_chars`` characters in all.

    The ``telling_`` values say which words are also learnt misspelt: those with that many places in toxic texts, or
    places for that share of them, and at most that many forms. Such passages weigh ``altered_share`` of the toxic texts.
    """

    documents_per_label: int = 2500
    max_chars: int = 40_000_000
    buckets: int = 1 << 16
    dimensions: int = 8
    passage_words: int = 4
    telling_places: int = 10
    telling_share: float = 0.02
    telling_forms: int = 4
    altered_share: float = 0.3
    epochs: int = 100
    epochs_per_choice: int = 20
    learning_rate: float = 0.1
    seed: int = 7


@dataclass(frozen=True)
class Model:
    """Per-bucket logit (embedding times softmax weights), bias, and passage length in words."""

    bucket_logit: np.ndarray
    bias: float
    passage_words: int


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)


def words_of(text: str) -> list[str]:
    """The text's words in lower case; very long runs of letters as overlapping pieces."""
    words = WORD.findall(text.lower())
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    pieces = lambda w: [w[i:i + PIECE] for i in range(0, len(w) - PIECE // 2, PIECE // 2)] if len(w) > LONGEST_WORD else [w]
    return [piece for w in words for piece in pieces(w)]


def _passage_means(logits: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int, full: int) -> np.ndarray:
    """Mean logit of each passage, from running sums; one shorter than ``full`` words counts as filled up with neutral ones."""
    sums = np.concatenate([[0.0], np.cumsum(logits, dtype=np.float64)])
    return (sums[starts + sizes] - sums[starts]) / full


def subwords(words: Sequence[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word's character 3- to 5-grams (with boundary marks), and how many each word has.

    Words are lower case.
    """
    marked = [f"<{w}>" for w in words]
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    word = np.repeat(np.arange(len(marked)), sizes)
    left = np.repeat(_starts(sizes) + sizes, sizes) - np.arange(len(chars))
    grams, owners = [], []
    rolling = chars.copy()
    for n in range(2, 6):
        rolling = rolling[:-1] * np.uint64(1_000_003) + chars[n - 1:]
        if n >= 3:
            inside = left[: len(rolling)] >= n
            mixed = rolling[inside] * np.uint64(0x9E3779B97F4A7C15)
            grams.append(((mixed >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32))
            owners.append(word[: len(rolling)][inside])
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    return grams[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(marked))


def _presence_log_odds(texts: Sequence[np.ndarray], bag: np.ndarray, bag_start: np.ndarray, bag_size: np.ndarray, y: np.ndarray,
                       n_buckets: int, prior: float = 10.0) -> np.ndarray:
    """Smoothed log-odds of each subword's presence in toxic against clean texts: the embeddings' starting point."""
    seen = np.zeros((2, n_buckets))
    for ids, label in zip(texts, y):
        words = np.unique(ids)
        seen[int(label), np.unique(bag[_covered(bag_start[words], bag_size[words])[0]])] += 1
    share = y.mean()
    return np.log((seen[1] + prior * share) / share) - np.log((seen[0] + prior * (1 - share)) / (1 - share))


def _covered(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions covered by the given ranges, and which range each belongs to."""
    row = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(row)) - _starts(sizes)[row] + starts[row], row


def _misspellings(word: str, rng: np.random.Generator) -> set[str]:
    """The word with one letter doubled, swapped with the next, or replaced by another of its alphabet's letters."""
    letters = sorted(set(word) | {chr(ord(c) + step) for c in word for step in (-2, -1, 1, 2)})
    letters = [c for c in letters if WORD.fullmatch(c)]
    altered = set()
    for i, letter in enumerate(word):
        altered |= {word[:i] + letter + word[i:], word[:i] + word[i + 1:i + 2] + letter + word[i + 2:]}
        altered |= {word[:i] + other + word[i + 1:] for other in rng.choice(letters, 3)}
    return altered - {word}


def _pieces(word: str, size: int = 4) -> set[str]:
    return {word[i:i + size] for i in range(max(len(word) - size, 0) + 1)}


def _places(texts: Sequence[np.ndarray], n_words: int) -> np.ndarray:
    """Between how many different pairs of neighbours each word stands in the texts (arrays of word numbers)."""
    if not texts:
        return np.zeros(n_words, np.int64)
    edge = np.array([n_words], np.int32)
    tokens = np.concatenate([edge, *(part for text in texts for part in (text, edge))])
    place = tokens[1:-1].astype(np.uint64)
    for neighbour in (tokens[:-2], tokens[2:]):
        place *= np.uint64(0x9E3779B97F4A7C15)
        place ^= place >> np.uint64(32)
        place += neighbour.astype(np.uint64)
    _, first = np.unique(place, return_index=True)
    return np.bincount(tokens[1:-1][first], minlength=n_words + 1)[:n_words]


def _telling_words(words: Sequence[str], toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, settings: Settings) -> list[str]:
    """Words with many ``toxic`` places, and hardly any ``clean`` ones for themselves or for words built alike.

    Copies of one text share a word's neighbours, so what a few copied texts happen to say is not taken for an insult.
    A stem with many forms is left out: its forms teach each other what they share.
    """
    enough = max(settings.telling_places, settings.telling_share * n_toxic)
    telling = [words[i] for i in np.flatnonzero((toxic >= enough) & (toxic >= 20 * n_toxic / n_clean * (clean + 1)))]
    wanted = set().union(*map(_pieces, telling))
    common = set().union(*(_pieces(words[i]) & wanted for i in np.flatnonzero(clean > 2)))
    telling = [w for w in telling if 2 * len(_pieces(w) & common) <= len(_pieces(w))]
    stems = Counter(w[:4] for w in telling)
    return sorted(w for w in telling if stems[w[:4]] <= settings.telling_forms)


def altered_passages(texts: Sequence[np.ndarray], labels: np.ndarray, words: Sequence[str], settings: Settings) -> list[list[str]]:
    """Each telling word as it is and misspelt, among words of clean texts: toxic passages to learn from beside the real ones.

    A text is learnt from its worst passage, so a word that always has worse company would not be learnt otherwise.
    ``texts`` are arrays of places in ``words``.
    """
    rng = np.random.default_rng(settings.seed)
    clean = [text for text, label in zip(texts, labels) if not label]
    in_clean = _places(clean, len(words))
    in_toxic = _places([text for text, label in zip(texts, labels) if label], len(words))
    passages = []
    for word in _telling_words(words, in_toxic, in_clean, len(texts) - len(clean), len(clean), settings):
        altered = _misspellings(word, rng)
        harmless = {words[i] for i in np.flatnonzero(in_clean) if words[i] in altered}
        for form in sorted({word} | altered - harmless):
            text = clean[rng.integers(len(clean))]
            start = rng.integers(len(text))
            company = [words[i] for i in text[start:start + settings.passage_words - 1]]
            place = rng.integers(len(company) + 1)
            passages.append([*company[:place], form, *company[place:]])
    return passages


def train(texts: Sequence[str], labels: Sequence[int], settings: Settings = Settings()) -> Model:
    """Fit embeddings and softmax weights together by full-batch Adam.

    Each text is represented by its most toxic passage under the current model, which is how it is
    scored later. With one class only, or no words at all, the model always returns that class.
    """
    word_ids: dict[str, int] = {}
    number = lambda words: np.fromiter((word_ids.setdefault(w, len(word_ids)) for w in words), np.int32)
    numbered = [(ids, float(label)) for text, label in zip(texts, labels) if len(ids := number(words_of(text)))]
    kept, y = [ids for ids, _ in numbered], np.array([label for _, label in numbered])
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(settings.buckets, np.float32), 20.0 if len(y) and y[0] else -20.0, settings.passage_words)
    n_texts = len(y)
    altered = altered_passages(kept, y, list(word_ids), settings)
    importance = np.append(np.ones(len(y)), np.full(len(altered), settings.altered_share * y.sum() / max(len(altered), 1)))
    importance /= importance.sum()
    kept += map(number, altered)
    y = np.append(y, np.ones(len(altered)))

    words = list(word_ids)
    parts = [subwords(words[i:i + 20_000], settings.buckets) for i in range(0, len(words), 20_000)]
    bag, bag_size = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    bag_start = _starts(bag_size)
    del parts, words, word_ids
    n_words = np.array([len(k) for k in kept])
    tokens, text_start = np.concatenate(kept), _starts(n_words)
    n_passages = np.maximum(n_words - settings.passage_words + 1, 1)
    passage_start, passage_text = _covered(text_start, n_passages)
    passage_size = np.minimum(n_words, settings.passage_words)[passage_text]
    first_passage = _starts(n_passages)

    log_odds = _presence_log_odds(kept[:n_texts], bag, bag_start, bag_size, y[:n_texts], settings.buckets)
    rng = np.random.default_rng(settings.seed)
    direction = np.ones(settings.dimensions) / np.sqrt(settings.dimensions)
    embeddings = log_odds[:, None] * direction * settings.passage_words + rng.normal(0, 0.01, (settings.buckets, settings.dimensions))
    head = np.stack([-direction, direction], axis=1) / 2 + rng.normal(0, 0.01, (settings.dimensions, 2))
    bias = np.array([2.0, -2.0])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (embeddings, head, bias)]
    for step in range(settings.epochs):
        if step % settings.epochs_per_choice == 0:
            margin = (embeddings @ (head[:, 1] - head[:, 0])).astype(np.float32)[bag]
            word_margin = np.add.reduceat(margin, bag_start) / bag_size
            passage_margin = _passage_means(word_margin[tokens], passage_start, passage_size, settings.passage_words)
            highest = np.flatnonzero(passage_margin == np.maximum.reduceat(passage_margin, first_passage)[passage_text])
            chosen = highest[np.flatnonzero(np.diff(passage_text[highest], prepend=-1))]
            place, row = _covered(passage_start[chosen], passage_size[chosen])
            words = tokens[place]
            place, token = _covered(bag_start[words], bag_size[words])
            buckets, text_row = bag[place], row[token]
            weight = 1 / (bag_size[words][token] * settings.passage_words)
            row_start = np.flatnonzero(np.diff(text_row, prepend=-1))
        text_vectors = np.add.reduceat(embeddings[buckets] * weight[:, None], row_start, axis=0)
        logits = text_vectors @ head + bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(y)), y.astype(int)] -= 1
        error *= importance[:, None]
        back = error @ head.T
        gradient = np.stack([np.bincount(buckets, back[text_row, d] * weight, settings.buckets)
                             for d in range(settings.dimensions)], axis=1)
        parts = ((embeddings, gradient), (head, text_vectors.T @ error), (bias, error.sum(axis=0)))
        for (value, slope), (mean, square) in zip(parts, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            corrected = np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-8
            value -= settings.learning_rate * mean / (1 - 0.9 ** (step + 1)) / corrected
    return Model((embeddings @ (head[:, 1] - head[:, 0])).astype(np.float32), float(bias[1] - bias[0]), settings.passage_words)


def score_texts(texts: Sequence[str | None], model: Model, word_logits: dict[str, float]) -> np.ndarray:
    """Probability that each text is toxic; ``word_logits`` carries known words between calls."""
    found = [words_of(text) if text else [] for text in texts]
    new = list({w for words in found for w in words if w not in word_logits})
    for start in range(0, len(new), 50_000):
        part = new[start:start + 50_000]
        buckets, sizes = subwords(part, len(model.bucket_logit))
        word_logits.update(zip(part, (np.add.reduceat(model.bucket_logit[buckets], _starts(sizes)) / sizes).tolist()))
    out = np.full(len(texts), model.bias)
    for i, words in enumerate(found):
        if words:
            logits = np.fromiter(map(word_logits.__getitem__, words), np.float64, len(words))
            size = min(len(words), model.passage_words)
            out[i] += _passage_means(logits, np.arange(len(words) - size + 1), size, model.passage_words).max()
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Train on a bounded sample of ``documents`` (doc_id, text) that ``labels`` (doc_id, label 0/1) covers."""
    sample = collect_texts(documents, sample_per_label(labels, settings.documents_per_label), settings.max_chars)
    return train(sample["text"], sample["label"], settings)


def toxicity_score(documents: DataFrame, model: Model, text: str = "text", output: str = "score") -> DataFrame:
    """Add ``output``: the probability (0 to 1) that the whole text is toxic; null and empty texts get the base score."""
    workers_find_package(documents)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        word_logits: dict[str, float] = {}
        for texts in batches:
            scores = []
            for part in slices(texts):
                scores.append(score_texts(part, model, word_logits))
                if len(word_logits) > KEPT_WORDS:
                    word_logits.clear()
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")
        texts = None
        word_logits.clear()
        release_memory()

    return documents.withColumn(output, score(F.col(text)))
