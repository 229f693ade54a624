"""Byte-pair encoding with content-defined chunk reuse, and decoding.

A rolling hash over the characters cuts texts into chunks whose borders depend on content alone, so a
passage shared by many documents gives the same chunks in each. Every worker encodes a chunk once and
reuses the result. Cuts may fall inside a word: each join is repaired by encoding the span between the
nearest white space on both sides as one piece, so the ids equal those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewtally.llm.training import release_memory, slices, workers_find_package

SPACE = re.compile(r"[ \n]")
WINDOW = 16


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def chunk_borders(text: str, average: int) -> np.ndarray:
    """Positions where the hash of the last 16 characters is 0 modulo ``average`` (and so one in ``average`` is a cut)."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(chars) <= WINDOW:
        return np.empty(0, np.int64)
    rolled, factor = chars.copy(), np.uint32(0x01000193)
    for width in (1, 2, 4, 8):
        rolled = rolled[width:] + rolled[:-width] * factor
        factor = np.uint32(int(factor) ** 2 & 0xFFFFFFFF)
    mixed = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(8)
    return np.flatnonzero(mixed % np.uint32(average) == 0) + WINDOW


def _groups(words: list[str], size: int = 256) -> list[list[str]]:
    return [words[i:i + size] for i in range(0, len(words), size)]


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping the ids of chunks and words already seen (bounded memory).

    Ids are bytes: little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer: Tokenizer, average_chunk: int = 512, kept_chars: int = 4_000_000, kept_words: int = 150_000):
        self.tokenizer = tokenizer
        self.average_chunk = average_chunk
        self.kept_chars, self.kept_words = kept_chars, kept_words
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {"": b""}
        self.chunk_chars = 0
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    def _learn_words(self, words: list[str]) -> None:
        """Encode new words, a few hundred at a time in one text; white space never joins two words' tokens."""
        # A final full stop or comma after an ASCII letter is a token of its own, so "end." is "end" and ".". Other letters
        # may be normalised to end in a combining mark, which joins the full stop.
        is_pointed = lambda w: w[-1] in ".," and w[:-1].isalpha() and w[-2].isascii()
        pointed = [w for w in words if is_pointed(w)]
        new = {w for w in words if not is_pointed(w)} | {w[:-1] for w in pointed} | {".", ","}
        new = {w for w in new if w not in self.words}
        groups = [(g, True) for g in _groups([w for w in new if w.isalpha()])]
        groups += [(g, False) for g in _groups([w for w in new if not w.isalpha()])]
        texts = [" ".join(g) for g, _ in groups]
        for (group, is_plain), text, encoding in zip(groups, texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4")
            cuts = np.flatnonzero(self.ends_word[ids]) + 1
            if not is_plain or len(cuts) != len(group):
                offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
                token_starts = np.fromiter((start for start, _ in offsets), np.int64, len(offsets))
                cuts = np.searchsorted(token_starts, np.cumsum([len(w) + 1 for w in group]))
            data, start = ids.tobytes(), 0
            for word, cut in zip(group, cuts.tolist()):
                self.words[word] = data[4 * start:4 * cut]
                start = cut
        for word in pointed:
            self.words[word] = self.words[word[:-1]] + self.words[word[-1]]

    def spans(self, text: str) -> list[str]:
        """The chunks of a text, each cut moved on to the next white space, so that no word is cut in two."""
        out, start = [], 0
        for border in chunk_borders(text, self.average_chunk).tolist():
            if border > start and (space := SPACE.search(text, border)):
                out.append(text[start:space.start()])
                start = space.start()
        out.append(text[start:])
        return out

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each whole text; null is empty."""
        spans = [self.spans(t) if t else [] for t in texts]
        fresh = {s: SPACE.split(s) for own in spans for s in own if s not in self.chunks}
        if len(self.words) > self.kept_words:
            self.words = {"": b""}
        self._learn_words(list({w for words in fresh.values() for w in words if w not in self.words}))
        word_ids = self.words.__getitem__
        encoded = {s: b"".join(map(word_ids, words)) for s, words in fresh.items()}
        result = [b"".join([self.chunks[s] if s in self.chunks else encoded[s] for s in own]) for own in spans]
        self.chunk_chars += sum(map(len, fresh))
        if self.chunk_chars > self.kept_chars:
            self.chunks, self.chunk_chars = {}, 0
        else:
            self.chunks.update(encoded)
        return result

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=4)
def worker_encoder(path: str, average_chunk: int) -> ChunkEncoder:
    """One encoder per worker process, so that later tasks reuse what earlier ones encoded."""
    return ChunkEncoder(load_tokenizer(path), average_chunk)


def encode_texts(documents: DataFrame, tokenizer_file: str, text: str = "text", average_chunk: int = 512) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` for every whole text.

    Special strings in a text are encoded as the tokenizer does by default; none are added. Null texts
    are encoded like empty ones: no ids, and an empty decoded text.
    """
    workers_find_package(documents)
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    file_name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]

    @F.pandas_udf("token_ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(SparkFiles.get(file_name), average_chunk)
        for texts in batches:
            for part in slices(texts):  # passed on a few texts at a time, so that a worker never holds a whole batch encoded and decoded
                ids = encoder.encode(part)
                yield pd.DataFrame({"token_ids": ids, "decoded": [encoder.decode(i) for i in ids]})
            release_memory()

    return documents.withColumn("_encoded", encode(F.col(text))).select("*", "_encoded.*").drop("_encoded")
