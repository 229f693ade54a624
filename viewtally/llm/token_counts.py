"""Exact token counts at every prefix of a text, for a sentencepiece byte-pair vocabulary.

No piece of such a vocabulary continues past the start of the next word, so a text is a row of
independent words: the count at the end of a word is the count before it plus the word's own, which is
found once per worker. Within a word, dynamic programming over its prefixes finds the last piece of each
prefix: the one that ends there and that the tokenizer leaves apart from the last piece of what precedes
it. The counts are a column, so "how many tokens are the first n characters" and "how much text fits a
budget" are look-ups in it, without encoding any text again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from viewtally.llm.training import slices, workers_find_package

MARK = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")


@lru_cache(maxsize=4)
def load_processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


class PrefixCounter:
    """Token counts of text prefixes; keeps the counts of words and the pairs of pieces already seen."""

    def __init__(self, processor: SentencePieceProcessor, kept_pairs: int = 500_000):
        self.processor = processor
        self.kept_pairs = kept_pairs
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        ordinary = [not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)) for i in range(len(pieces))]
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        # Of the last word's prefixes: token counts, last pieces, and where the current piece can start.
        self.path: tuple[list[int], list[str], list[int]] = [0], [""], [0]
        # Only pieces that merging can arrive at; encoding one alone shows it.
        self.pieces = {p for p, keep in zip(pieces, ordinary) if keep and self._stay_apart("", p)}
        # Two neighbouring characters -> length of the longest piece that ends with them; 1 if they only occur further inside.
        self.reach = {p[i:i + 2]: 1 for p in self.pieces for i in range(len(p) - 1)}
        for piece in sorted(self.pieces, key=len):
            if len(piece) > 1:
                self.reach[piece[-2:]] = len(piece)
        if any(re.search(f"[^{MARK}]{MARK}|\n", p) for p in self.pieces):
            raise ValueError("the vocabulary has pieces that span words or lines")

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the tokenizer splits ``left + right`` into just these two pieces."""
        known = self.apart.get((left, right))
        if known is None:
            # The line feed has no piece, so nothing merges with the mark the processor puts first.
            known = self.processor.encode("\n" + left + right, out_type=str)[2:] == ([left, right] if left else [right])
            self.apart[left, right] = known
        return known

    def word_counts(self, word: str, shared: int = 0) -> list[int]:
        """Token counts of the prefixes of one word, from none to all of its characters.

        The first ``shared`` characters are those of the word before, whose counts are kept.
        """
        counts, last, firsts = self.path
        del counts[shared + 1:], last[shared + 1:], firsts[shared + 1:]
        pieces, reach, apart = self.pieces, self.reach, self.apart
        first = firsts[-1]  # no piece crosses this position, as none has the two characters around it
        for end in range(shared + 1, len(word) + 1):
            longest = reach.get(word[end - 2:end]) if end > 1 else 1
            if longest is None:
                first, longest = end - 1, 1
            firsts.append(first)
            for start in range(max(first, end - longest), end):
                piece = word[start:end]
                if piece not in pieces:
                    continue
                if start == first or apart.get(pair := (last[start], piece)) or (pair not in apart and self._stay_apart(*pair)):
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # a character without a piece is written as its bytes, which never merge
                counts.append(counts[end - 1] + len(word[end - 1].encode("utf-8", "replace")))
                last.append("")
        return counts

    def learn(self, texts: Iterable[str | None]) -> None:
        """Count the prefixes of all words of the texts; of the words known before, only those that occur again are kept."""
        words = {w for text in texts for w in self._words(text or "")}
        self.known = {w: counts for w in words if (counts := self.known.get(w))}
        if len(self.apart) > self.kept_pairs:
            self.apart = {}
        self._add(w for w in words if w not in self.known)

    def _add(self, words: Iterable[str]) -> None:
        """Count the prefixes of new words. In sorted order, neighbours share most of their characters."""
        before = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            self.known[word] = array("i", self.word_counts(word, shared)[1:]).tobytes()
            before = word

    def _words(self, text: str) -> list[str]:
        return WORD.findall(MARK + text.replace(" ", MARK)) if text else []

    def prefix_counts(self, text: str | None) -> np.ndarray:
        """Element n is the token count of the text's first n characters."""
        words = self._words(text or "")
        if not words:
            return np.zeros(1, np.int32)
        try:
            own = list(map(self.known.__getitem__, words))
        except KeyError:
            self._add({w for w in words if w not in self.known})
            own = list(map(self.known.__getitem__, words))
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        counts = np.frombuffer(b"".join(own), np.int32)
        totals = counts[np.cumsum(sizes) - 1]
        counts = counts + np.repeat(np.cumsum(totals, dtype=np.int32) - totals, sizes)
        counts[0] = 0  # the mark that the processor puts first
        return counts

    def count(self, text: str | None) -> int:
        """The count at the text's last prefix."""
        return int(self.prefix_counts(text)[-1])


@lru_cache(maxsize=4)
def worker_counter(path: str) -> PrefixCounter:
    """One counter per worker process, so that later tasks reuse what earlier ones found."""
    return PrefixCounter(load_processor(path))


def count_prefixes(documents: DataFrame, model_file: str, text: str = "text", output: str = "prefix_counts") -> DataFrame:
    """Add ``output``: element n is the exact token count of the text's first n characters, without begin or end marks (null: [0])."""
    workers_find_package(documents)
    documents.sparkSession.sparkContext.addFile(model_file)
    file_name = model_file.rstrip("/").rsplit("/", 1)[-1]

    @F.pandas_udf("array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(SparkFiles.get(file_name))
        for texts in batches:
            # Many texts are learnt at once, as more words share more; their counts are passed on a few texts at a time.
            for part in slices(texts, max_rows=2500, max_chars=10_000_000):
                counter.learn(part)
                for few in slices(part, max_rows=200):
                    yield pd.Series([counter.prefix_counts(t) for t in few], dtype=object)

    return documents.withColumn(output, count(F.col(text)))


def count_tokens(documents: DataFrame, model_file: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add ``output``: the exact token count of every whole text, which is the count at its last prefix (null: 0)."""
    counted = count_prefixes(documents, model_file, text, "_prefix_counts")
    return counted.withColumn(output, F.element_at("_prefix_counts", -1).cast("long")).drop("_prefix_counts")


def truncate_to_budget(documents: DataFrame, model_file: str, budget: int, text: str = "text", prefix_counts: str = "prefix_counts") -> DataFrame:
    """Cut every text to its longest prefix of at most ``budget`` tokens (null stays null).

    Reads the column ``prefix_counts`` of ``count_prefixes``; without one, the prefixes are counted here. The column is
    cut along with the text.
    """
    is_counted = prefix_counts in documents.columns
    counted = documents if is_counted else count_prefixes(documents, model_file, text, prefix_counts)
    fits = F.array_max(F.transform(prefix_counts, lambda count, n: F.when(count <= budget, n)))
    cut = counted.withColumn("_fits", F.coalesce(fits, F.lit(0))).withColumn(text, F.col(text).substr(F.lit(1), F.col("_fits")))
    if is_counted:
        return cut.withColumn(prefix_counts, F.slice(prefix_counts, F.lit(1), F.col("_fits") + 1)).drop("_fits")
    return cut.drop("_fits", prefix_counts)
