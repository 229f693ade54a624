"""Shared steps of the text classifiers: the training fold, and bounded samples of labelled texts."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import viewtally
from viewtally.llm.storage import stored

SAMPLE_SLICES = 1_000_000


def is_held_out(doc_id: Column, folds: int = 5, remainder: int = 0) -> Column:
    """True for documents kept out of training: crc32 of the id's text has ``remainder`` modulo ``folds``.

    A null id is not held out (it never carries a label either).
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == remainder, F.lit(False))


def sample_per_label(labelled: DataFrame, per_label: int, max_rows: int = 100_000) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of doc_id; fewer of each if all would exceed ``max_rows``.

    ``labelled`` has (doc_id, label). The choice is a filter with one fraction per label, so no group of
    rows meets in one task and the same ids are chosen on every run. Every label has one row at least.
    """
    slice_no = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_SLICES))
    known = labelled.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    per_label = min(per_label, max_rows / max(known.select("label").distinct().count(), 1))
    counts = known.groupBy("label").agg(F.count("*").alias("count"), F.min(slice_no).alias("first_slice"))
    fractions = counts.select("label", "first_slice", F.least(F.lit(1.0), per_label / F.col("count")).alias("fraction"))
    return (
        known.join(F.broadcast(fractions), "label")
        .where((slice_no < F.col("fraction") * SAMPLE_SLICES) | (slice_no == F.col("first_slice")))
        .select("doc_id", "label")
        .dropDuplicates(["doc_id"])
    )


def collect_texts(documents: DataFrame, chosen: DataFrame, max_chars: int) -> pd.DataFrame:
    """The chosen documents' whole (text, label) on the driver, in a fixed order.

    Texts of any length take part. Labels share a budget of ``max_chars`` characters in all: where a label's texts
    exceed its part, fewer of its rows are taken, chosen by a hash of doc_id, and its shortest text always is.
    ``chosen`` is a bounded sample, so it is broadcast; one row is taken of documents that share an id.
    """
    texts = documents.select("doc_id", "text").where(F.length("text") > 0)
    joined = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("row"))
    slice_no = F.pmod(F.xxhash64("doc_id", F.lit("budget")), F.lit(SAMPLE_SLICES)).alias("slice_no")
    sample = stored(joined.select("doc_id", "row.*", slice_no))
    per_label = max_chars / max(sample.select("label").distinct().count(), 1)
    lengths = sample.groupBy("label").agg(F.sum(F.length("text")).alias("chars"), F.min(F.struct(F.length("text"), "doc_id")).alias("shortest"))
    within = (F.col("slice_no") * F.col("chars") < per_label * SAMPLE_SLICES) | (F.col("doc_id") == F.col("shortest.doc_id"))
    rows = sample.join(F.broadcast(lengths), "label").where(within).select("doc_id", "text", "label").toPandas()
    return rows.sort_values("doc_id", ignore_index=True)[["text", "label"]]


def slices(texts: Iterable[str | None], max_rows: int = 500, max_chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """A batch of texts in parts of bounded size; a longer text is a part of its own."""
    part, chars = [], 0
    for text in texts:
        size = len(text) if text else 0
        if part and (len(part) == max_rows or chars + size > max_chars):
            yield part
            part, chars = [], 0
        part.append(text)
        chars += size
    if part:
        yield part


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker stays alive beside the JVM after its task, also through stages without one."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def workers_find_package(df: DataFrame) -> None:
    """Let Python workers started on this machine import the package from where this process did."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(viewtally.__file__)))
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", root)
