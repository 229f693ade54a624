"""Prepares the ``documents`` table for language-model training: a row of stages, each storing what it keeps.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps, with their columns; the last one
returns the encoded corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import bpe, decontamination, line_dedup, simhash, toxicity
from viewtally.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity, learnt from the labelled ones, is below one half."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.toxicity_score(docs, toxicity.fit(docs, labels), output="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of long line runs; documents that held nothing else go."""
    shortened = line_dedup.remove_repeated_lines(docs, counts=("_n_lines", "_n_removed"))
    kept = shortened.where((F.col("_n_removed") == 0) | F.col("text").rlike(line_dedup.WORD))
    return kept.withColumn("n_chars", F.when(F.col("_n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    key = line_dedup.document_key()
    groups = stored(simhash.near_duplicate_groups(docs.withColumn("_key", key), keep=("_key",)))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    kept = groups.groupBy("component").agg(F.min(order).alias("kept"))
    dropped = groups.join(kept, "component").where(F.col("_key") != F.col("kept._key")).select("_key").distinct()
    repeated = groups.groupBy("_key").count().where("count > 1").select("_key")
    marked = docs.withColumn("_key", key)
    # Rows repeated with id and text share a key: they are few, and one of each stays.
    once = marked.join(dropped.union(repeated), "_key", "left_anti")
    again = marked.join(repeated, "_key", "left_semi").join(dropped, "_key", "left_anti").dropDuplicates(["_key"])
    return once.union(again).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    marked = docs.withColumn("_key", line_dedup.document_key())
    leaks = decontamination.contaminated(marked, benchmark, key="_key").select("_key").distinct()
    return marked.join(leaks, "_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) of every document kept."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
