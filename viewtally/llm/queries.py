"""Corpus-preparation queries over a folder of Parquet tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import bpe, decontamination, filter_audit, kneser_ney, language, line_dedup, mixing, quality, resampling, simhash, token_counts, toxicity
from viewtally.llm.storage import stored
from viewtally.llm.training import is_held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _training(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Documents, and the labels of those that are not held out."""
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col(label).alias("label"))
    return _table(spark, data_dir, "documents"), labels.where(~is_held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    documents, labels = _training(spark, data_dir, "toxic")
    scored = toxicity.toxicity_score(documents.select("doc_id", "text"), toxicity.fit(documents, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    documents, labels = _training(spark, data_dir, "quality")
    scored = quality.quality_score(documents.select("doc_id", "text"), quality.fit(documents, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document's text, learnt from the known languages of four fifths of them."""
    documents = _table(spark, data_dir, "documents")
    model = language.fit(documents.where(~is_held_out(F.col("doc_id"))))
    identified = language.identify_language(documents.select("doc_id", "text"), model)
    return identified.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), _tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Exact token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), _tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after later copies of repeated line runs are deleted."""
    shortened = line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return shortened.select("doc_id", "text", "n_lines", "n_removed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also one with other numbers, names or units."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a word-pair model of six sevenths of them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", is_held_out(F.col("doc_id"), 7, 2).alias("held_out"))
    model = kneser_ney.fit(documents.where("NOT held_out"))
    scored = kneser_ney.log_probability(documents, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def filter_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters keep, remove and lose per language, for each of the 120 orders they can run in."""
    marks = filter_audit.mark_failures(_table(spark, data_dir, "documents"), keep=("lang",))
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labelled = marks.join(labels, "doc_id", "left").select(
        F.coalesce("lang", F.lit("")).alias("part"), *"ABCDE", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.filter_interactions(labelled, "ABCDE", measures=("good", "toxic"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for word use like the benchmark's; all documents are returned, undrawn ones without a rank."""
    drawn = resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that is half as long again as the corpus; sources weigh 3, 1, 2 in turn."""
    measured = mixing.measure(_table(spark, data_dir, "documents"))
    sizes = mixing.source_sizes(measured)
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sizes)}
    sources = mixing.plan_sources(sizes, weights, share=1.5, max_repeats=2)
    placed = stored(mixing.lay_out(measured, sources))
    return mixing.words_taken(placed, mixing.mix(placed, sources)).select("doc_id", "size", "source_size", "target", "taken")
