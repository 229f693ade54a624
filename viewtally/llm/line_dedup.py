"""Removal of repeated runs of lines across documents.

Documents are sequences of line ids. Prefix doubling ranks their suffixes by the first 1, 2, 4, 8, … lines:
each round sorts the distinct pairs (rank here, rank that many lines further on), and suffixes whose rank is
unique drop out, since no repeated run starts there. Suffixes that agree on their first n lines are one
interval of the suffix array with a common prefix of n lines; two overlapping ranks identify it for any n.
Of every interval the first occurrence stays, and the lines of the later ones are deleted. A maximal
repeated run is covered exactly by the shortest intervals in it that reach the minimum length, so the ranks
are only needed to that depth. Shorter runs count once they recur in many documents; then each of their lines
does too, so these are found line by line.

Blank lines are no part of any run: lines on either side of one are neighbours, and the blank line itself stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.storage import stored
from viewtally.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Identifies a document by id and text; rows repeated with both are the same document."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def _join_spread(rows: DataFrame, table: DataFrame, keys: list[str], copies: str) -> DataFrame:
    """``rows`` (with key and pos) joined to the stored ``table``, which has one row per ``keys`` and how many ``copies`` rows has of them.

    Keys with more copies than a tenth of an average task's rows are dealt over several tasks; there can only be so many of them.
    """
    tasks = 10 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max((table.agg(F.sum(copies)).first()[0] or 0) // tasks, 100)
    parts = F.ceil(F.col(copies) / most)
    hot = table.where(F.col(copies) > most).select(*keys, parts.alias("_parts"))
    dealt = rows.join(broadcast_if_small(hot), keys, "left").withColumn("_part", F.pmod(F.xxhash64("key", "pos"), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    return dealt.join(table.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))), [*keys, "_part"]).drop("_part", copies)


def _first_ranks(documents: DataFrame, text: str) -> DataFrame:
    """Lines (key, doc_id, pos, words, rank) that occur more than once; pos counts lines with words, the rank stands for the line's text.

    Rows repeated with id and text are one document, so their lines are listed once.
    """
    # The key hashes the whole text: behind a generator it is computed once, not for every line.
    split = F.struct(document_key(text=text).alias("key"), F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    texts = documents.select("doc_id", F.explode(F.array(split)).alias("d"))
    lines = texts.select(F.col("d.key").alias("key"), "doc_id", F.posexplode("d.lines").alias("pos", "line"))
    lines = lines.select("key", "doc_id", "pos", F.xxhash64("line").alias("rank"), F.hash("line").alias("check"), F.regexp_count("line", F.lit(WORD)).alias("words"))
    repeated = stored(lines.groupBy("rank", "check").agg(F.count("*").alias("copies")).where("copies > 1"))
    return _join_spread(lines, repeated, ["rank", "check"], "copies").select("key", "doc_id", "pos", "words", "rank").distinct()


def _doubled(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks (key, pos, rank) of suffixes by twice as many lines, of those that still occur more than once."""
    ahead = Window.partitionBy("key").orderBy("pos").rangeBetween(length, length)
    pairs = ranks.select("key", "pos", "rank", F.max("rank").over(ahead).alias("next")).where("next IS NOT NULL")
    named = pairs.groupBy("rank", "next").count().where("count > 1").orderBy("rank", "next")
    named = stored(named.select("rank", "next", F.monotonically_increasing_id().alias("name")))
    return pairs.join(named, ["rank", "next"]).select("key", "pos", F.col("name").alias("rank"))


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(key, doc_id, start, length): from and up to every line, the fewest lines that hold ``min_words`` words."""
    here = Window.partitionBy("key").orderBy("pos")
    line = F.struct("pos", "words")
    forward = F.collect_list(line).over(here.rowsBetween(0, min_words - 1))
    backward = F.reverse(F.collect_list(line).over(here.rowsBetween(1 - min_words, 0)))

    def reach(near: Column) -> Column:
        """How many of the nearest lines are needed; 0 if they run out or are interrupted by other lines."""
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))
        step = lambda s, x: F.when(s.words >= min_words, s).otherwise(F.struct((s.n + 1).alias("n"), (s.words + x.words).alias("words")))
        total = F.aggregate(near, start, step)
        unbroken = F.abs(F.element_at(near, F.greatest(total.n, F.lit(1))).pos - F.col("pos")) == total.n - 1
        return F.when((total.words >= min_words) & unbroken, total.n).otherwise(0)

    long_line = F.col("words") >= min_words
    short = lines.select("key", "doc_id", "pos", "words", forward.alias("after"), backward.alias("before"))
    sized = short.select("key", "doc_id", "pos", F.when(long_line, 1).otherwise(reach(F.col("after"))).alias("down"),
                         F.when(long_line, 1).otherwise(reach(F.col("before"))).alias("up"))
    runs = F.array_distinct(F.array(F.struct(F.col("pos").alias("start"), F.col("down").alias("length")),
                                    F.struct((F.col("pos") - F.col("up") + 1).alias("start"), F.col("up").alias("length"))))
    return sized.select("key", "doc_id", F.explode(runs).alias("run")).select("key", "doc_id", "run.*").where("length > 0").distinct()


def _place(pos: str) -> Column:
    """Orders copies: by doc_id (nulls last) and position."""
    return F.struct(F.col("doc_id").isNull(), "doc_id", "key", pos)


def _later_common_lines(lines: DataFrame, min_words: int, min_documents: int) -> DataFrame:
    """(key, pos) of later copies of lines under ``min_words`` words that ``min_documents`` documents share."""
    short = lines.where(F.col("words") < min_words).withColumn("place", _place("pos"))
    in_document = short.groupBy("rank", "key").agg(F.min("place").alias("place"), F.count("*").alias("lines"))
    common = in_document.groupBy("rank").agg(F.count("*").alias("documents"), F.min("place").alias("first"), F.sum("lines").alias("copies"))
    common = stored(common.where(F.col("documents") >= min_documents).drop("documents"))
    return _join_spread(short, common, ["rank"], "copies").where("place <> first").select("key", "pos")


def repeated_lines(documents: DataFrame, text: str = "text", min_words: int = 20, min_documents: int = 5) -> DataFrame:
    """(key, pos) of every line in a later copy of a repeated run of lines; pos counts lines with words from 0.

    A run counts if it holds at least ``min_words`` words, however rare it is, or if at least ``min_documents``
    documents share it, however short it is. The first copy, by doc_id (nulls last) and position, stays. Words are parted by
    ASCII white space.
    """
    lines = stored(_first_ranks(documents, text))
    common = _later_common_lines(lines, min_words, min_documents)
    return _later_long_runs(lines, min_words).union(common).distinct()


def _later_long_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(key, pos) of every line in a later copy of a run of lines that holds at least ``min_words`` words."""
    runs = stored(_shortest_runs(lines, min_words))
    depth = runs.agg(F.max("length")).first()[0] or 0
    level, levels, length = lines.select("key", "pos", "rank"), [], 1
    while length <= depth:
        levels.append(level.withColumn("size", F.lit(length)))
        if 2 * length <= depth:
            level = stored(_doubled(level, length))
        length *= 2
    if not levels:
        return runs.select("key", F.col("start").alias("pos"))
    ranks = levels[0]
    for other in levels[1:]:
        ranks = ranks.union(other)
    sized = runs.withColumn("size", F.pow(F.lit(2), F.length(F.bin("length")) - 1).cast("int"))
    first = ranks.select("key", F.col("pos").alias("start"), "size", F.col("rank").alias("head"))
    last = ranks.select("key", F.col("pos").alias("tail_start"), "size", F.col("rank").alias("tail"))
    named = (
        sized.join(first, ["key", "start", "size"])
        .withColumn("tail_start", F.col("start") + F.col("length") - F.col("size"))
        .join(last, ["key", "tail_start", "size"])
        .select("key", "start", "length", "head", "tail", _place("start").alias("place"))
    )
    interval = ["length", "head", "tail"]
    kept = named.groupBy(*interval).agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = named.join(kept, interval).where("place <> first")
    return later.select("key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos"))


def remove_repeated_lines(documents: DataFrame, text: str = "text", min_words: int = 20, min_documents: int = 5,
                          counts: tuple[str, str] = ("n_lines", "n_removed")) -> DataFrame:
    """Delete later copies of repeated line runs; ``counts`` names the columns added: the text's lines, and how many were deleted.

    Runs of at least ``min_words`` words count from their second copy on, shorter ones if at least ``min_documents``
    documents share them. Blank lines stay. Null texts stay null, a document that only repeats others keeps its row without
    words, and rows repeated with id and text are one document, so they are treated alike.
    """
    removed = repeated_lines(documents, text, min_words, min_documents).groupBy(F.col("key").alias("_key")).agg(F.collect_list("pos").alias("_removed"))
    joined = documents.withColumn("_key", document_key(text=text)).join(removed, "_key", "left")
    # Behind generators, the text is split and its lines with words are found once, not for every line looked up below.
    joined = joined.select("*", F.explode(F.array(F.split(text, "\n"))).alias("_lines"))
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    with_words = F.when(F.col("_removed").isNotNull(), F.filter(places, lambda i: F.get("_lines", i).rlike(WORD)))
    joined = joined.select("*", F.explode(F.array(with_words)).alias("_with_words"))
    kept = F.array_except(places, F.transform("_removed", lambda n: F.get("_with_words", n)))
    shortened = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return (
        joined.withColumn(counts[0], F.coalesce(F.size("_lines"), F.lit(0)))
        .withColumn(counts[1], F.coalesce(F.size("_removed"), F.lit(0)))
        .withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(shortened))
        .drop("_key", "_lines", "_removed", "_with_words")
    )
