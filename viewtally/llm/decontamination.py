"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, names and units of measure turn into typed placeholders. Documents whose
templates share most windows of five tokens with a benchmark item are candidates; they count if, within one
occurrence, each of the item's values stands for one value, as in the same question asked about other things.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.storage import stored

# A word with the sentence mark before it, if any, or a number.
TOKEN = r"(?:[.!?\n][\s\"'(]*)?\p{L}[\p{L}\p{M}]*|\d+(?:[.,]\d+)*"
MARKS = ".!?\n\r\t \"'("
# Common units of measure.
UNITS = "mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hours minutes seconds days meters metres miles kilometers kilograms grams dollars euros percent"

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
BROADCAST_WINDOWS = 1_000_000
# Ordinary words that make a short template tell one question from others.
TELLING_WORDS = 3
VALUES = "array<struct<item_slot:string,slot:string>>"


def _is_placeholder(template: Column) -> Column:
    return template.isin(NUMBER, NAME, UNIT)


def _template(tokens: Column) -> Column:
    """Placeholders for numbers, names (capitals not after a sentence mark) and units (after a number); other words in lower case.

    Capitals don't mark names in text that is all in capitals: a word beside another one in capitals is an ordinary word.
    """
    initial = lambda w: F.substring(w, 1, 1)
    is_number = lambda w: initial(w).between("0", "9")
    in_capitals = lambda w: (w == F.upper(w)) & (w != F.lower(w))

    def shouted(word: Column, i: Column) -> Column:
        """Whether the next word on either side, past one number at most, is a longer one in capitals too."""
        def beside(step: int) -> Column:
            near, far = (F.when(i + k >= 0, F.get(tokens, i + k)) for k in (step, 2 * step))
            other = F.when(is_number(near), far).otherwise(near)
            return F.coalesce(in_capitals(other) & (F.length(F.ltrim(other, F.lit(MARKS))) > 1), F.lit(False))

        return in_capitals(word) & (beside(-1) | beside(1))

    def kind(word: Column, i: Column) -> Column:
        after_number = (i > 0) & is_number(F.get(tokens, i - 1))
        return (
            F.when(is_number(word), NUMBER)
            .when(after_number & F.lower(word).isin(*UNITS.split()), UNIT)
            .when((initial(word) != F.lower(initial(word))) & ~shouted(word, i), NAME)
            .otherwise(F.lower(F.ltrim(word, F.lit(MARKS))))
        )

    return F.transform(tokens, kind)


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, which Spark never inlines: array lambdas below read it once per element."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _templates(texts: DataFrame, key: str, text: str, size: int = 1) -> DataFrame:
    """(key, tokens, template) of texts with at least ``size`` tokens."""
    tokens = _with(texts.select(key, text), "tokens", F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))).drop(text)
    return _with(tokens.where(F.size("tokens") >= size), "template", _template(F.col("tokens")))


def _item_templates(benchmark: DataFrame) -> DataFrame:
    """(item_id, tokens, template) in every form that a document may show an item in.

    A first word is a name or an ordinary word, depending on what stands before it there. Names are ordinary
    words where a copy is all in lower case or all in capitals.
    """
    items = _templates(benchmark, "item_id", "text")
    words = F.transform("tokens", lambda w: F.ltrim(w, F.lit(MARKS)))
    folded = F.transform("template", lambda t, i: F.when(t == NAME, F.lower(F.get("words", i))).otherwise(t))
    named = F.when(F.get("template", F.lit(0)) == NUMBER, F.array(F.lit(NUMBER))).otherwise(F.array(F.lit(NAME), F.lower(F.get("words", F.lit(0)))))
    rest = lambda name: F.slice(name, F.lit(2), F.size(name))
    plain = F.transform(named, lambda first: F.concat(F.array(first), rest("template")))
    return (
        items.withColumn("words", words)
        .select("item_id", F.concat(F.slice("words", 1, 1), rest("tokens")).alias("tokens"), F.explode(F.array_union(plain, F.array(folded))).alias("template"))
    )


def template_windows(templates: DataFrame, key: str, size: int) -> DataFrame:
    """(key, pos, window, first, last) per run of ``size`` tokens: its template's hash, and its end tokens where they are placeholders."""
    starts = F.sequence(F.lit(1), F.size("template") - size + 1)
    slot = lambda i: F.when(_is_placeholder(F.get("template", i)), F.get("tokens", i))
    window = lambda i: F.struct(
        (i - 1).alias("pos"),
        F.xxhash64(F.slice("template", i, size)).alias("window"),
        slot(i - 1).alias("first"),
        slot(i + size - 2).alias("last"),
    )
    return templates.select(key, F.inline(F.transform(starts, window)))


def _is_consistent(slots: Column) -> Column:
    """Whether each value of the item stands for one value of the document."""
    return F.size(F.array_distinct(slots.item_slot)) == F.size(F.array_distinct(slots))


def _occurrences(runs: DataFrame, key: str) -> DataFrame:
    """(key, item_id, total, places, slots): runs (shift, places, slots) of one item joined where they lie together.

    Words put in or left out within a copy change the shift; from one copy to the next it changes by the item's length
    at least. The longest run comes first, then the nearest ones, as far as their values agree with it.
    """
    in_order = Window.partitionBy(key, "item_id").orderBy("shift")
    is_new = F.coalesce(F.col("shift") - F.lag("shift").over(in_order) >= F.col("tokens"), F.lit(True))
    numbered = runs.withColumn("is_new", is_new.cast("int")).withColumn("occurrence", F.sum("is_new").over(in_order))
    together = numbered.groupBy(key, "item_id", "total", "occurrence").agg(
        F.collect_list(F.struct("shift", "places", "slots")).alias("runs"), F.max_by("shift", F.struct(F.size("places"), "shift")).alias("longest"))
    nearest = F.array_sort(F.transform("runs", lambda r: F.struct(F.abs(r.shift - F.col("longest")).alias("far"), r.places.alias("places"), r.slots.alias("slots"))))
    nothing = F.struct(F.array().cast("array<int>").alias("places"), F.array().cast(VALUES).alias("slots"))

    def join(all_: Column, run: Column) -> Column:
        slots = F.array_union(all_.slots, run.slots)
        return F.when(_is_consistent(slots), F.struct(F.array_union(all_.places, run.places).alias("places"), slots.alias("slots"))).otherwise(all_)

    return together.select(key, "item_id", "total", F.aggregate(nearest, nothing, join).alias("found")).select(key, "item_id", "total", "found.*")


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_WINDOWS else df


def _whole_matches(documents: DataFrame, items: DataFrame, key: str, text: str, lengths: list[int]) -> DataFrame:
    """(key, item_id, similarity, changed_values) where a document holds the whole template of an item (of one of ``lengths`` tokens).

    Templates with fewer than ``TELLING_WORDS`` ordinary words fit too many texts: their values must be the item's own.
    """
    wanted = items.select("item_id", F.xxhash64("template").alias("window"), F.col("tokens").alias("item_tokens"), F.col("template").alias("item_template"))

    def runs(length: int) -> Column:
        starts = F.when(F.size("template") >= length, F.sequence(F.lit(1), F.size("template") - length + 1))
        run = lambda i: F.struct(F.xxhash64(F.slice("template", i, length)).alias("window"), F.slice("tokens", i, length).alias("found"))
        return F.coalesce(F.transform(starts, run), F.array())

    found = _templates(documents, key, text).select(key, F.inline(F.concat(*map(runs, lengths)))).join(_broadcast_if_small(wanted), "window")
    pairs = F.arrays_zip(F.col("item_template").alias("kind"), F.col("item_tokens").alias("item_slot"), F.col("found").alias("slot"))
    slots = F.transform(F.filter(pairs, lambda p: _is_placeholder(p.kind)), lambda p: F.struct(p.item_slot.alias("item_slot"), p.slot.alias("slot")))
    matched = found.select(key, "item_id", F.size("item_template").alias("tokens"), F.array_distinct(slots).alias("slots"),
                           F.size(F.filter("item_template", lambda t: ~_is_placeholder(t))).alias("ordinary"))
    changed = F.size(F.filter("slots", lambda s: F.lower(s.item_slot) != F.lower(s.slot)))
    return (
        matched.where(_is_consistent(F.col("slots"))).select(key, "item_id", F.lit(1.0).alias("similarity"), changed.alias("changed_values"), "ordinary")
        .where((F.col("changed_values") == 0) | (F.col("ordinary") >= TELLING_WORDS)).drop("ordinary")
    )


def contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 size: int = 5, similarity: float = 0.8) -> DataFrame:
    """(key, item_id, similarity, changed_values) of documents that hold a benchmark item.

    ``similarity`` is the share of the item's template windows found in one occurrence, in runs of the item's
    order; the best occurrence counts. ``changed_values`` counts the item's values that became another there. Items
    so short that one missing window is too many are found by their whole template. Copies all in lower case or all
    in capitals are found too, with the item's own names. Null texts hold nothing.
    """
    templates = stored(_item_templates(benchmark))
    # Up to this length, windows of a run may leave out values between their ends.
    is_short = (F.size("template") < 2 * size - 1) & ((F.size("template") - size + 1) * (1 - similarity) < 1)
    is_short |= F.size("template") <= size
    short = templates.where(is_short)
    items = stored(template_windows(templates.where(~is_short), "item_id", size).distinct())
    totals = items.groupBy("item_id").agg(F.countDistinct("pos").alias("total"))
    wanted = items.select("item_id", F.col("pos").alias("item_pos"), "window", F.col("first").alias("item_first"), F.col("last").alias("item_last"))
    found = template_windows(_templates(documents, key, text, size), key, size).join(_broadcast_if_small(wanted), "window")
    values = lambda end: F.collect_set(F.when(F.col(end).isNotNull(), F.struct(F.col(f"item_{end}").alias("item_slot"), F.col(end).alias("slot"))))
    runs = (
        found.groupBy(key, "item_id", (F.col("pos") - F.col("item_pos")).alias("shift"))
        .agg(F.collect_set("item_pos").alias("places"), F.array_union(values("first"), values("last")).alias("slots"))
        .where((F.size("places") > 1) & _is_consistent(F.col("slots")))
        .join(totals.withColumn("tokens", F.col("total") + size - 1), "item_id")
    )
    matched = _occurrences(runs, key).select(
        key, "item_id", (F.size("places") / F.col("total")).alias("similarity"),
        F.size(F.filter("slots", lambda s: F.lower(s.item_slot) != F.lower(s.slot))).alias("changed_values"),
    )
    lengths = [r[0] for r in short.select(F.size("template")).distinct().collect()]
    if lengths:
        matched = matched.union(_whole_matches(documents, short, key, text, sorted(lengths)))
    best = F.max_by("changed_values", F.struct("similarity", -F.col("changed_values")))
    return (
        matched.where(F.col("similarity") >= similarity).groupBy(key, "item_id")
        .agg(F.max("similarity").alias("similarity"), best.alias("changed_values"))
    )
