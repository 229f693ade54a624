"""Small hand-built corpora: exact results, brute-force versions and round trips, with odd rows in each."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from viewtally.llm import (bpe, components, decontamination, fingerprints, kneser_ney, language, line_dedup, quality, simhash,
                           token_counts, toxicity, training)

SCHEMA = "doc_id LONG, text STRING, score STRING, words INT"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
# Invented texts: odd spacing, marks, scripts and lengths.
ODD = [None, "", " ", "\n\n", "a", "A b\tc", "don't  stop…\n", "日本語 é é 😀", "x" * 3000, "word " * 3000, "<|endoftext|> <s> İ Σ."]


def table(spark, texts, ids=None):
    """Documents with columns that operators also use internally, to show that names may clash."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in zip(ids, texts)], SCHEMA)


def sentences(seed, n, words):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(n)]


def test_fingerprints_are_equal_for_equal_texts_and_close_for_edited_ones(spark):
    texts = sentences(1, 30, [f"w{i}{i * 7 % 97}" for i in range(400)])
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("")
    prints = [fingerprints.fingerprint(t * 5) for t in texts]
    edited = [fingerprints.fingerprint(t * 4 + u) for t, u in zip(texts, texts[1:])]
    near, far = fingerprints.likeness(prints[:-1], edited), fingerprints.likeness(prints[:-1], prints[1:])
    assert (fingerprints.likeness(prints, prints) == 1).all() and (near > far).all() and far.min() >= 0
    rows = fingerprints.add_fingerprint(table(spark, ODD), output="print").collect()
    assert [r["print"] for r in rows] == [fingerprints.fingerprint(t) for t in ODD]


def test_toxicity_finds_unseen_misspellings(spark):
    clean = sentences(2, 200, ["house", "river", "green", "walk", "table", "window", "bread", "cloud"])
    toxic = [f"{t} {w} {t}" for t, w in zip(clean, itertools.cycle(["grumblehead", "grumbleheads", "grumbleheaded"]))]
    model = toxicity.train(clean + toxic, [0] * 200 + [1] * 200, toxicity.Settings(epochs=60))
    score = lambda t: toxicity.score_texts([t], model, {})[0]
    assert score("the river walk grumbleheadz green") > 0.5 > score("green bread by the window")
    scored = toxicity.toxicity_score(table(spark, ODD), model, output="toxicity").collect()
    assert len(scored) == len(ODD) and all(0 <= r["toxicity"] <= 1 and r["score"] == "kept" for r in scored)
    assert toxicity.score_texts(["a"], toxicity.train([], []), {})[0] < 0.5


def test_toxicity_passages_start_at_every_word():
    # Invented logits: only the two words together are toxic.
    model = toxicity.Model(np.zeros(1 << 16, np.float32), -2.0, 4)
    logits = {"plain": 0.0, "grumble": 5.0, "head": 5.0}
    scores = [toxicity.score_texts([" ".join(["plain"] * n + ["grumble", "head"] + ["plain"] * 8)], model, logits)[0] for n in range(8)]
    assert min(scores) > 0.5 and max(scores) == pytest.approx(min(scores))


def test_toxicity_reads_long_runs_of_letters_to_their_end():
    clean = sentences(2, 200, ["house", "river", "green", "walk", "table", "window", "bread", "cloud"])
    # Invented insult, at the end of text without spaces.
    model = toxicity.train(clean + [f"{t} grumblehead {t}" for t in clean], [0] * 200 + [1] * 200, toxicity.Settings(epochs=60))
    run = "houserivergreenwalktablewindow" * 4
    plain, toxic = toxicity.score_texts([run, run + "grumblehead"], model, {})
    assert toxic > 0.5 > plain


def test_toxicity_finds_misspelt_insults_that_always_have_worse_company():
    rng = random.Random(3)
    words = ["house", "river", "green", "walk", "table", "window", "bread", "cloud", "people", "street", "morning", "paper"]
    clean = [" ".join(rng.choices(words, k=20)) for _ in range(600)]
    # Invented insults; the second never comes without the first.
    toxic = [" ".join(rng.sample([*t.split(), "zugzwump", "zugzwump", "frobnick"], 23)) for t in clean[:200]]
    model = toxicity.train(clean + toxic, [0] * 600 + [1] * 200)
    score = lambda w: toxicity.score_texts([f"the green house {w} by the river and the street"], model, {})[0]
    assert min(map(score, ["frobnick", "frobbnick", "frobnikc", "frobnnick", "zugzwmup"])) > 0.5 > score("window")


def test_training_texts_of_any_length_within_a_budget(spark):
    texts = ["a" * 50_000, "b" * 50_000, "c" * 10, *["d" * 1000] * 400]
    chosen = spark.createDataFrame([(i, str(min(i, 3))) for i in range(len(texts))], "doc_id LONG, label STRING")
    every = training.collect_texts(table(spark, texts), chosen, 10_000_000)
    assert every["text"].tolist() == texts
    fewer = training.collect_texts(table(spark, texts), chosen, 400_000)
    assert set(fewer["label"]) == set("0123") and 50 < (fewer["label"] == "3").sum() < 150


def test_quality_dictionaries_hold_pieces_from_anywhere():
    texts = ["x" * 5000 + "y" * 5000] * 100
    content = quality._dictionary(texts, 10_000)
    assert len(content) == 10_000 and 0.3 < content.count(b"y") / len(content) < 0.7


def test_language_columns_may_clash(spark):
    found = language.identify_language(table(spark, ["abc"]), language.train(["abc"], ["en"])).first()
    assert (found["lang_pred"], found["score"], found["words"]) == ("en", 1.0, 7)


def test_sample_has_every_label(spark):
    labelled = spark.range(1200).selectExpr("id AS doc_id", "concat('l', id % 300) AS label")
    assert training.sample_per_label(labelled, 2).select("label").distinct().count() == 300
    bounded = training.sample_per_label(labelled, 4, max_rows=300)
    assert bounded.select("label").distinct().count() == 300 and bounded.count() < 900


def test_quality_separates_held_out_texts(spark):
    good = sentences(3, 400, ["the", "of", "harbour", "ship", "sailed", "morning", "quiet", "wind"])
    bad = [" ".join(f"{w}%%%" for w in t.split()) for t in sentences(4, 400, ["buy", "now", "click", "free", "win"])]
    model = quality.train(good[:300] + bad[:300], [1] * 300 + [0] * 300)
    mixed = [t for pair in zip(good[:300], bad[:300]) for t in pair]
    model = quality.train(mixed, [1, 0] * 300)
    compressors = quality.build_compressors(model)
    assert quality.score_texts(good[300:], model, compressors).min() > quality.score_texts(bad[300:], model, compressors).max()
    assert all(0 <= r["q"] <= 1 for r in quality.quality_score(table(spark, ODD), model, output="q").collect())
    assert quality.train(["a"], [1]).offset > 0


def test_language_in_two_steps(spark):
    words = {"en": ["the", "that", "with", "ship"], "de": ["der", "und", "nicht", "schiff"], "fr": ["le", "est", "avec", "navire"], "es": ["el", "los", "con", "barco"]}
    texts = [(t, l) for k, (l, w) in enumerate(words.items()) for t in sentences(k, 60, w)]
    model = language.train(*zip(*texts[::2]))
    found = language.identify_texts([t for t, _ in texts[1::2]], model)
    assert (found["lang_pred"] == [l for _, l in texts[1::2]]).mean() > 0.95
    assert set(model.families) == {"germanic", "romance"}
    odd = language.identify_texts([None, "", "12 ²!"], model)
    assert odd["lang_pred"].tolist() == ["und"] * 3 and (odd["score"] == 0).all()
    assert language.identify_texts(["abc"], language.train([], []))["lang_pred"][0] == "und"


def plain_simhash(text):
    words = simhash.WORD.findall((text or "").encode().lower())
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    base = sentences(5, 40, [f"w{i}" for i in range(60)])
    texts = ODD + base + [t + " end" for t in base] + [f"{t} {t} {t} {t} x" for t in base[:10]] + [f"{t} {t} {t} {t}" for t in base[:10]] + base[:5]
    values = [plain_simhash(t) for t in texts]
    assert [simhash.simhash(t) for t in texts] == values
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (values[i] ^ values[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    rows = simhash.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group)) and len(rows) == len(texts)
    assert simhash.near_duplicate_groups(table(spark, [])).count() == 0


def test_fingerprint_links_reach_exactly_two_bits(spark):
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values)[:60]:
        values |= {v ^ 1 << rng.randrange(64) ^ 1 << 63, v ^ 1 << rng.randrange(64), v ^ 7 << rng.randrange(61)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "simhash LONG"))
    found = {(r["node"], r["component"]) for r in components.connected_components(links).collect()}
    root = {v: v for v in values}
    for _ in range(8):
        for a, b in itertools.combinations(values, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    size = collections.Counter(root.values())
    assert found == {(v, r) for v, r in root.items() if size[r] > 1}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (5, 5)], "a LONG, b LONG")
    rows = components.connected_components(chain).collect()
    assert {(r["node"], r["component"]) for r in rows} == {(i, 0) for i in range(201)} | {(900, 900), (901, 900)} and len(rows) == 203


def plain_line_dedup(texts, min_words, min_documents=5):
    """All runs of lines with enough words or in enough documents; later copies go, the first and all blank lines stay."""
    seen, removed = set(), collections.defaultdict(set)
    documents = collections.Counter(l for t in texts if t is not None for l in set(t.split("\n")))
    for i, text in enumerate(texts):
        lines = [(k, l) for k, l in enumerate((text or "").split("\n")) if l.split()]
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(l for _, l in lines[start:end])
                if sum(len(l.split()) for l in run) >= min_words or all(documents[l] >= min_documents for l in run):
                    if run in seen:
                        removed[i] |= {k for k, _ in lines[start:end]}
                    seen.add(run)
    return [None if t is None else "\n".join(l for k, l in enumerate(t.split("\n")) if k not in removed[i]) for i, t in enumerate(texts)]


def test_line_dedup_leaves_code_and_blank_lines(spark):
    code = "\n".join(["def f():", " " * 10 + "if x:", " " * 12 + "pass", " " * 10 + "else:", " " * 12 + "return"])
    texts = [f"first\n{code}", f"second\n{code}", "a\n" + "\n" * 24 + "b", "c\n" + "\n" * 24 + "d"]
    assert [r["text"] for r in line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()] == texts
    long = "\n\n".join(f"paragraph {i}" for i in range(10))
    parted = line_dedup.remove_repeated_lines(table(spark, [long, f"x\n{long}"])).orderBy("doc_id").collect()
    assert [r["text"] for r in parted] == [long, "x" + "\n" * 9] and [r["n_removed"] for r in parted] == [0, 10]


@pytest.mark.parametrize("min_words", [1, 6, 20])
def test_line_dedup_equals_brute_force(spark, min_words):
    rng = random.Random(min_words)
    lines = ["one", "two words", "a line of five words", "", "this longer line has quite a few more words than the others do"]
    texts = [None, "", "\n", *("\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(25))]
    result = line_dedup.remove_repeated_lines(table(spark, texts), min_words=min_words)
    assert {r["doc_id"]: r["text"] for r in result.collect()} == dict(enumerate(plain_line_dedup(texts, min_words)))
    assert result.columns == ["doc_id", "text", "score", "words", "n_lines", "n_removed"]


@pytest.mark.parametrize("min_documents", [5, 1000])
def test_line_dedup_of_short_lines_is_for_common_ones(spark, min_documents):
    rng = random.Random(8)
    texts = ["\n".join([f"opening {i}", "all rights are reserved", "", f"rare {i // 2}", *rng.choices("abcdefgh", k=6)]) for i in range(12)]
    result = line_dedup.remove_repeated_lines(table(spark, texts), min_documents=min_documents).collect()
    assert {r["doc_id"]: r["text"] for r in result} == dict(enumerate(plain_line_dedup(texts, 20, min_documents)))
    assert sum("all rights" in r["text"] for r in result) == (1 if min_documents == 5 else 12)


def test_line_dedup_of_repeated_rows(spark):
    passage = "\n".join(f"short line number {i}" for i in range(8))
    rows = table(spark, [f"one\n{passage}", f"one\n{passage}", f"two\n{passage}", f"three\n{passage}", f"three\n{passage}"], [1, 1, 2, 3, 3])
    result = line_dedup.remove_repeated_lines(rows).collect()
    assert sorted((r["doc_id"], r["text"]) for r in result) == [(1, f"one\n{passage}")] * 2 + [(2, "two"), (3, "three"), (3, "three")]


def test_decontamination_catches_new_values_but_not_mixed_ones(spark):
    # Invented benchmark questions.
    item = "A train leaves Paris with 120 people and drives 45 km to Lyon. How many people leave the train when Lyon is reached?"
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id LONG, text STRING")
    changed = item.replace("Paris", "Rome").replace("120", "77").replace("45 km", "9 miles")
    mixed = changed.replace("to Lyon", "to Turin")
    texts = [f"Some words before. {item} And after.", f"so it goes {changed}", mixed, "people leave the train", *ODD]
    found = decontamination.contaminated(table(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1)}
    assert {r["doc_id"]: r["changed_values"] for r in found} == {0: 0, 1: 4}


def test_decontamination_judges_every_occurrence_alone(spark):
    # Invented benchmark question.
    item = "A train leaves Paris with 120 people and drives 45 km to Lyon. How many people leave the train when Lyon is reached?"
    items = spark.createDataFrame([(1, item)], "item_id LONG, text STRING")
    changed = item.replace("Paris", "Rome").replace("120", "77")
    same_value = item.replace("120", "50").replace("45", "50")
    mixed = item.replace("to Lyon", "to Turin")
    longer = item.replace("people and drives", "people and then slowly drives")
    texts = [f"{item} {changed}", f"{changed} Again: {item} {mixed}", same_value, f"{mixed} {mixed}", f"{changed} {longer}"]
    found = decontamination.contaminated(table(spark, texts), items).collect()
    assert {r["doc_id"]: r["changed_values"] for r in found} == {0: 0, 1: 0, 2: 2, 4: 2} and len(found) == 4


def test_decontamination_finds_short_questions(spark):
    # Invented benchmark questions.
    questions = ["What is the capital city of France?", "What is 5 plus 7?", "Who wrote it?", "How many legs do 3 spiders have?", "42", None]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id LONG, text STRING")
    exact = [before + q for q in questions[:5] for before in ("", "It ends. ", "A list:\n", "They ask: ", "and so ")]
    others = ["It ends. What is 12 plus 30?", "How many legs do 8 spiders have?", "then Tom wrote it", "41", "What is the capital", "the city of France"]
    found = decontamination.contaminated(table(spark, exact + others), items).collect()
    expected = {(i, i // 5): 0 for i in range(25)} | {(25, 1): 2, (26, 3): 1}
    assert {(r["doc_id"], r["item_id"]): r["changed_values"] for r in found} == expected and len(found) == len(expected)


def test_decontamination_finds_copies_in_any_letter_case(spark):
    # Invented benchmark questions.
    long = "A train leaves Paris with 120 people and drives 45 km to Lyon. How many people leave the train when Lyon is reached?"
    questions = [long, "What is the capital city of France?", "How many legs do 3 spiders have?"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id LONG, text STRING")
    copies = [f"{before}{form(q)}{after}" for q in questions for form in (str, str.lower, str.upper) for before, after in (("", ""), ("so they ask ", " and go"))]
    clean = ["THE TRAIN IS LATE AND PEOPLE LEAVE", "the capital city of france is large", "NASA and the UN met in Paris"]
    found = decontamination.contaminated(table(spark, copies + clean), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i // 6) for i in range(18)} and all(r["changed_values"] == 0 for r in found)


def test_encoding_equals_the_tokenizer(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + sentences(7, 50, ["alpha", "Beta,", "it's", "gamma.", "delta\nEps", "42nd"]) * 2
    rows = bpe.encode_texts(table(spark, texts), path, average_chunk=20).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_prefix_counts_equal_the_tokenizer(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    processor = token_counts.load_processor(path)
    counter = token_counts.PrefixCounter(processor)
    for text in [t for t in ODD if t and len(t) < 100] + ["the theory  of\n\neverything, ▁ and then 1234.5 some"]:
        assert counter.prefix_counts(text).tolist() == [len(processor.encode(text[:n])) for n in range(len(text) + 1)]
        assert processor.encode(text).__len__() == counter.count(text)
    counts = token_counts.count_tokens(table(spark, ODD), path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in counts] == [len(processor.encode(t or "")) for t in ODD]
    cut = token_counts.truncate_to_budget(table(spark, ODD), path, 5).orderBy("doc_id").collect()
    assert all((t is None) == (r["text"] is None) and len(processor.encode(r["text"] or "")) <= 5 for t, r in zip(ODD, cut))


def test_token_ids_of_words_that_normalise_to_a_combining_mark(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = ["BELEDİYESİ.", "ALİ, geldi", "İ. İ, aİ.", "end. é. ǰ,"]
    expected = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    found = bpe.encode_texts(table(spark, texts), path).orderBy("doc_id").collect()
    assert [np.frombuffer(r["token_ids"], "<u4").tolist() for r in found] == expected


def test_truncation_reads_the_prefix_counts_column(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    processor = token_counts.load_processor(path)
    texts = [t for t in ODD if t is None or len(t) < 100]
    counted = token_counts.count_prefixes(table(spark, texts), path)
    rows = counted.orderBy("doc_id").collect()
    assert [r["prefix_counts"] for r in rows] == [[len(processor.encode((t or "")[:n])) for n in range(len(t or "") + 1)] for t in texts]
    # Counts are read, not found again: no vocabulary file is needed.
    cut = token_counts.truncate_to_budget(counted, "", 3).orderBy("doc_id").collect()
    longest = lambda counts: max(n for n, c in enumerate(counts) if c <= 3)
    assert [r["text"] for r in cut] == [t and t[:longest(r["prefix_counts"])] for t, r in zip(texts, rows)]


def test_word_pair_model_sums_to_one_and_base_is_exact(spark):
    texts = ["a b a b c", "a b d", None, "", "B a"]
    model = kneser_ney.fit(table(spark, texts))
    tokens = [(t or "").lower().split() + [""] for t in texts]
    counts = collections.Counter(itertools.chain(*tokens))
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    rows = kneser_ney.log_probability(table(spark, texts + ["zz a"]).drop("score"), model).orderBy("doc_id").collect()
    for words, row in zip(tokens, rows):
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (model.tokens + model.vocabulary + 1)) for w in words))
    assert (rows[5]["n_tokens"], rows[5]["n_known"]) == (3, 2)
    # After "a", the chances of the end, of every known word and of one unknown word add up to one.
    chances = kneser_ney.score_texts(["a"] + [f"a {w}" for w in ["a", "b", "c", "d", "zz"]], model)["score"]
    alone = {w: kneser_ney.score_texts([w], model)["score"][0] for w in ["a", "b", "c", "d", "zz"]}
    assert (chances < 0).all() and all(score < 0 for score in alone.values())
    word = np.array([xxhash.xxh64_intdigest(w) for w in (b"a", b"b", b"c", b"d", b"zz", b"\n")], np.uint64)
    for before in (word[0], word[1], word[4]):
        assert kneser_ney.chances(np.full(6, before), word, model)[0].sum() == pytest.approx(1)
