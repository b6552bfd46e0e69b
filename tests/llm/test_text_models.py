"""Language identification and quality votes: held-out accuracy and odd texts.

The sentences are made up for the tests from a few words of each kind.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickstream.llm.language_id import fit_language_model, language_of
from tickstream.llm.quality_rules import order_rules
from tickstream.llm.quality_votes import PATTERN_BUCKETS, WORD_BUCKETS, fit_quality_model, score_quality, text_features

WORDS = {"en": "the and house water with under morning", "de": "und der nicht straße über wasser haus", "fr": "les avec été matin sous maison l'eau"}
ODD = [(1, None), (2, ""), (3, "12345 !!!"), (4, "the house and the water " * 20_000), (5, "the"), (5, "the")]


def sentences(words: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(words.split(), k=rng.randrange(5, 40))) for _ in range(n)]


def test_languages_are_told_apart(spark):
    rows = [(text, lang) for i, (lang, words) in enumerate(WORDS.items()) for text in sentences(words, 60, i)]
    model = fit_language_model(spark.createDataFrame([*rows, (None, "en"), ("words", None)], "text string, label string"))
    new = [(text, lang) for i, (lang, words) in enumerate(WORDS.items()) for text in sentences(words, 30, 10 + i)]
    found = spark.createDataFrame(new, "text string, label string").select("label", language_of(spark, model)(F.col("text")).alias("l")).collect()
    assert sum(r["label"] == r["l"]["lang_pred"] and r["l"]["accepted"] for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame(ODD, "id int, text string").select("id", language_of(spark, model)(F.col("text")).alias("l")).collect()
    assert [r["l"]["lang_pred"] for r in odd] == ["und", "und", "und", "en", odd[4]["l"]["lang_pred"], odd[4]["l"]["lang_pred"]]
    assert all(0 <= r["l"]["score"] <= 1 for r in odd)


def test_neighbours_do_not_change_a_text(spark):
    rows = [(text, lang) for i, (lang, words) in enumerate(WORDS.items()) for text in sentences(words, 60, i)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, label string"))
    texts = [None, "the house", "", "the house", "12 !", "the house", "A", "the house", "5 x 3", "wasser", "the house"]
    together = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    found = [r["l"] for r in together.select("id", language_of(spark, model)(F.col("text")).alias("l")).orderBy("id").collect()]
    assert [(r["lang_pred"], r["score"]) for r in found[0:5:2]] == [("und", 0)] * 3
    assert all(r["lang_pred"] in WORDS for r in found[6:9])
    assert len({r["score"] for r, text in zip(found, texts) if text == "the house"}) == 1


def test_nothing_to_learn_from_gives_no_language(spark):
    none = spark.createDataFrame([], "text string, label string")
    assert fit_language_model(none).languages == ()
    assert fit_quality_model(none.withColumn("label", F.lit(1))).labels.size == 0


def test_quality_follows_the_labels(spark):
    good = [(t.capitalize() + ".", 1) for t in sentences(WORDS["en"], 60, 1)]
    bad = [(t.upper().replace(" ", "!! "), 0) for t in sentences(WORDS["en"], 60, 2)]
    model = fit_quality_model(spark.createDataFrame(good + bad, "text string, label int"))
    new = [(1, t.capitalize() + ".") for t in sentences(WORDS["en"], 20, 3)] + [(0, t.upper().replace(" ", "!! ")) for t in sentences(WORDS["en"], 20, 4)]
    scored = score_quality(spark.createDataFrame(new, "want int, text string"), model, keep=("want",)).collect()
    assert all((r["score"] >= 0.3) == bool(r["want"]) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in score_quality(spark.createDataFrame(ODD, "id int, text string"), model, keep=("id",)).collect())


def test_other_words_of_the_same_shape_give_other_vectors():
    one, other = text_features("the house stood under water"), text_features("new plant thank fifty paper")
    assert (one[:PATTERN_BUCKETS] == other[:PATTERN_BUCKETS]).sum() and (one[-WORD_BUCKETS:] != other[-WORD_BUCKETS:]).any()


def test_a_slow_rule_comes_last(spark):
    sample = spark.createDataFrame([(t,) for t in sentences(WORDS["en"], 300, 5)], "text string").coalesce(1)
    slow = F.length("text") > 0
    for i in range(40):
        slow = slow & (F.length(F.regexp_replace("text", F.lit(f"[aeiou]|{i}"), F.lit("-"))) > 0)
    rules = {"slow": slow, "quick": F.length("text") > 0, "useless": F.length("text") < 0}
    assert order_rules(sample, rules, repeats=30)[0] == "quick"
