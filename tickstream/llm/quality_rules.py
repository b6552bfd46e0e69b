"""Quality rules as a short-circuit cascade, ordered by rejection per cost.

Each rule is a condition on a document's text and counts. On a sample, every rule is timed and
its rejected share measured; the cascade then asks the rules that reject most per second first,
and a document leaves at the first rule that rejects it. The order changes the time, never the
verdict. Everything is DataFrame expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.corpus import bounded_sample, persist_table, read_corpus_table
from tickstream.llm.spans import let

BLANKS = r"[\x20\x09-\x0D]+"
NO_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
PLACE_BITS = 26  # words of a text that can be told apart: 67 million


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(
        F.zip_with(pairs, F.slice(words, 3, F.size(words)), lambda ab, c: F.xxhash64(ab, c)), 1, F.greatest(F.size(words) - 2, F.lit(0))
    )

    def place(packed: Column) -> Column:
        return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")

    def covered(hashes: Column) -> Column:
        # The top of the hash and the place share one number: sorted, equal windows are neighbours.
        packed = F.transform(hashes, lambda h, i: F.shiftleft(F.shiftright(h, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long")))

        def repeated(ordered: Column) -> Column:
            def same(x: Column, other: Column) -> Column:
                near = F.shiftright(x, PLACE_BITS) == F.shiftright(other, PLACE_BITS)
                return near & (F.get(hashes, place(x)) == F.get(hashes, place(other)))

            return F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))

        places = F.sort_array(F.transform(let(F.sort_array(packed), repeated), place))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            places, start, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"]
        )

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def count_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``; NULL is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NO_BLANK))
    dup_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counts = let(
        F.array_remove(F.split(text, BLANKS, -1), ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    counted = docs.withColumn("_counts", counts)
    return counted.withColumns(
        {
            "n_words": F.col("_counts.n_words"),
            "word_chars": F.col("_counts.word_chars"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": dup_lines.cast("long"),
            "n_repeat_words": F.col("_counts.n_repeat_words"),
        }
    ).drop("_counts")


def default_rules() -> dict[str, Column]:
    """Rejecting conditions by name, on the columns of ``count_words`` and the text."""
    return {
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "symbols": F.col("n_symbols") > 0.2 * F.col("n_words"),
        "repeated_lines": (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") > 0.3 * F.size(F.split("text", "\n", -1))),
        "capitals": F.regexp_count("text", F.lit(r"\p{Lu}")) > 0.5 * F.col("word_chars"),
        "few_letters": F.regexp_count("text", F.lit(r"[^\p{L}\x20\x09-\x0D]")) > 0.5 * F.col("word_chars"),
    }


def order_rules(sample: DataFrame, rules: dict[str, Column], repeats: int = 10) -> list[str]:
    """Rule names, those that reject the largest share of ``sample`` per second first.

    A rule's cost is the time it takes on ``repeats`` copies of the sample, less the time of the
    same job without a rule, so that starting a job doesn't count. The shorter of two runs counts.
    """
    copies = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def measure(rule: Column) -> tuple[float, int, int]:
        runs = []
        for _ in range(2):
            began = time.perf_counter()
            rejected, n = copies.agg(F.count_if(rule & (F.col("_copy") > 0)), F.count(F.lit(1))).first()
            runs.append((time.perf_counter() - began, rejected, n))
        return min(runs)

    idle = measure(F.col("text").isNull())[0]
    worth = {}
    for name, rule in rules.items():
        seconds, rejected, n = measure(rule)
        worth[name] = (rejected + 1) / (n + 1) / max(seconds - idle, 1e-3)
    return sorted(worth, key=worth.get, reverse=True)


def apply_rules(counted: DataFrame, rules: dict[str, Column], order: list[str]) -> DataFrame:
    """``counted`` with ``rejected_by``: the first rule in ``order`` that rejects the row, or NULL."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return counted.withColumn("rejected_by", verdict)


def document_quality_rules(spark: SparkSession, data_dir: str, sample_docs: int = 2_000) -> DataFrame:
    """Word counts and the verdict of the quality rules for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, rejected_by``. ``base_failed`` marks texts under 50 words or with more than half of
    their words in repeated windows; such texts are not kept whatever the rules say.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rules = default_rules()
    sample = persist_table(count_words(bounded_sample(docs, F.col("text"), sample_docs)), "rule-sample")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = apply_rules(count_words(docs).withColumn("base_failed", failed), rules, order_rules(sample, rules))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = ~F.col("base_failed") & F.col("rejected_by").isNull()
    return judged.select("doc_id", *counts, "base_failed", kept.alias("kept"), "rejected_by")
