"""Secret scanning: fixed rules, and character models that tell random strings from names.

Two first-order Markov models over characters, one of secrets and one of ordinary identifiers,
are trained from labelled strings. A long string whose characters follow the first model more
than the second, by log-likelihood ratio, counts as a secret even where no rule names it.
Everything is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.corpus import bounded_sample, read_corpus_table
from tickstream.llm.spans import apart_from, find_spans, join_spans, let, replace_spans

ASSIGN = r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run is matched from its start only, so long texts take one pass.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+"
CODES = 128


def _kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def rule_spans(text: Column) -> Column:
    """Spans of the fixed rules, by kind: assigned values, access keys, long hexadecimal runs."""
    assigned = F.filter(find_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    return F.concat(_kind(assigned, "assign"), _kind(find_spans(text, ACCESS), "access"), _kind(find_spans(text, HEX), "hex"))


def labelled_strings(docs: DataFrame, max_docs: int = 5_000) -> DataFrame:
    """``value, is_secret``: what the rules find, and the other strings of ordinary documents.

    Each side is taken from about ``max_docs`` documents at most, chosen by a hash of the text.
    """
    text = F.col("text")
    any_rule = text.rlike(ASSIGN) | text.rlike(ACCESS) | text.rlike(HEX)
    marked = bounded_sample(docs.where(any_rule).select("text"), text, max_docs)
    value = F.col("s.value")
    secret = F.when(F.col("s.kind") == "assign", F.regexp_extract(value, ASSIGN, 2)).otherwise(value)
    secrets = marked.select(F.explode(rule_spans(text)).alias("s")).select(secret.alias("value"), F.lit(True).alias("is_secret"))
    plain = bounded_sample(docs.where(text.isNotNull()).select("text"), text, max_docs).where(~any_rule)
    strings = F.regexp_extract_all(text, F.lit(STRING % 4), F.lit(0))
    ordinary = plain.select(F.explode(strings).alias("value"), F.lit(False).alias("is_secret"))
    return secrets.where(F.length("value") >= 6).unionByName(ordinary)


def fit_likelihood_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character following another, secrets against ordinary.

    ``strings`` has ``value, is_secret``. What reaches the Spark driver is one count for each
    pair of ASCII characters and label. Without examples of both kinds all ratios are 0.
    """
    letters = F.split("value", "")
    pairs = let(letters, lambda c: F.zip_with(c, F.slice(c, 2, F.size(c)), lambda a, b: F.struct(F.ascii(a).alias("a"), F.ascii(b).alias("b"))))
    counted = strings.select("is_secret", F.explode(pairs).alias("p")).where("p.a between 1 and 127 and p.b between 1 and 127")
    rows = counted.groupBy("is_secret", "p.a", "p.b").count().collect()
    counts = {True: [0] * CODES**2, False: [0] * CODES**2}
    follows = {True: [0] * CODES, False: [0] * CODES}
    single = {True: [0] * CODES, False: [0] * CODES}
    for is_secret, a, b, n in rows:
        counts[is_secret][a * CODES + b] += n
        follows[is_secret][a] += n
        single[is_secret][b] += n
    if not (any(follows[True]) and any(follows[False])):
        return [0.0] * CODES**2

    totals = {label: sum(n) for label, n in single.items()}

    def log_chance(label: bool, i: int) -> float:
        # A pair that was hardly seen counts by how common its second character is.
        alone = (single[label][i % CODES] + 0.5) / (totals[label] + 0.5 * CODES)
        return math.log((counts[label][i] + 4 * alone) / (follows[label][i // CODES] + 4))

    return [round(log_chance(True, i) - log_chance(False, i), 3) for i in range(CODES**2)]


def mean_ratio(value: Column, ratios: list[float]) -> Column:
    """A string's log-likelihood ratio per character pair."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def total(c: Column) -> Column:
        pairs = F.zip_with(c, F.slice(c, 2, F.size(c)), lambda a, b: F.coalesce(F.get(table, F.ascii(a) * CODES + F.ascii(b)), F.lit(0.0)))
        return F.aggregate(pairs, F.lit(0.0), lambda done, x: done + x)

    return let(F.split(value, ""), total) / F.greatest(F.length(value) - 1, F.lit(1))


def scan_secrets(docs: DataFrame, ratios: list[float], min_length: int = 20, min_ratio: float = 1.0) -> DataFrame:
    """``docs`` with ``secret_spans``: ``kind, start, end, value`` sorted by start.

    ``random`` spans are strings of ``min_length`` characters or more, with a letter and a
    digit, that no rule covers and whose mean ratio exceeds ``min_ratio``. NULL and empty texts
    have no spans. Other columns stay; one named ``secret_spans`` is replaced.
    """
    text = F.col("text")

    def with_random(rules: Column) -> Column:
        strings = F.filter(find_spans(text, STRING % min_length), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
        strings = F.filter(apart_from(strings, rules), lambda s: mean_ratio(s["value"], ratios) > min_ratio)
        return F.concat(rules, _kind(strings, "random"))

    order = F.array(F.lit("assign"), F.lit("access"), F.lit("hex"), F.lit("random"))
    keyed = F.transform(
        let(rule_spans(text), with_random),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")),
    )
    return docs.withColumn("secret_spans", F.array_sort(keyed))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets."""
    scanned = scan_secrets(docs.select("*"), fit_likelihood_ratios(labelled_strings(docs)))
    return scanned.withColumn("text", replace_spans(F.col("text"), F.col("secret_spans"))).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by rule, a digest of the rules' spans, and all spans.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random``.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, fit_likelihood_ratios(labelled_strings(docs))).select("doc_id", "secret_spans")
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = join_spans(F.filter(spans, lambda s: s["kind"] != "random"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"), join_spans(spans).alias("spans"), count("random")
    )
