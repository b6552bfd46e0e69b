"""Removal of personal data, and of the terms that give it away.

Four patterns find protected entities: e-mail and network addresses, card and telephone
numbers. The terms of all texts that mention an entity are gathered over the whole corpus.
A term discloses an entity when their pointwise mutual information reaches a given share of the
entity's own information content: whoever reads the term then learns nearly as much as from the
entity itself. Such terms are removed together with the entity. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.corpus import persist_table, read_corpus_table
from tickstream.llm.spans import blank_spans, find_spans, join_spans, replace_spans

KINDS = ("email", "ip", "card", "phone", "term")
# Runs are possessive and start either at their first character or where the last match ended,
# which finds the same matches as plain repetition but reads long texts once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"^\p{L}[\p{L}\p{N}]{2}"  # how a word begins that can be a term


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right is doubled."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def find_entities(text: Column) -> Column:
    """Protected entities as ``order, start, end, kind, value``, by kind and start."""

    def one(kind: str) -> Column:
        # A long enough run of digits is looked for first: most texts have no card number.
        spans = F.filter(find_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        if kind == "card":
            spans = F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), spans).otherwise(F.slice(spans, 1, 0))
        return F.transform(
            spans,
            lambda s: F.struct(
                F.lit(KINDS.index(kind)).alias("order"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                F.lit(kind).alias("kind"),
                s["value"].alias("value"),
            ),
        )

    return F.concat(*(one(kind) for kind in PATTERNS))


def text_key() -> Column:
    """A hash of the whole ``text``, equal for copies of a document."""
    return F.xxhash64("text").alias("text_key")


def words(text: Column) -> Column:
    """The distinct words of a text."""
    return F.array_distinct(F.split(text, r"[^\p{L}\p{N}]++"))


def disclosing_terms(docs: DataFrame, found: DataFrame, threshold: float = 0.8, min_texts: int = 3) -> DataFrame:
    """``kind, value, term`` of every term that discloses an entity.

    ``found`` has ``text_key``, ``entities`` and ``rest``, the text around the entities. All
    frequencies count distinct texts over the whole corpus, so copies of a document change
    nothing. Terms that share fewer than ``min_texts`` texts with an entity say nothing.
    """
    mentions = found.select("text_key", F.explode("entities").alias("e")).select("text_key", "e.kind", "e.value").distinct()
    of_entity = mentions.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= min_texts)
    named = mentions.join(of_entity, ["kind", "value"]).groupBy("text_key").agg(F.collect_list(F.struct("kind", "value")).alias("named"))
    mentioning = found.where("rest is not null").select("text_key", "rest").dropDuplicates(["text_key"]).join(named, "text_key")
    pairs = mentioning.select("named", F.explode(words(F.col("rest"))).alias("term")).where(F.col("term").rlike(TERM))
    pairs = pairs.select("term", F.explode("named").alias("e")).select("e.*", "term")
    together = pairs.groupBy("kind", "value", "term").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_texts)
    texts = docs.where("text is not null").select(text_key(), "text").dropDuplicates(["text_key"])
    of_term = texts.select(F.explode(words(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    counted = together.join(of_entity, ["kind", "value"]).join(of_term, "term")
    n_texts = docs.where("text is not null").select(text_key()).distinct().count()
    n = F.lit(float(max(n_texts, 2)))
    information = F.log(F.col("n_both") * n / (F.col("n_entity") * F.col("n_term")))
    return counted.where(information >= threshold * F.log(n / F.col("n_entity"))).select("kind", "value", "term")


def find_disclosures(docs: DataFrame) -> DataFrame:
    """``doc_id, entities, terms``: protected entities and disclosing terms of every document.

    ``docs`` needs ``doc_id`` and ``text``. A document with a NULL or empty text has neither.
    Terms are removed wherever they stand in the documents that mention the entity: the corpus
    then holds nothing that links the two.
    """
    text, entities = F.col("text"), F.col("entities")
    found = docs.select("doc_id", "text", text_key(), F.coalesce(find_entities(text), F.array()).alias("entities"))
    rest = F.when(F.size(entities) > 0, blank_spans(text, F.array_sort(F.transform(entities, lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"))))))
    found = persist_table(found.select("doc_id", "text_key", "entities", rest.alias("rest")), "entities")
    mentions = found.select("doc_id", F.explode("entities").alias("e")).select("doc_id", "e.kind", "e.value").distinct()
    told = mentions.join(disclosing_terms(docs, found), ["kind", "value"]).groupBy("doc_id").agg(F.collect_set("term").alias("told"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("told", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    marks = F.transform(
        find_spans(F.col("rest"), pattern),
        lambda s: F.struct(F.lit(KINDS.index("term")).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit("term").alias("kind")),
    )
    return found.join(told, "doc_id", "left").select("doc_id", "entities", F.when(F.col("told").isNotNull(), marks).alias("terms"))


def all_spans(entities: Column, terms: Column) -> Column:
    """Entities and terms as one array of ``order, start, end, kind``, by kind and start."""
    short = F.transform(entities, lambda e: F.struct(e["order"].alias("order"), e["start"].alias("start"), e["end"].alias("end"), e["kind"].alias("kind")))
    return F.when(terms.isNull(), short).otherwise(F.concat(short, terms))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with every entity in ``text`` generalised to its kind and disclosing terms removed.

    ``doc_id`` must be unique. All other columns stay as they are.
    """
    found = find_disclosures(docs.select("doc_id", "text")).select("doc_id", all_spans(F.col("entities"), F.col("terms")).alias("_spans"))
    by_start = F.transform(F.col("_spans"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    joined = docs.join(found, "doc_id", "left").withColumn("text", replace_spans(F.col("text"), F.array_sort(by_start)))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the entities' spans, and all spans.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_term``.
    """
    found = find_disclosures(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    entities, terms = F.col("entities"), F.col("terms")

    def count(kind: str) -> Column:
        return F.size(F.filter(entities, lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")

    n_term = F.when(terms.isNull(), 0).otherwise(F.size(terms)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind) for kind in PATTERNS),
        F.sha2(join_spans(entities), 256).alias("base_sha256"),
        join_spans(all_spans(entities, terms)).alias("spans"),
        n_term.alias("n_term"),
    )
