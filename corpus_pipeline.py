"""Turns raw documents into token pieces for training, stage by stage.

Each stage takes the documents that the one before it kept and returns the same columns; the
last returns the encoded texts. ``run`` writes every stage's result as Parquet in the shared
checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.corpus import persist_table, read_corpus_table
from tickstream.llm.language_id import fit_language_model, language_of
from tickstream.llm.mixing import mix_sources, with_tokens
from tickstream.llm.ngram_join import join_similar
from tickstream.llm.piece_sampling import read_model, sample_pieces
from tickstream.llm.secrets import mask_secrets


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose language can't be told: no letters, or too low a confidence."""
    language = language_of(spark, fit_language_model(docs.select("text", F.col("lang").alias("label"))))
    return docs.where(language(F.col("text"))["accepted"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest ``doc_id``, of each group of near copies.

    Rows that share a ``doc_id`` stay or go together; rows without one stay.
    """
    copies = join_similar(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in every text by marks; all documents stay."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use each document as often as the mix of sources asks: not at all, once, or repeatedly.

    Rows that share a ``doc_id``, or have none, are used equally often.
    """
    copies = mix_sources(with_tokens(docs)).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return mixed.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text as one sampled segmentation: ``doc_id, lang, source, n_pieces, pieces``."""
    encoded = sample_pieces(docs.select("doc_id", "lang", "source", "text"), read_model())
    return encoded.select("doc_id", "lang", "source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source_mix", mix_to_targets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = persist_table(stage(spark, docs, data_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
