"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed letter n-grams; a linear softmax turns
that average into language probabilities. Both are trained by stochastic gradient descent in
numpy on a bounded sample of labelled texts. A held-back part of the sample calibrates the
probabilities (temperature) and the confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.corpus import bounded_sample, code_points, held_out, read_corpus_table, text_slices
from tickstream.llm.shipping import ship_package

BUCKETS = 1 << 15
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Per n-gram bucket its contribution to each language's logit, and the calibration."""

    languages: tuple[str, ...]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    min_score: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def subword_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter bigrams and trigrams of all texts, and how many belong to each text.

    Letters are lower-cased; everything else is one word boundary, which n-grams include. A text
    has a boundary of its own at either end, so its n-grams do not depend on its neighbours.
    """
    codes = [code_points(t.lower()) for t in texts]
    edge = np.zeros(1, "<u4")
    chars = np.concatenate([x for c in codes for x in (edge, c, edge)]) if codes else np.zeros(0, "<u4")
    owner_ends = np.cumsum([len(c) + 2 for c in codes])
    letter = _letters()[chars]
    chars = np.where(letter, chars, 0).astype(np.uint32)
    if len(chars) < 3:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    a, b, c = chars[:-2], chars[1:-1], chars[2:]
    pair = a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77)
    triple = pair * np.uint32(0xC2B2AE3D) ^ c * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    keep_pair, keep_triple = letter[:-2] & letter[1:-1], letter[1:-1]
    grams = np.stack([pair >> shift, (triple ^ triple >> np.uint32(15)) >> shift], axis=1)
    keep = np.stack([keep_pair, keep_triple], axis=1)
    before = np.concatenate([[0], np.cumsum(keep.sum(axis=1))])
    edges = np.minimum(np.concatenate([[0], owner_ends]), len(before) - 1)
    return grams[keep].astype(np.int64), np.diff(before[edges])


def _sparse_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for start, texts in text_slices(pdf["text"].tolist()):
            grams, sizes = subword_buckets(texts)
            for i, own in enumerate(np.split(grams, np.cumsum(sizes)[:-1])):
                if len(own):
                    ids, n = np.unique(own, return_counts=True)
                    weights = (n / len(own)).astype(np.float32)
                    rows.append((pdf["label"].iloc[start + i], ids.astype(np.int32).tobytes(), weights.tobytes()))
        yield pd.DataFrame(rows, columns=["label", "ids", "weights"])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(
    labelled: DataFrame,
    max_rows: int = 4_000,
    dimensions: int = 16,
    epochs: int = 6,
    learning_rate: float = 0.5,
    max_error: float = 0.01,
    seed: int = 7,
) -> LanguageModel:
    """Train on ``text`` and ``label``; rows without a label or a letter teach nothing.

    ``max_rows`` bounds the labelled rows that are used, shared equally by the languages. A
    text is rejected when its score lies under the lowest confidence at which at most
    ``max_error`` of the accepted calibration texts were wrong.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col("label").isNotNull() & F.col("text").isNotNull()).select("text", "label")
    sample = bounded_sample(rows, F.col("text"), max_rows, classes="label")
    pdf = sample.mapInPandas(_sparse_features, "label string, ids binary, weights binary").toPandas()
    languages = tuple(sorted(pdf["label"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    # Sorted first, so that the order in which tasks finish does not change the model.
    pdf = pdf.iloc[np.lexsort([pdf["ids"].map(lambda v: crc32(bytes(v))), pdf["label"]])]
    order = rng.permutation(len(pdf))
    ids = [np.frombuffer(v, np.int32) for v in pdf["ids"].to_numpy()[order]]
    weights = [np.frombuffer(v, np.float32) for v in pdf["weights"].to_numpy()[order]]
    truth = np.searchsorted(languages, pdf["label"].to_numpy()[order].astype(str))
    split = max(1, int(0.8 * len(order)))
    embedding = rng.normal(0, 0.1, (BUCKETS, dimensions))
    output, bias = rng.normal(0, 0.1, (dimensions, len(languages))), np.zeros(len(languages))
    steps, done = epochs * split, 0
    for _ in range(epochs):
        for i in rng.permutation(split):
            rate = learning_rate * (1 - done / steps)
            done += 1
            hidden = weights[i] @ embedding[ids[i]]
            error = _softmax(hidden @ output + bias)
            error[truth[i]] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= rate * error
            # The average spreads a text's gradient over many n-grams; scaled back up here.
            embedding[ids[i]] -= rate * np.outer(weights[i] * min(len(ids[i]), 50), back)
    logits = embedding @ output
    kept = range(split, len(order)) if split < len(order) else range(split)
    scores = np.stack([weights[i] @ logits[ids[i]] + bias for i in kept])
    answer = truth[list(kept)]
    temperature = min(
        np.geomspace(0.25, 8, 41),
        key=lambda t: -np.log(_softmax(scores / t)[np.arange(len(answer)), answer] + 1e-12).mean(),
    )
    chances = _softmax(scores / temperature)
    confidence, wrong = chances.max(axis=1), chances.argmax(axis=1) != answer
    by_confidence = np.argsort(-confidence, kind="stable")
    errors = np.cumsum(wrong[by_confidence]) / np.arange(1, len(answer) + 1)
    good = np.flatnonzero(errors <= max_error)
    everything = len(good) and good[-1] == len(answer) - 1
    min_score = 0.0 if everything else confidence[by_confidence[good[-1]]] if len(good) else 1.0
    return LanguageModel(languages, logits.astype(np.float32), bias, float(temperature), float(min_score))


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A function of a text column: struct of ``lang_pred``, ``score`` and ``accepted``.

    A NULL text or one without a letter is ``und`` with score 0 and is not accepted. Equal
    texts get equal answers; texts are read whole whatever their length.
    """
    ship_package(spark)
    broadcast = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(text: pd.Series) -> pd.DataFrame:
        m = broadcast.value
        names, score = np.full(len(text), UNKNOWN, dtype=object), np.zeros(len(text))
        for start, texts in text_slices(text.tolist()) if m.languages else ():
            grams, sizes = subword_buckets(texts)
            there = np.flatnonzero(sizes)
            if len(there):
                begins = np.concatenate([[0], np.cumsum(sizes[there])[:-1]])
                sums = np.stack([np.add.reduceat(col[grams], begins, dtype=float) for col in m.logits.T], axis=1)
                chances = _softmax((sums / sizes[there, None] + m.bias) / m.temperature)
                names[start + there] = np.array(m.languages, dtype=object)[chances.argmax(axis=1)]
                score[start + there] = chances.max(axis=1)
        return pd.DataFrame({"lang_pred": names, "score": score, "accepted": (names != UNKNOWN) & (score >= m.min_score)})

    return predict


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score, accepted``.

    The model learns only from documents outside the held-out fifth, and only their text is
    read for a prediction.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    language = language_of(spark, fit_language_model(docs.where(~held_out()).select("text", F.col("lang").alias("label"))))
    found = docs.select("doc_id", held_out().alias("held_out"), language(F.col("text")).alias("language"))
    return found.select("doc_id", "held_out", "language.*")
