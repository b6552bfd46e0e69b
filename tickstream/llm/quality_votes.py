"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Each text becomes a weighted count vector over hashed words and writing patterns, projected on the
leading singular vectors of a labelled sample. The labelled vectors are broadcast, and every
text is compared with all of them by exact cosine products in blocks; its nearest labelled
neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.corpus import bounded_sample, code_points, held_out, read_corpus_table, text_slices
from tickstream.llm.shipping import ship_package

PATTERN_BUCKETS = 2048
REPEAT_LEVELS = 16
WORD_BUCKETS = 2048
FEATURES = PATTERN_BUCKETS + 3 * REPEAT_LEVELS + WORD_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """Term weights, projection, and the labelled vectors that vote."""

    term_weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float


def _shapes(chars: np.ndarray) -> np.ndarray:
    """Letters as lower or upper case, digits as one sign, other characters as themselves."""
    shape = np.where(chars < 128, chars, 127).astype(np.uint32)
    shape[(chars >= 97) & (chars <= 122) | (chars >= 0xDF) & (chars < 0x250)] = 97
    shape[(chars >= 65) & (chars <= 90) | (chars >= 0xC0) & (chars < 0xDF)] = 65
    shape[(chars >= 48) & (chars <= 57)] = 48
    return shape


def _share_of_repeats(values: np.ndarray) -> float:
    return 1 - len(np.unique(values)) / len(values) if len(values) else 0.0


def text_features(text: str) -> np.ndarray:
    """Counts of hashed 4-character shapes and words, plus markers for repeated words, phrases and lines."""
    out = np.zeros(FEATURES, np.float32)
    chars = code_points(text)
    if len(chars) >= 4:
        s = _shapes(chars)
        h = ((s[:-3] * np.uint32(131) + s[1:-2]) * np.uint32(131) + s[2:-1]) * np.uint32(131) + s[3:]
        h = h * np.uint32(0x9E3779B1) >> np.uint32(21)
        out[:PATTERN_BUCKETS] = np.log1p(np.bincount(h, minlength=PATTERN_BUCKETS)) / np.log1p(len(h))
    # A word's hash is the difference of running sums at its ends, so all words take one pass.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chars.astype(np.uint64) ** 2 * np.uint64(0x9E3779B97F4A7C15))])
    ends = np.flatnonzero(np.concatenate([chars <= 32, [True]]))
    words = np.diff(sums[ends], prepend=np.uint64(0)) if len(chars) else sums[:0]
    lines = np.flatnonzero(np.concatenate([chars == 10, [True]]))
    repeats = (
        float(np.mean(words[1:] == words[:-1])) if len(words) > 1 else 0.0,
        _share_of_repeats(words[2:] + words[1:-1] * np.uint64(3) + words[:-2] * np.uint64(7)),
        _share_of_repeats(np.diff(sums[lines], prepend=np.uint64(0))) if len(lines) > 1 else 0.0,
    )
    if len(words):
        # Words of the same letters share a bucket; other words do so by chance.
        buckets = words * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(53)
        out[-WORD_BUCKETS:] = np.log1p(np.bincount(buckets.astype(np.int64), minlength=WORD_BUCKETS)) / np.log1p(len(words))
    for kind, share in enumerate(repeats):
        # Thermometer code: each level reached is one more shared term.
        start = PATTERN_BUCKETS + kind * REPEAT_LEVELS
        out[start : start + int(np.ceil(share * REPEAT_LEVELS))] = 0.5
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_quality_model(
    labelled: DataFrame, max_rows: int = 4_000, dimensions: int = 48, neighbours: int = 15, seed: int = 11
) -> QualityModel:
    """Learn from ``text`` and ``label`` (0 or 1); ``max_rows`` bounds the rows used.

    Both labels get an equal share of the sample, so that the rarer one is seen enough.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col("label").isin(0, 1)).select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"label": pdf["label"], "row": [text_features(t).tobytes() for t in pdf["text"]]})

    sample = bounded_sample(rows, F.col("text"), max_rows, classes="label")
    pdf = sample.mapInPandas(features, "label int, row binary").toPandas()
    if pdf.empty:
        zero = np.zeros((0, 1), np.float32)
        return QualityModel(np.ones(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32), zero, np.zeros(0), 1, 0.5)
    pdf = pdf.sort_values(["label", "row"])
    counts = np.stack([np.frombuffer(bytes(r), np.float32) for r in pdf["row"]])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(counts * weights)
    # Randomised range finder for the leading right singular vectors.
    rng = np.random.default_rng(seed)
    basis = rng.normal(size=(FEATURES, min(dimensions + 8, len(counts)))).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    _, _, right = np.linalg.svd(weighted @ basis, full_matrices=False)
    projection = (basis @ right.T)[:, :dimensions].astype(np.float32)
    labels = pdf["label"].to_numpy(float)
    return QualityModel(weights, projection, _unit(weighted @ projection), labels, neighbours, float(labels.mean()))


def vote(model: QualityModel, texts: list[str], block: int = 512) -> np.ndarray:
    """Similarity-weighted share of label 1 among each text's nearest labelled neighbours."""
    score = np.full(len(texts), model.prior)
    k = min(model.neighbours, len(model.labels))
    for start in range(0, len(texts) if k else 0, block):
        rows = _unit(np.stack([text_features(t) for t in texts[start : start + block]]) * model.term_weights)
        cosines = _unit(rows @ model.projection) @ model.vectors.T
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** 8 + 1e-6
        score[start : start + block] = (weight * model.labels[near]).sum(axis=1) / weight.sum(axis=1)
    return np.clip(score, 0, 1)


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns with ``score``: how likely the row's ``text`` has label 1.

    NULL counts as an empty text, which is scored like any other. Without labelled rows every
    text scores one half.
    """
    ship_package(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[list(keep)].copy()
            out["score"] = np.concatenate([np.zeros(0), *(vote(broadcast.value, t) for _, t in text_slices(pdf["text"].tolist()))])
            yield out

    return docs.select(*keep, "text").mapInPandas(score, docs.select(*keep).schema.add("score", "double"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    Labels are learned only from documents outside the held-out fifth; a score depends on
    nothing but the text. ``predicted`` is 1 from a score of 0.3.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_model(docs.join(labels.where(~held_out()), "doc_id"))
    scored = score_quality(docs, model, keep=("doc_id",))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
