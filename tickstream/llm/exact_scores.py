"""Exact integer scores between a stated set of vectors and all vectors, in blocks.

Components are rounded down to whole steps (1/256 by default), so inner products are integers
and the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.shipping import ship_package

STEPS = 256
QUERY_BLOCK = 16_384
ROW_BLOCK = 32_768
LEAST = np.iinfo(np.int64).min


def usable_vectors(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``id, embedding, label`` of the rows that can be scored, one for each id.

    Rows without an id, and vectors that are NULL, empty or hold a NULL or non-finite component,
    are left out. If an id occurs in several usable rows, the greatest vector counts. The label
    is NULL if there is no such column.
    """
    label = F.col("label") if "label" in vectors.columns else F.lit(None)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * steps) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding", label.cast("string").alias("label"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.groupBy("id").agg(F.max(F.struct("embedding", "label")).alias("row")).select("id", "row.*")


def whole_steps(embeddings: pd.Series, steps: int = STEPS) -> np.ndarray:
    """Vectors of one length as a matrix of whole numbers of steps."""
    return np.floor(np.stack(embeddings.to_numpy()).astype(np.float64) * steps)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, whose elements are whole numbers.

    Products beyond the range of a 64-bit integer become its least or greatest value.
    """
    with np.errstate(over="ignore"):
        largest = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    # No partial sum exceeds the product of the norms, so these types hold each one exactly.
    if largest < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, LEAST, np.iinfo(np.int64).max).astype(np.int64)


def best_entries(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest allowed scores of each row, with all ties of the last."""
    if scores.shape[1] > k:
        masked = np.where(allowed, scores, LEAST)
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k][:, None])
    return np.nonzero(allowed)


class Leaders:
    """The ``k`` best results of each query so far: greatest score first, then smallest id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.bar = np.full(queries, LEAST)  # a result must reach it to enter

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(query):
            return
        query, ids, scores = (np.concatenate(pair) for pair in ((self.query, query), (self.id, ids), (self.score, scores)))
        order = np.lexsort((ids, ~scores, query))  # ~ turns the order around without overflow
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.id, self.score = query[kept], ids[kept], scores[kept]
        last = place == self.k - 1
        self.bar[query[last]] = scores[last]


def meet_in_blocks(
    queries: DataFrame, rows: DataFrame, answer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str, together: str = "id"
) -> DataFrame:
    """``answer(queries, rows)`` for blocks that bring each query together with each row once.

    Both have ``id`` and ``embedding``; only vectors of one length meet. A call gets at most about
    ``QUERY_BLOCK`` queries and ``ROW_BLOCK`` rows, dealt by a hash of their ids. Queries with the
    same value in the column ``together``, which must be few, stay in one block.
    """
    ship_package(rows.sparkSession)
    n_blocks, n_parts = max(math.ceil(queries.count() / QUERY_BLOCK), 1), max(math.ceil(rows.count() / ROW_BLOCK), 1)
    own = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["_size", "_block", "_part"]
    size = F.size("embedding").alias("_size")
    asked = queries.select("*", size, own(together, n_blocks).alias("_block"), every(n_parts).alias("_part"))
    given = rows.select("*", size, every(n_blocks).alias("_block"), own("id", n_parts).alias("_part"))
    empty = [field.split()[0] for field in schema.split(", ")]

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=empty)
        return answer(left, right)

    return asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInPandas(meet, schema)
