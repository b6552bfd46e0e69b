"""Exact top-k search by inner product with the threshold algorithm.

The vectors of a block are listed by each component. A query reads the lists from the end that
suits the sign of its own component. What it hasn't read yet can't score more than the next
entries of all lists together; once that bound is below the query's k-th result, it stops.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.corpus import persist_table, read_corpus_table
from tickstream.llm.exact_scores import LEAST, Leaders, best_entries, exact_products, meet_in_blocks, usable_vectors, whole_steps

LISTED_ROWS = 8_192
ASKED_ROWS = 512


class SortedLists:
    """Vectors listed by each of their components."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.order = np.argsort(values, axis=0)
        self.ranked = np.take_along_axis(values, self.order, axis=0)
        n, dimensions = values.shape
        # Beyond the last depth the lists may have named every vector.
        self.depths = [depth for depth in (0, 1, 4, 16, 64, 256, 1024) if depth * dimensions < n]

    def stops(self, queries: np.ndarray, bars: np.ndarray) -> np.ndarray:
        """The depth at which each query may stop, or -1 if it must read everything.

        What is unread at that depth scores less than ``bars``.
        """
        depths = np.array(self.depths)
        bound = np.maximum(queries, 0) @ self.ranked[-1 - depths].T + np.minimum(queries, 0) @ self.ranked[depths].T
        # The bound is a sum of doubles: what rounding may take from it is given back.
        bound += 1e-12 * (np.abs(queries) @ np.abs(self.values).max(axis=0))[:, None]
        enough = (bound < bars[:, None]) & (bars[:, None] > LEAST)
        return np.where(enough.any(axis=1), depths[enough.argmax(axis=1)], -1)

    def read(self, query: np.ndarray, depth: int) -> np.ndarray:
        """The vectors among the first ``depth`` entries of the query's lists."""
        top, bottom = self.order[len(self.order) - depth :, query > 0], self.order[:depth, query < 0]
        return np.unique(np.concatenate([top.ravel(), bottom.ravel()]))


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query within one block: ``query_id, vec_id, score``."""
    asked, ids = whole_steps(queries["embedding"]), rows["id"].to_numpy()
    own, given = queries["id"].to_numpy(), whole_steps(rows["embedding"])
    leaders = Leaders(len(asked), k)
    for start in range(0, len(given), LISTED_ROWS):
        lists, names = SortedLists(given[start : start + LISTED_ROWS]), ids[start : start + LISTED_ROWS]
        stops = lists.stops(asked, leaders.bar)
        for i in np.flatnonzero(stops > 0):
            found = lists.read(asked[i], stops[i])
            found = found[names[found] != own[i]]
            leaders.add(np.full(len(found), i), names[found], exact_products(asked[i : i + 1], lists.values[found])[0])
        everything = np.flatnonzero(stops < 0)
        for at in range(0, len(everything), ASKED_ROWS):
            some = everything[at : at + ASKED_ROWS]
            scores = exact_products(asked[some], lists.values)
            allowed = (scores >= leaders.bar[some, None]) & (names != own[some, None])
            i, j = best_entries(scores, allowed, k)
            leaders.add(some[i], names[j], scores[i, j])
    return pd.DataFrame({"query_id": own[leaders.query], "vec_id": leaders.id, "score": leaders.score})


def search_top(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest inner product with each asked one: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; the condition ``asked`` on ``vec_id`` picks the
    queries. A query is not its own result; equal scores go to the smaller id. With fewer than
    ``k`` other vectors of its length, a query gets them all. Vectors that can't be scored take no
    part (see ``usable_vectors``).
    """
    rows = persist_table(usable_vectors(vectors).select("id", "embedding"), "vectors")
    queries = rows.withColumnRenamed("id", "vec_id").where(asked).withColumnRenamed("vec_id", "id")
    found = meet_in_blocks(queries, rows, lambda q, r: search_block(q, r, k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest vectors of every fiftieth embedding."""
    return search_top(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
