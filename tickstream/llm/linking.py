"""Exact links within candidate groups, and the components that links form.

Similarity operators find candidate groups by hashing. Here every group is compared exactly, in
blocks of bounded size that are spread over the cluster, and links are reported as one count
for each member and a few edges that connect what is linked, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.corpus import persist_table
from tickstream.llm.shipping import ship_package

LINK_SCHEMA = "id long, n_links long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable from every id in ``a, b`` edges.

    Alternates two steps until every component is a star around its smallest id: each node's
    larger neighbours, then its smaller ones, are tied to the smallest node it knows. Both are
    joins and grouped minima, so no component has to fit in a task.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = persist_table(pairs.distinct(), "edges")
    # A star's centres are nobody's larger end.
    while not pairs.join(pairs.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty() or _two_parents(pairs):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = persist_table(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
    centres = pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres)


def _two_parents(pairs: DataFrame) -> bool:
    return not pairs.groupBy("a").count().where("count > 1").isEmpty()


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a, b`` reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def link_groups(
    members: DataFrame, similar: Callable[[list[bytes], list[bytes]], np.ndarray], block_rows: int = 512, block_bytes: int = 8 << 20
) -> DataFrame:
    """Compare all members of every group: ``id, n_links, root``.

    ``members`` has ``id, grp, weight, data``: ``weight`` counts the copies a member stands for
    and ``data`` is what ``similar`` compares, giving a boolean matrix. A group is cut into blocks
    of about ``block_rows`` rows and ``block_bytes`` bytes, and each pair of blocks is a piece of
    work of its own. ``n_links`` adds the weights of the linked members; the ``root`` of each
    row is tied to it by links. A member may appear in several rows, whose counts add up.
    """
    ship_package(members.sparkSession)
    size = members.groupBy("grp").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("data")).alias("bytes"))
    blocks = F.greatest(F.ceil(F.col("rows") / block_rows), F.ceil(F.col("bytes") / block_bytes)).cast("int")
    placed = members.join(size.where("rows > 1").select("grp", blocks.alias("blocks")), "grp")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sent = placed.select("id", "grp", "weight", "data", "own", other.alias("other"))
    work = sent.groupBy("grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    gathered = work.agg(F.collect_list(F.struct("id", "weight", "own", "data")).alias("m")).where(F.size("m") > 1)
    columns = gathered.select("i", "j", *(F.col(f"m.{c}").alias(c) for c in ("id", "weight", "own", "data")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for i, j, ids, weights, own, data in pdf.itertuples(index=False, name=None):
                order = np.argsort(ids, kind="stable")
                ids, weights, own = (np.asarray(x)[order] for x in (ids, weights, own))
                data = [data[k] for k in order]
                left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
                if not (len(left) and len(right)):
                    continue
                linked = similar([data[k] for k in left], [data[k] for k in right])
                if i == j:
                    np.fill_diagonal(linked, False)
                a, b = np.nonzero(linked)
                n = np.zeros(len(ids), np.int64)
                n[left] += linked @ weights[right]
                if i != j:
                    n[right] += linked.T @ weights[left]
                root = _roots(len(ids), left[a], right[b])
                there = np.flatnonzero(n)
                found.append(pd.DataFrame({"id": ids[there], "n_links": n[there], "root": ids[root[there]]}))
            yield pd.concat(found) if found else pd.DataFrame({"id": [], "n_links": [], "root": []}, dtype="int64")

    return columns.mapInPandas(compare, LINK_SCHEMA)
