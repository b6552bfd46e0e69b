"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Anchors are tied into spanning trees along their shortest distances. If a vector's score at the
parent lies within an interval, its score at the child lies within that interval widened by the
edge's length times the vector's norm. Only vectors whose interval overlaps a window that still
accepts results are scored again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.corpus import persist_table
from tickstream.llm.exact_scores import LEAST, QUERY_BLOCK, Leaders, best_entries, exact_products, meet_in_blocks, usable_vectors, whole_steps
from tickstream.llm.shipping import ship_package

TREE_ANCHORS = 512
SCORED_ROWS = 2_048
ROOT = -1


def neighbourhoods(values: np.ndarray, size: int = TREE_ANCHORS) -> Iterator[np.ndarray]:
    """Row numbers in groups of at most ``size`` rows that lie close together.

    A larger group is halved along the line between two rows far apart.
    """
    groups = [np.arange(len(values))]
    while groups:
        group = groups.pop()
        if len(group) <= size:
            yield group
            continue
        rows = values[group]
        far = rows[np.linalg.norm(rows - rows[0], axis=1).argmax()]
        across = rows[np.linalg.norm(rows - far, axis=1).argmax()] - far
        order = group[np.argsort(rows @ across, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]


def spanning_tree(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree grown from row 0: each row's parent, edge length and level."""
    n = len(values)
    parent, level = np.full(n, ROOT), np.zeros(n, np.int64)
    edge, open_ = np.full(n, np.inf), np.ones(n, bool)
    now = edge[0] = 0
    for _ in range(n - 1):
        open_[now] = False
        distance = np.linalg.norm(values - values[now], axis=1)
        closer = open_ & (distance < edge)
        edge[closer], parent[closer] = distance[closer], now
        now = int(np.where(open_, edge, np.inf).argmin())
        if parent[now] == ROOT:  # distances too large for a double: any open row will do
            now = int(open_.argmax())
            parent[now] = 0
        level[now] = level[parent[now]] + 1
    return parent, edge, level


def plant_trees(anchors: DataFrame) -> DataFrame:
    """``anchors`` with their place in a spanning tree: ``tree, place, parent, edge, level``.

    Trees are built within blocks dealt by a hash of the id, so no task holds all anchors.
    """
    ship_package(anchors.sparkSession)
    n_blocks = max(math.ceil(anchors.count() / QUERY_BLOCK), 1)
    schema = "id long, label string, tree long, place int, parent int, edge double, level int"

    def plant(pdf: pd.DataFrame) -> pd.DataFrame:
        planted = []
        values = whole_steps(pdf["embedding"])
        for group in neighbourhoods(values):
            parent, edge, level = spanning_tree(values[group])
            rows = pdf.iloc[group]
            placed = {"tree": rows["id"].min(), "place": np.arange(len(group)), "parent": parent, "edge": edge, "level": level}
            planted.append(rows[["id", "label"]].assign(**placed))
        return pd.concat(planted)

    blocks = anchors.groupBy(F.size("embedding"), F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    return blocks.applyInPandas(plant, schema).join(anchors.select("id", "embedding"), "id")


class TreeScores:
    """Scores of the anchors of one tree with vectors, as far as the windows need them."""

    def __init__(self, tree: pd.DataFrame):
        tree = tree.sort_values("place")
        self.values = whole_steps(tree["embedding"])
        self.parent, self.edge, self.level = (tree[c].to_numpy() for c in ("parent", "edge", "level"))
        self.slack = 1e-12 * np.linalg.norm(self.values, axis=1).max()  # for rounding in the bounds
        self.rescored = 0

    def scan(self, rows: np.ndarray, eligible: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
        """``anchors, columns, scores, allowed`` level by level.

        ``allowed`` marks eligible vectors whose score lies between the anchor's ``low`` and ``high``.
        """
        norms = np.linalg.norm(rows, axis=1)
        least, most = (np.empty((len(self.values), len(rows))) for _ in range(2))
        for level in range(self.level.max() + 1):
            anchors = np.flatnonzero(self.level == level)
            needed = slice(None)
            if level:
                reach = (self.edge[anchors, None] + self.slack) * norms + 1
                least[anchors] = least[self.parent[anchors]] - reach
                most[anchors] = most[self.parent[anchors]] + reach
                overlaps = eligible[anchors] & (most[anchors] >= low[anchors, None]) & (least[anchors] <= high[anchors, None])
                needed = np.flatnonzero(overlaps.any(axis=0))
            columns = np.arange(len(rows))[needed]
            if not len(columns):
                continue
            scores = exact_products(self.values[anchors], rows[columns])
            self.rescored += scores.size
            least[np.ix_(anchors, columns)] = most[np.ix_(anchors, columns)] = scores
            allowed = eligible[np.ix_(anchors, columns)] & (scores >= low[anchors, None]) & (scores <= high[anchors, None])
            yield anchors, columns, scores, allowed


def closest_of_label(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best other rows of each anchor's own label: ``anchor_id, positive_id, positive_score``."""
    given, ids, labels = whole_steps(rows["embedding"]), rows["id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for _, tree in anchors.groupby("tree"):
        tree = tree.sort_values("place")
        own, label = tree["id"].to_numpy(), tree["label"].to_numpy()
        scorer, leaders, top = TreeScores(tree), Leaders(len(tree), k), np.full(len(tree), np.iinfo(np.int64).max)
        for at in range(0, len(given), SCORED_ROWS):
            names = ids[at : at + SCORED_ROWS]
            eligible = (labels[at : at + SCORED_ROWS] == label[:, None]) & (names != own[:, None])
            for some, columns, scores, allowed in scorer.scan(given[at : at + SCORED_ROWS], eligible, leaders.bar.copy(), top):
                i, j = best_entries(scores, allowed, k)
                leaders.add(some[i], names[columns[j]], scores[i, j])
        found.append(pd.DataFrame({"anchor_id": own[leaders.query], "positive_id": leaders.id, "positive_score": leaders.score}))
    return pd.concat(found)


def window_floor(positive_score: np.ndarray, percent: int) -> np.ndarray:
    """The least integer that is at least ``percent`` of the score, without overflow."""
    rest = 100 - percent
    return positive_score - (positive_score // 100 * rest + positive_score % 100 * rest // 100)


def negatives_in_windows(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, percent: int) -> pd.DataFrame:
    """The ``k`` best rows of another label in the window below each positive's score.

    ``anchors`` has the ids and scores of its positives as arrays of one length or less.
    """
    given, ids, labels = whole_steps(rows["embedding"]), rows["id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for _, tree in anchors.groupby("tree"):
        tree = tree.sort_values("place")
        own, label = tree["id"].to_numpy(), tree["label"].to_numpy()
        scorer, n = TreeScores(tree), len(tree)
        positives = max(map(len, tree["positive_ids"]))
        names_, highs, lows = np.zeros((positives, n), np.int64), np.full((positives, n), LEAST), np.full((positives, n), np.iinfo(np.int64).max)
        for i, (names, scores) in enumerate(zip(tree["positive_ids"], tree["positive_scores"], strict=True)):
            names_[: len(names), i], highs[: len(names), i] = names, scores
            lows[: len(names), i] = window_floor(np.asarray(scores), percent)
        leaders = [Leaders(n, k) for _ in range(positives)]
        for at in range(0, len(given), SCORED_ROWS):
            # A full window accepts only what reaches its last result.
            bars = np.stack([np.maximum(low, best.bar) for low, best in zip(lows, leaders, strict=True)])
            names, eligible = ids[at : at + SCORED_ROWS], labels[at : at + SCORED_ROWS] != label[:, None]
            useful = bars <= highs
            low, high = np.where(useful, bars, np.iinfo(np.int64).max).min(axis=0), np.where(useful, highs, LEAST).max(axis=0)
            for some, columns, scores, allowed in scorer.scan(given[at : at + SCORED_ROWS], eligible, low, high):
                for bar, top, best in zip(bars, highs, leaders, strict=True):
                    inside = allowed & (scores >= bar[some, None]) & (scores <= top[some, None])
                    i, j = best_entries(scores, inside, k)
                    best.add(some[i], names[columns[j]], scores[i, j])
        for best, names, scores in zip(leaders, names_, highs, strict=True):
            q = best.query
            found.append(pd.DataFrame({"anchor_id": own[q], "positive_id": names[q], "positive_score": scores[q], "negative_id": best.id, "negative_score": best.score}))
    return pd.concat(found)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; the condition ``anchor`` on ``vec_id`` picks the
    anchors. An anchor's positives are the ``positives`` other vectors of its label with the
    greatest inner product. For each, the result lists the ``negatives`` vectors of other labels
    with the greatest scores of at least ``percent`` per cent of the positive's, and no more than
    it. Equal scores go to the smaller id. Rows without a label take no part, nor do vectors that
    can't be scored (see ``usable_vectors``) or have another length than the anchor.
    """
    rows = persist_table(usable_vectors(vectors.where("label is not null")), "vectors")
    anchors = rows.withColumnRenamed("id", "vec_id").where(anchor).withColumnRenamed("vec_id", "id")
    trees = persist_table(plant_trees(anchors), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long"
    close = meet_in_blocks(trees, rows, lambda a, r: closest_of_label(a, r, positives), schema, "tree")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = close.withColumn("place", place).where(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("id"))
    # At most ``positives`` entries for each anchor.
    chosen = chosen.agg(F.sort_array(F.collect_list(F.struct("positive_score", "positive_id"))).alias("found"))
    windows = trees.join(chosen, "id", "left").withColumn("found", F.coalesce("found", F.array().cast("array<struct<positive_score:long,positive_id:long>>")))
    windows = windows.select("*", F.col("found.positive_id").alias("positive_ids"), F.col("found.positive_score").alias("positive_scores")).drop("found")
    windows = persist_table(windows, "windows")
    schema += ", negative_id long, negative_score long"
    hard = meet_in_blocks(windows, rows, lambda a, r: negatives_in_windows(a, r, negatives, percent), schema, "tree")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    hard = hard.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
