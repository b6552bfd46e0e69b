"""Exact search and hard negatives against scoring every pair with Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstream.llm import exact_scores, hard_negatives, threshold_search
from tickstream.llm.hard_negatives import TreeScores, mine_hard_negatives, neighbourhoods, spanning_tree, window_floor
from tickstream.llm.threshold_search import search_top

SCHEMA = "vec_id long, embedding array<double>, label int, score int, id string"


def odd_vectors(n=90, dimensions=6, seed=1):
    """Clustered vectors with ties and repeats, and rows that can't be scored."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dimensions))
    rows = [list(map(float, centres[i % 5] + rng.normal(size=dimensions) * 0.2)) for i in range(n)]
    rows[7], rows[20], rows[21] = rows[10], rows[10], rows[10]
    rows += [None, [], [None] * dimensions, [float("nan")] * dimensions, [float("inf")] * dimensions, [0.0] * dimensions]
    rows += [[1e30] * dimensions, [-1e30] * dimensions, [1.0, 2.0], [3.0, 4.0]]
    labels = [None if i % 13 == 12 else i % 3 for i in range(len(rows))]
    return [(i, v, labels[i], 1, "x") for i, v in enumerate(rows)]


def scorable(rows):
    kept = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows if v and None not in v and all(map(math.isfinite, v))}
    score = lambda a, b: max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(kept[a], kept[b]))))
    return kept, score


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks so small that even a few rows need several of each."""
    monkeypatch.setattr(exact_scores, "QUERY_BLOCK", 7)
    monkeypatch.setattr(exact_scores, "ROW_BLOCK", 40)
    monkeypatch.setattr(threshold_search, "LISTED_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "SCORED_ROWS", 16)


def test_search_equals_every_pair(spark, small_blocks):
    rows = odd_vectors()
    kept, score = scorable(rows)
    want = []
    for q in (i for i in kept if i % 3 == 0):
        others = sorted((-score(q, i), i) for i in kept if i != q and len(kept[i]) == len(kept[q]))
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(others[:5], 1)]
    random.Random(1).shuffle(rows)
    vectors = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    got = search_top(vectors, F.col("vec_id") % 3 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert search_top(vectors.limit(0), F.col("vec_id") % 3 == 0).count() == 0


def test_lists_are_left_early():
    rng = np.random.default_rng(2)
    values = np.floor(256 * rng.normal(size=(4000, 3)))
    lists = threshold_search.SortedLists(values)
    scores = exact_scores.exact_products(values[:50], values)
    bars = np.sort(scores, axis=1)[:, -5]
    stops = lists.stops(values[:50], bars)
    assert (stops >= 0).mean() > 0.9
    for i in np.flatnonzero(stops >= 0):
        assert set(np.flatnonzero(scores[i] >= bars[i])) <= set(lists.read(values[i], stops[i]))


def test_hard_negatives_equal_every_pair(spark, small_blocks):
    rows = odd_vectors()
    kept, score = scorable(rows)
    label = {i: rows[i][2] for i in kept if rows[i][2] is not None}
    want = []
    for a in (i for i in label if i % 4 == 0):
        same_size = [i for i in label if i != a and len(kept[i]) == len(kept[a])]
        positives = sorted((-score(a, i), i) for i in same_size if label[i] == label[a])[:5]
        for p, positive in positives:
            inside = sorted((-score(a, i), i) for i in same_size if label[i] != label[a] and 80 * -p <= 100 * score(a, i) <= 100 * -p)
            want += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside[:5], 1)]
    vectors = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 4 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_window_floor():
    for score in [*range(-250, 250), 2**62 + 3]:
        assert window_floor(np.array([score]), 80)[0] == -(-80 * score // 100)


def test_bounds_spare_far_vectors():
    import pandas as pd

    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 32))
    near = lambda n: [c + rng.normal(size=32) * 0.02 for c in centres for _ in range(n)]
    anchors = near(10)
    values = np.floor(256 * np.stack(anchors))
    parent, edge, level = spanning_tree(values)
    assert (parent < 0).sum() == 1 and (level[parent[1:]] + 1 == level[1:]).all()
    tree = TreeScores(pd.DataFrame({"embedding": anchors, "place": range(80), "parent": parent, "edge": edge, "level": level}))
    rows = np.floor(256 * np.stack(near(50)))
    scores = exact_scores.exact_products(values, rows)
    bar = np.sort(scores, axis=1)[:, -5]
    top = np.full(80, np.iinfo(np.int64).max)
    found = {(some[i], columns[j]) for some, columns, _, ok in tree.scan(rows, np.ones(scores.shape, bool), bar, top) for i, j in zip(*np.nonzero(ok))}
    assert found == set(zip(*np.nonzero(scores >= bar[:, None])))
    assert tree.rescored < scores.size / 2


def test_neighbourhoods_hold_every_row_once():
    values = np.random.default_rng(4).normal(size=(1000, 4))
    groups = list(neighbourhoods(values, 64))
    assert max(map(len, groups)) <= 64 and sorted(np.concatenate(groups)) == list(range(1000))
    assert sum(map(len, neighbourhoods(np.zeros((1000, 4)), 64))) == 1000
