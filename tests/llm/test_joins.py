"""Near-copy joins of texts and embeddings against comparing every pair."""

from __future__ import annotations

import random

import numpy as np

from tickstream.llm import ngram_join
from tickstream.llm.embedding_links import link_vectors
from tickstream.llm.linking import connected_components
from tickstream.llm.ngram_join import join_similar


def classes(n, linked):
    """Smallest member each one reaches, by following links one by one."""
    low = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    low[i] = low[j] = min(low[i], low[j])
    return low


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 41)}, **{100 + i: 100 for i in range(20)}, 200: 200, 201: 200}


def test_join_equals_every_pair(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \n", "two words", "two words"]
    for size in (6, 30, 200):
        base = [word() for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 5, 20):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    sets = [set(zip(*(w[i:] for i in range(5)))) if len(w) > 4 else {tuple(w)} if w else set() for w in ((t or "").split() for t in texts)]
    linked = lambda i, j: i != j and bool(sets[i]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_links int")
    got = join_similar(docs).orderBy("doc_id").collect()
    assert [r["n_links"] for r in got] == [sum(linked(i, j) for j in range(len(texts))) for i in range(len(texts))]
    assert [r["class_id"] for r in got] == classes(len(texts), linked)
    assert join_similar(docs.limit(0)).count() == 0


def test_runs_reach_the_recall_after_every_split(spark, monkeypatch):
    started, split = [], ngram_join._split
    monkeypatch.setattr(ngram_join, "_split", lambda rows, s: started.append(rows.select("path").distinct().count()) or split(rows, s))
    ngram_join.candidate_edges(spark.createDataFrame([(1, bytes(256)), (2, bytes(256))], "id long, signature binary"), 0.8, 0.99)
    # Pairs at the threshold, in buckets that are split to the last level: each copy of a pair
    # goes into one bucket or, every fourth time, two, and stays together in 8 of 10.
    rng = np.random.default_rng(1)
    together = np.full(200_000, started[0])
    for _ in range(ngram_join.DEPTH):
        together = rng.binomial(together + rng.binomial(together, 0.25), 0.8)
    assert (together > 0).mean() >= 0.99


def test_links_equal_every_pair(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    vectors = [list(map(float, c + rng.normal(size=16) * s)) for c in centres for s in (0, 0, 0.05, 0.1, 0.1, 0.2, 0.3)]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e200] * 16, [2e200] * 16, [1.0, 2.0]]
    labels = [None if i % 11 == 10 else i % 2 for i in range(len(vectors))]

    def linked(i, j):
        a, b = vectors[i], vectors[j]
        if i == j or labels[i] is None or labels[i] != labels[j] or a is None or b is None or len(a) != len(b) or None in a or None in b:
            return False
        a, b = np.array(a) / max(map(abs, a), default=1) if any(a) else np.zeros(16), np.array(b) / max(map(abs, b)) if any(b) else np.zeros(16)
        return bool(a @ b >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b)) and bool(a.any() and b.any())

    rows = spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<double>, label int")
    got = link_vectors(rows).orderBy("vec_id").collect()
    assert [r["n_links"] for r in got] == [sum(linked(i, j) for j in range(len(vectors))) for i in range(len(vectors))]
    assert [r["component_id"] for r in got] == classes(len(vectors), linked)
    assert link_vectors(rows.limit(0)).count() == 0
