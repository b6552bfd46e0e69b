"""Periodic runs against a search of every stretch of words."""

from __future__ import annotations

import hashlib
import random

from tickstream.llm.periodic_runs import collapse, document_runs, find_runs, summarise_runs


def every_run(words, min_length=6, min_periods=4):
    """Each maximal stretch with its smallest period, found by trying them all."""
    n, runs = len(words), []
    for start in range(n):
        for period in range(1, (n - start) // min_periods + 1):
            if start and words[start - 1] == words[start - 1 + period]:
                continue
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smaller = any(all(stretch[i] == stretch[i + p] for i in range(len(stretch) - p)) for p in range(1, period))
            if end - start >= max(min_length, min_periods * period) and not smaller:
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_texts(n):
    """Random words with repeated stretches put in, some of them next to each other."""
    rng = random.Random(5)
    for _ in range(n):
        words = []
        while len(words) < rng.randrange(1, 90):
            unit = rng.choices("abcdefghij"[: rng.randint(1, 10)], k=rng.randint(1, 9))
            words += (unit * 9)[: rng.randint(1, 6 * len(unit))]
        yield words


def test_runs_equal_every_stretch():
    found = 0
    for words in made_up_texts(1500):
        runs = every_run(words)
        found += len(runs)
        assert find_runs(words) == runs, words
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in dropped]
    assert found > 1000


def test_long_texts_take_seconds():
    rng = random.Random(6)
    unit = [str(rng.randrange(50)) for _ in range(40_000)]
    assert find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    assert (3, 200_000, 40_000) in find_runs(["x", "y", "z", *unit * 5, "x"])


def test_documents(spark):
    texts = [None, "", " \n ", "a b " * 5, "one word \x1c x\x1c " * 4, "no run here", "a b " * 5, "x\ty\n" * 3]
    docs = spark.createDataFrame([(i % 7, t, "runs") for i, t in enumerate(texts)] + [(None, "z " * 6, "r")], "doc_id long, text string, runs string")
    found = document_runs(docs)
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()), key=str)
    want = [(0, [], ""), (0, [], "x y x y x y"), (1, [], ""), (2, [], ""), (3, [(0, 10, 2)], "a b"), (5, [], "no run here"), (6, [(0, 10, 2)], "a b")]
    want += [(4, [(0, 12, 3)], "one word \x1c x\x1c"), (None, [(0, 6, 1)], "z")]
    assert got == sorted(want, key=str)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    lines = {tuple(r) for r in summarise_runs(found).where("doc_id in (1, 3)").collect()}
    assert lines == {(1, 0, None, None, None, None, sha(""), sha("")), (3, 1, 0, 10, 2, 5000, sha("0,10,2\n"), sha("a b"))}
    assert summarise_runs(document_runs(docs.limit(0))).count() == 0
