"""Token store, sampled pieces and source mixing: exact round trips and budgets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tickstream.llm import piece_sampling, token_store
from tickstream.llm.corpus import code_points
from tickstream.llm.mixing import leaf_budgets, mix_sources
from tickstream.llm.piece_sampling import PieceLattice, read_model, sample_pieces
from tickstream.llm.token_store import read_token_store, read_tokenizer, write_token_store

TEXTS = [
    None, "", " ", "It's  a\ttest,\nthat's ALL 1234", "é Straße İstanbul ΣΑΣ", "a▁b \U0001f600\x00\x1c\x85 　x",
    "<|endoftext|> x<|endoftext|>y", "word " * 30_000, "z" * 3_000, "same", "same",
]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(10 * i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")


def test_store_holds_what_the_tokenizer_gives(spark, tmp_store):
    spec = read_tokenizer()
    write_token_store(docs(spark), tmp_store + "/s", spec)
    got = read_token_store(spark, tmp_store + "/s").orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_str(spec), 0
    for row, text in zip(got, TEXTS, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert row["start"] == start and np.frombuffer(row["ids"], "<u4").tolist() == want
        start += len(want)
    one = read_token_store(spark, tmp_store + "/s", doc_ids=[30]).collect()
    assert one == [r for r in got if r["doc_id"] == 30]
    write_token_store(docs(spark).limit(0), tmp_store + "/none", spec)
    assert read_token_store(spark, tmp_store + "/none").count() == 0


def test_words_encode_like_whole_texts(monkeypatch):
    spec = read_tokenizer()
    tokenizer, rng = Tokenizer.from_str(spec), random.Random(3)
    monkeypatch.setattr(token_store, "CACHED_RUNS", 50)
    encoder = token_store.WordEncoder(spec)
    for _ in range(5000):
        text = "".join(rng.choices("aBéßΣς.,'!?;:-_[]{}`~^19²<|> \n\tñü’“…\u0301İ", k=rng.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_samples_differ_by_key_and_decode_exactly(spark):
    texts = [*TEXTS, *["incomprehensibilities of understanding"] * 40]
    rows = sample_pieces(docs(spark, texts), read_model(), sharpness=0.5).orderBy("doc_id").collect()
    assert all(r["lossless"] for r in rows)
    assert [len(r["pieces"]) for r in rows[:2]] == [0, 0]
    assert len({tuple(r["pieces"]) for r in rows[len(TEXTS) :]}) > 5
    again = sample_pieces(docs(spark, texts).repartition(3), read_model(), sharpness=0.5).orderBy("doc_id").collect()
    assert again == rows


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 1000)], "domain string, lang string, tokens long")
    got = {(r["domain"], r["lang"]): r["budget"] for r in leaf_budgets(leaves, ["domain", "lang"], 400.0, {}, 1).collect()}
    assert got == {("a", "x"): 10.0, ("a", "y"): 190.0, ("b", "x"): 100.0, ("b", None): 100.0}
    got = {(r["domain"], r["lang"]): r["budget"] for r in leaf_budgets(leaves, ["domain", "lang"], 2500.0, {}, 1).collect()}
    assert got == {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "x"): 745.0, ("b", None): 745.0}
    # A node that is left out holds back nothing: its family's budget goes to the others.
    got = {(r["domain"], r["lang"]): r["budget"] for r in leaf_budgets(leaves, ["domain", "lang"], 1500.0, {("a", "y"): 0.0}, 1).collect()}
    assert got == {("a", "x"): 10.0, ("b", "x"): 745.0, ("b", None): 745.0}


def test_leaves_fill_their_budget_from_epochs(spark):
    rows = [(i, "big" if i % 10 else None, 5) for i in range(5_000)] + [(9_999, "none", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n_tokens int")
    got = mix_sources(df, levels=["source"], targets={}, budget=9_000, max_epochs=3).collect()
    used = {s: sum(r["copies"] * r["n_tokens"] for r in got if r["source"] == s) for s in ("big", None)}
    assert len(got) == 5_001 and used == {None: 4_500, "big": 4_500}
    assert {r["copies"] for r in got if r["source"] is None} == {1, 2}
    assert mix_sources(df.limit(0), levels=["source"]).count() == 0


def segmentations(lattice, text):
    """Every way to write a text in pieces, with its weight."""
    if not text:
        return {(): 1.0}
    found = {}
    for n in range(1, len(text) + 1):
        at = lattice._find(lattice._rolling(code_points(text[:n]))[0])[1]
        for weight, piece in [(np.exp(lattice.weights[i]), int(lattice.ids[i])) for i in at]:
            for rest, w in segmentations(lattice, text[n:]).items():
                found[(piece, *rest)] = weight * w
    return found


def test_samples_follow_the_weights_of_all_segmentations(monkeypatch):
    lattice, word, n = PieceLattice(read_model(), 0.3), " there", 20_000
    want = segmentations(lattice, word)
    total = sum(want.values())
    for long_word in (piece_sampling.LONG_WORD, 0):  # all words at once, and one by one
        monkeypatch.setattr(piece_sampling, "LONG_WORD", long_word)
        ids, sizes = lattice.sample([word[1:]] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919))
        seen = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(sizes)[:-1]))
        assert set(seen) <= set(want)
        assert all(abs(seen[s] / n - w / total) < 0.015 for s, w in want.items())


def test_groups_and_long_words_decode_exactly(monkeypatch):
    lattice, rng = PieceLattice(read_model(), 1.0), random.Random(4)
    texts = ["".join(rng.choices("abcdeé😀日 \n", k=5_000)), "".join(rng.choices("thean日😀", k=250_000)), "", "x" * 600 + " y " + "x" * 600]
    seeds = np.arange(4, dtype=np.uint64)
    whole = lattice.sample(texts[:1], seeds[:1])[0]
    monkeypatch.setattr(piece_sampling, "GROUP_CHARS", 700)
    assert lattice.sample(texts[:1], seeds[:1])[0].tolist() == whole.tolist()
    ids, sizes = lattice.sample(texts, seeds)
    assert [lattice.decode(x) for x in np.split(ids, np.cumsum(sizes)[:-1])] == texts
