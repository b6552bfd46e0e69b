"""Span search and rewriting against plain Python, with more spans than one block holds."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tickstream.llm.spans import BLOCK, apart_from, blank_spans, find_spans, replace_spans

TYPE = "array<struct<start:int,end:int,value:string>>"


def draw_spans(rng, length, n):
    starts = sorted(rng.randint(0, length - 1) for _ in range(n)) if length else []
    return sorted((a, min(length, a + rng.randint(1, 9)), "v") for a in starts)


def rewritten(text, spans, mark):
    out, position = [], 0
    for start, end, _ in spans:
        out.append(text[position:max(start, position)])
        out.append(mark(max(start, position), max(end, position), start >= position))
        position = max(position, end)
    return "".join(out) + text[position:]


def test_many_spans(spark):
    rng = random.Random(5)
    texts = [None, "", "7", *("".join(rng.choices("ab1é😀 ", k=k)) for k in (1, 50, 3_000, 3_000))]
    sizes = (0, 1, BLOCK, BLOCK + 1, 3 * BLOCK)
    rows = [(t, draw_spans(rng, len(t or ""), rng.choice(sizes)), draw_spans(rng, len(t or ""), n)) for t in texts for n in sizes]
    text, spans, others = F.col("text"), F.col("spans"), F.col("others")
    kinds = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("x").alias("kind")))
    df = spark.createDataFrame(rows, f"text string, spans {TYPE}, others {TYPE}")
    got = df.select(
        "*", find_spans(text, "[0-9]+").alias("found"), replace_spans(text, kinds).alias("replaced"), blank_spans(text, spans).alias("blanked"), apart_from(spans, others).alias("apart")
    ).collect()
    for row in got:
        plain = row["text"] or ""
        assert [tuple(s) for s in row["found"]] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", plain)]
        assert [tuple(s) for s in row["apart"]] == [tuple(s) for s in row["spans"] if not any(o["start"] < s["end"] and o["end"] > s["start"] for o in row["others"])]
        if row["text"] is not None:
            assert row["replaced"] == rewritten(plain, row["spans"], lambda a, b, first: "[X]" if first else "")
            assert row["blanked"] == rewritten(plain, row["spans"], lambda a, b, first: " " * (b - a))
