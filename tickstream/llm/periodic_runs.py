"""Periodic runs of words: stretches in which the same few words come again and again.

A run with period q repeats its first q words, whole or in part, for at least ``min_periods``
periods, so each of its words occurs that often. Words that are rarer within a segment can't
belong to a run and split the segment, again and again until every word left is frequent
enough. Only the segments that survive are scanned for words that recur at a fixed lag.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.corpus import text_slices
from tickstream.llm.shipping import ship_package

WORD = re.compile(r"[^ \t-\r]+")
RUN_SCHEMA = "doc_id long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def surviving_segments(words: list, min_length: int, min_periods: int) -> list[tuple[int, int]]:
    """``start, end`` of the segments that hold each of their words at least ``min_periods`` times."""
    kept, segments = [], [(0, len(words))]
    while segments:
        start, end = segments.pop()
        if end - start < min_length:
            continue
        rare = {word for word, n in Counter(words[start:end]).items() if n < min_periods}
        if not rare:
            kept.append((start, end))
            continue
        for i in range(start, end):
            if words[i] in rare:
                if i - start >= min_length:
                    segments.append((start, i))
                start = i + 1
        segments.append((start, end))
    return kept


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays of one length are equal."""
    done, step = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return len(a)


def scan_lags(ids: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """All runs of one segment as ``start, length, period``.

    At lag q a run repeats whole blocks of up to q words. Blocks are compared by name at every
    block's distance only, so all lags together take about n log n comparisons.
    """
    n, size, names = len(ids), 1, ids
    runs: dict[tuple[int, int], int] = {}
    period, stop = np.zeros(n, np.int64), np.zeros(n, np.int64)  # of a run known at each word
    for lag in range(1, n // min_periods + 1):
        if 2 * size <= lag:
            pairs = names[:-size] * (int(names.max()) + 1) + names[size:]
            names, size = np.unique(pairs, return_inverse=True)[1], 2 * size
        hits = np.flatnonzero(names[: n - lag - size + 1 : size] == names[lag::size]) * size
        # A run of period p repeats at every multiple of p, too.
        known = period[hits]
        hits = hits[(known == 0) | (lag % np.maximum(known, 1) != 0) | (hits + lag + size > stop[hits])]
        end = -1
        for hit in hits.tolist():
            if hit < end:
                continue
            end = hit + _agreeing(ids[hit : n - lag], ids[hit + lag :])
            start = hit - _agreeing(ids[:hit][::-1], ids[lag : hit + lag][::-1])
            length = end + lag - start
            if length >= max(min_length, min_periods * lag) and (start, length) not in runs:
                runs[start, length] = lag
                period[start : start + length], stop[start : start + length] = lag, start + length
    return [(start, length, lag) for (start, length), lag in runs.items()]


def find_runs(words: list[str], min_length: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """Every run of ``words`` as ``start, length, period``, by start and then period.

    The period is the smallest one; the run can't be extended on either side; it is at least
    ``min_length`` words and ``min_periods`` periods long.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3")
    runs = []
    for start, end in surviving_segments(words, min_length, min_periods):
        numbers: dict[str, int] = {}
        ids = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]], np.int64)
        runs += [(start + at, length, period) for at, length, period in scan_lags(ids, min_length, min_periods)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that a run repeats: each run keeps its first period."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def document_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``, whatever else its columns hold.

    ``runs`` has the ``start, length, period`` of each run in words, numbered from 0;
    ``collapsed`` is the text without the repetitions, its words joined by one blank. Words are
    separated by ASCII white space. A NULL or empty text has no runs and collapses to an empty
    one. Repeated rows and NULL ids are kept as they are.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for first, texts in text_slices(pdf["text"].tolist()):
                rows = []
                for text in texts:
                    words = WORD.findall(text)
                    runs = find_runs(words, min_length, min_periods)
                    rows.append((*([run[i] for run in runs] for i in range(3)), " ".join(collapse(words, runs))))
                found = pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])
                found.insert(0, "doc_id", pdf["doc_id"].iloc[first : first + len(texts)].to_numpy())
                yield found

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scan, RUN_SCHEMA)
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select("doc_id", runs.alias("runs"), "collapsed")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line on each document of ``document_runs``: its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. Without a run
    its four columns are NULL.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = found.select("doc_id", "runs", "collapsed", longest.alias("longest"), lines.alias("lines"))
    length, period = F.col("longest.length"), -F.col("longest.short")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
