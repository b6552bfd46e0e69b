"""Quality profiles, gaps and stale runs, checked against brute force across bucket edges."""

from __future__ import annotations

import random
from datetime import timedelta

from helpers import at, rows_by, ticks
from tickstream.operators import quality as Q
from tickstream.schemas import TICK_SCHEMA


def tick_rows(spark, rows):
    """(ticker, time, bar_start text, close) rows."""
    return spark.createDataFrame([(s, t, b, c, c, c, c, 0, 0.0, 0.0) for s, t, b, c in rows], TICK_SCHEMA)


def sample(seed=5, n=400):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        t = at(8, 0) + timedelta(seconds=rng.randrange(4 * 3600))
        out.append((rng.choice(["HOT", "HOT", "HOT", "x"]), t, rng.choice(["b1", "b2", None]), rng.choice([1.0, None])))
    out += out[:20]  # exact repeats
    return out


def test_poll_gaps_brute_force(spark):
    rows = sample()
    df = tick_rows(spark, rows)
    got = {(r["ticker"], r["gap_start"], r["gap_end"]) for r in Q.poll_gaps(df, timedelta(minutes=2)).collect()}
    want = set()
    for sym in {r[0] for r in rows}:
        times = sorted({r[1] for r in rows if r[0] == sym})
        for a, b in zip(times, times[1:]):
            if b - a > timedelta(minutes=2):
                want.add((sym, a.replace(tzinfo=None), b.replace(tzinfo=None)))
    assert got == want and want


def test_stale_runs_brute_force(spark):
    rows = sample(9, 600)
    df = tick_rows(spark, rows)
    got = {(r["ticker"], r["bar_start"], r["run_start"], r["run_end"], r["polls"])
           for r in Q.stale_bar_runs(df, timedelta(minutes=13)).collect()}
    want = set()
    for sym in {r[0] for r in rows}:
        pairs = sorted({(r[1], r[2]) for r in rows if r[0] == sym and r[2] is not None})
        run = []
        for p in pairs + [(None, None)]:
            if run and p[1] == run[-1][1]:
                run.append(p)
                continue
            if len(run) >= 2:
                want.add((sym, run[0][1], run[0][0].replace(tzinfo=None), run[-1][0].replace(tzinfo=None), len(run)))
            run = [p]
    assert got == want and want


def test_tick_quality_report(spark):
    rows = [("A", at(10, 0), "b", float("nan")), ("A", at(10, 0), "b", float("nan")), ("A", at(10, 1), "b", 0.0),
            ("A", None, "b", None)]
    r = rows_by(Q.tick_quality_report(tick_rows(spark, rows)), "ticker")[("A",)]
    assert (r["rows"], r["nan_close"], r["zero_close"], r["null_close"], r["repeated_rows"]) == (4, 2, 1, 1, 1)
    assert r["first_poll"] == at(10, 0).replace(tzinfo=None)


def test_ingest_rate_and_hourly_symbols(spark):
    rows = [("A", at(10, 0, 5), "b", 1.0), ("A", at(10, 0, 50), "b", 1.0), ("B", at(10, 0, 59), "b", 1.0),
            ("A", at(11, 3), "b", 1.0), ("A", None, "b", 1.0)]
    df = tick_rows(spark, rows)
    rate = rows_by(Q.ingest_rate(df), "minute_start")
    assert rate[(at(10, 0).replace(tzinfo=None),)]["ticks"] == 3 and rate[(at(10, 0).replace(tzinfo=None),)]["symbols"] == 2
    hours = rows_by(Q.symbols_per_hour_approx(df), "hour_start")
    assert hours[(at(10, 0).replace(tzinfo=None),)]["symbols_approx"] == 2 and len(hours) == 2


def test_bar_times_and_lag(spark):
    rows = [("A", at(13, 31, 30), "2024-01-02 09:31:00-04:00", 1.0), ("A", at(13, 31), "junk", 1.0)]
    out = Q.tick_bar_times(tick_rows(spark, rows)).collect()
    assert out[0]["lag_seconds"] == 30.0 and out[1]["bar_time"] is None and out[1]["lag_seconds"] is None


def test_poll_latency_report(spark):
    # The helper's bar times name midnight, so a poll at 10:00:30 sees a bar of ten hours.
    df = ticks(spark, [("A", at(10, 0, 30), 1.0), ("A", at(10, 1, 30), 1.0), ("B", at(11, 0, 0), 1.0)])
    got = {r["ticker"]: r for r in Q.poll_latency_report(df).collect()}
    assert (got["A"]["ticks"], got["A"]["min_lag"], got["A"]["max_lag"], got["A"]["avg_lag"]) == (2, 36030.0, 36090.0, 36060.0)
    assert got["B"]["p50_lag"] == got["B"]["p90_lag"] == 39600.0
