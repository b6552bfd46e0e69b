"""The flagship metrics and the summary against a direct, row-by-row Python computation
over small generated inputs that include NULL and NaN prices, repeats and caret symbols."""

from __future__ import annotations

import math
import statistics
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import close, rows_by, ticks
from tickstream.operators import summary as S
from tickstream.operators import windows as W

BASE = datetime(2024, 1, 2, 10, 0, tzinfo=timezone.utc)
MIN = timedelta(minutes=1)

row = st.tuples(
    st.sampled_from(["A", "^A", "b"]),
    st.integers(min_value=0, max_value=20 * 60 - 1),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.25, 7.5, 100.0, 18342.57])),
)


def brute_metrics(rows):
    """Window metrics straight from the definition, in plain Python."""
    groups = {}
    for sym, sec, price in rows:
        t = BASE + timedelta(seconds=sec)
        slot = t.replace(second=0)
        for k in range(5):
            groups.setdefault((sym, slot - k * MIN), []).append(price)
    out = {}
    for (sym, start), prices in groups.items():
        prev = groups.get((sym, start - MIN))
        if prev is None:
            continue
        vals = [p for p in prices if p is not None and not math.isnan(p)]
        pvals = [p for p in prev if p is not None and not math.isnan(p)]
        avg = sum(vals) / len(vals) if vals else None
        pavg = sum(pvals) / len(pvals) if pvals else None
        vol = statistics.stdev(vals) if len(vals) >= 2 else 0.0
        pct = None if avg is None or pavg is None or pavg == 0 else (avg - pavg) / pavg * 100
        out[(sym, start.replace(tzinfo=None))] = (avg, vol, pct)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_metrics_match_definition(spark, rows):
    data = [(s, BASE + timedelta(seconds=sec), p) for s, sec, p in rows]
    got = rows_by(W.window_metrics(ticks(spark, data)), "ticker", "window_start")
    want = brute_metrics(rows)
    assert got.keys() == want.keys()
    for k, (avg, vol, pct) in want.items():
        r = got[k]
        assert close(r["avg_price"], avg) and close(r["price_volatility"], vol, 1e-7)
        if pct is None:
            assert r["price_pct_change"] is None
        else:
            assert close(r["price_pct_change"], pct, 1e-7)


def quantile(values, q):
    v = sorted(values)
    h = q * (len(v) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_summary_history_matches_definition(spark, rows):
    data = [(s, BASE + timedelta(seconds=sec), p) for s, sec, p in rows]
    hist = rows_by(S.summary_history(W.window_metrics(ticks(spark, data))), "ticker", "window_start")
    want = brute_metrics(rows)
    by_window = {}
    for (sym, start), (_, vol, _) in want.items():
        by_window.setdefault(start, []).append(vol)
    for (sym, start), (avg, vol, pct) in want.items():
        r = hist[(sym, start)]
        th = quantile(by_window[start], 0.9)
        assert close(r["threshold"], th, 1e-7)
        assert r["volatility_alert"] == (1 if vol > th + 1e-12 * abs(th) else 0)
        expected_dir = None if pct is None else ("up" if pct > 0 else "down" if pct < 0 else "flat")
        assert r["direction"] == expected_dir
