"""Approximate answers stay within their stated error against exact computations."""

from __future__ import annotations

import os

from helpers import duck
from tickstream.plans import quality, summary


def test_symbols_per_hour_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["hour_start"]: (r["symbols_approx"], r["ticks"]) for r in quality.symbols_per_window_approx(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        "SELECT to_timestamp((epoch_us(stream_time) // 3600000000) * 3600) AS h, count(DISTINCT ticker), count(*) "
        "FROM ticks WHERE stream_time IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for h, n_sym, n_ticks in exact:
        approx, ticks = got[h.replace(tzinfo=None)]
        assert ticks == n_ticks
        assert abs(approx - n_sym) <= max(1, 0.05 * n_sym)


def test_approx_threshold_rank_error(spark, data_root):
    from tickstream.functions.prices import zero_if_missing
    from tickstream.plans.metrics import window_metrics

    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["window_start"]: (r["symbols"], r["threshold_approx"]) for r in summary.approx_volatility_threshold(spark, data_dir).collect()}
    rows = window_metrics(spark, data_dir).select("window_start", zero_if_missing("price_volatility").alias("v")).collect()
    by_window = {}
    for w, v in rows:
        by_window.setdefault(w, []).append(v)
    assert got.keys() == by_window.keys()
    for w, vols in by_window.items():
        n, th = got[w]
        assert n == len(vols) and th in vols
        below = sum(v < th for v in vols)
        at_or_below = sum(v <= th for v in vols)
        assert below <= 0.9 * n + 0.01 * n and at_or_below >= 0.9 * n - 0.01 * n
