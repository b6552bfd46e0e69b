"""Alerts judged by a symbol's own past, shifts of a price level, and filled pauses, on small tables."""

from __future__ import annotations

import random
from datetime import timedelta

from helpers import at, rows_by
from tickstream.operators.alerts import past_thresholds, summarise_volatility, volatility_spikes
from tickstream.operators.ingest import replay_ticks
from tickstream.operators.shifts import level_shifts


def test_thresholds_keep_their_rank_over_any_past(spark):
    rng = random.Random(8)
    rows = [(t, at(0, 0) + timedelta(minutes=m), rng.expovariate(1) * (1 + m // 60)) for t in ("A", None) for m in range(0, 2400) if m // 60 != 30]
    metrics = spark.createDataFrame(rows, "ticker string, window_start timestamp, price_volatility double")
    for past in (24, 5):
        got = rows_by(volatility_spikes(metrics, past_thresholds(summarise_volatility(metrics), past)), "ticker", "hour_start")
        assert len(got) == 78
        for (ticker, hour), r in got.items():
            of = [(t.replace(tzinfo=None), v) for name, t, v in rows if name == ticker]
            own = [v for t, v in of if hour <= t < hour + timedelta(hours=1)]
            before = [v for t, v in of if hour - timedelta(hours=past) <= t < hour]
            n, threshold = len(before), r["threshold"]
            assert (r["windows"], r["past_windows"]) == (len(own), n)
            if not n:
                assert threshold is None and r["spikes"] is None
                continue
            assert sum(v < threshold for v in before) <= 0.91 * n + 1 and sum(v <= threshold for v in before) >= 0.89 * n - 1
            assert r["spikes"] == sum(v > threshold for v in own)


def test_small_changes_add_up_to_a_shift(spark):
    # Each step of A is 0.125 %, 0.105 % after the allowance: the tenth takes the score past 1.
    steps = [("A", i, 100 * 1.00125**i) for i in range(13)] + [("B", i, 100.0 + i % 2 / 100) for i in range(50)]
    steps += [(None, 0, 100.0), (None, 40, 97.0), ("C", 0, None), ("C", 1, 5.0)]
    stats = spark.createDataFrame([(t, at(9, i), p) for t, i, p in steps], "ticker string, window_start timestamp, avg_price double")
    found = rows_by(level_shifts(stats), "ticker")
    assert {k: (r["direction"], r["since"].minute, r["window_start"].minute, round(r["score"], 6)) for k, r in found.items()} == {
        ("A",): ("up", 1, 10, 1.05), (None,): ("down", 40, 40, 2.98),
    }
    assert level_shifts(stats.limit(0)).count() == 0
