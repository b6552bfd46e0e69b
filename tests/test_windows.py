"""Window statistics and metrics: hand-checked cases, edge cases and properties."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from helpers import at, close, rows_by, ticks
from tickstream.operators import windows as W


def test_ramp(spark):
    # Six ticks a minute apart from 10:00:30, closes 100..110 in steps of 2.
    df = ticks(spark, [("DJI", at(10, m, 30), 100.0 + 2 * m) for m in range(6)])
    got = rows_by(W.window_metrics(df), "window_start")
    expected = {
        (9, 57): (101, 1.414214, 1.000000),
        (9, 58): (102, 2.000000, 0.990099),
        (9, 59): (103, 2.581989, 0.980392),
        (10, 0): (104, 3.162278, 0.970874),
        (10, 1): (106, 3.162278, 1.923077),
        (10, 2): (107, 2.581989, 0.943396),
        (10, 3): (108, 2.000000, 0.934579),
        (10, 4): (109, 1.414214, 0.925926),
        (10, 5): (110, 0.000000, 0.917431),
    }
    assert len(got) == 9  # 09:56 has no predecessor
    for (hh, mm), (avg, vol, pct) in expected.items():
        r = got[(at(hh, mm).replace(tzinfo=None),)]
        assert close(r["avg_price"], avg)
        assert abs(r["price_volatility"] - vol) < 1e-6
        assert abs(r["price_pct_change"] - pct) < 1e-6
        assert (r["window_end"] - r["window_start"]).total_seconds() == 300


def test_gap_drops_first_window_after_it(spark):
    df = ticks(spark, [("DJI", at(10, 0, 30), 100.0), ("DJI", at(10, 10, 30), 200.0)])
    got = rows_by(W.window_metrics(df), "window_start")
    starts = sorted(k[0].strftime("%H:%M") for k in got)
    assert starts == ["09:57", "09:58", "09:59", "10:00", "10:07", "10:08", "10:09", "10:10"]
    assert all(r["price_pct_change"] == 0.0 for r in got.values())


def test_tick_on_window_boundary(spark):
    df = ticks(spark, [("DJI", at(10, 5, 0), 100.0)])
    starts = sorted(r["window_start"].strftime("%H:%M") for r in W.window_metrics(df).collect())
    assert starts == ["10:02", "10:03", "10:04", "10:05"]


def test_zero_previous_mean_gives_null_change(spark):
    df = ticks(spark, [("DJI", at(10, 0, 30), 0.0), ("DJI", at(10, 1, 30), 10.0)])
    got = rows_by(W.window_metrics(df), "window_start")
    r = got[(at(9, 57).replace(tzinfo=None),)]
    assert r["avg_price"] == 5.0 and r["price_pct_change"] is None


def test_null_and_nan_prices(spark):
    df = ticks(spark, [("DJI", at(10, 0, 30), None), ("IXIC", at(10, 0, 30), float("nan"))])
    rows = W.window_metrics(df).collect()
    assert len(rows) == 8
    for r in rows:
        assert r["avg_price"] is None and r["price_volatility"] == 0.0 and r["price_pct_change"] is None


def test_exact_repeats_count(spark):
    df = ticks(spark, [("DJI", at(10, 0, 30), 100.0), ("DJI", at(10, 0, 30), 100.0), ("DJI", at(10, 0, 40), 130.0)])
    assert {r["avg_price"] for r in W.window_metrics(df).collect()} == {110.0}


def test_flat_prices_are_exactly_flat(spark):
    # A closed market repeats one bar at uneven rates: every change must be exactly 0.
    rows = [("ZQX", at(10, m, s), 18342.57) for m in range(30) for s in range(0, 60, 7 + m % 5)]
    stats = W.window_metrics(ticks(spark, rows)).collect()
    assert stats and all(r["price_pct_change"] == 0.0 and r["price_volatility"] == 0.0 for r in stats)


def test_window_stats_counts_every_row(spark):
    df = ticks(spark, [("A", at(10, 0, 1), 1.0), ("A", at(10, 0, 2), None), ("a", at(10, 0, 3), 3.0)])
    got = rows_by(W.window_stats(df), "ticker", "window_start")
    assert len(got) == 10  # two tickers (case matters) x five windows
    assert {r["tick_count"] for k, r in got.items() if k[0] == "A"} == {2}


def test_tumbling_and_hourly_profiles(spark):
    df = ticks(spark, [("A", at(10, 2), 1.0), ("A", at(10, 7), 2.0), ("A", at(10, 13), 4.0)])
    tumbling = rows_by(W.window_metrics(df, W.TUMBLING_PROFILE), "window_start")
    assert sorted(k[0].strftime("%H:%M") for k in tumbling) == ["10:05", "10:10"]
    assert close(tumbling[(at(10, 10).replace(tzinfo=None),)]["price_pct_change"], 100.0)
    hourly = rows_by(W.window_metrics(df, W.HOURLY_PROFILE), "window_start")
    # 5-hour windows holding 10:xx start at 06:00..10:00; 06:00 has no predecessor.
    assert sorted(k[0].hour for k in hourly) == [7, 8, 9, 10]


def test_hourly_profile_rows(spark):
    df = ticks(spark, [("A", at(10, 2), 1.0), ("A", at(11, 7), 3.0)])
    got = rows_by(W.window_metrics(df, W.HOURLY_PROFILE), "window_start")
    assert sorted(k[0].hour for k in got) == [7, 8, 9, 10, 11]


def test_fused_step_equals_explicit_join(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["A", "B", "^A"]), at(10, rng.randrange(40), rng.randrange(60)), rng.choice([None, 1.0, 2.5, 100.0]))
            for _ in range(300)]
    df = ticks(spark, rows)
    fused = rows_by(W.window_metrics(df), "ticker", "window_start")
    joined = rows_by(W.previous_window_step(W.window_stats(df).drop("tick_count")), "ticker", "window_start")
    assert fused.keys() == joined.keys()
    for k in fused:
        for c in ("avg_price", "price_volatility", "price_pct_change"):
            assert close(fused[k][c], joined[k][c]), (k, c)


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_scale_properties(spark, seed):
    rng = random.Random(seed)
    rows = [("S", at(9, rng.randrange(60), rng.randrange(60)), round(rng.uniform(10, 20), 2)) for _ in range(120)]
    base = rows_by(W.window_metrics(ticks(spark, rows)), "window_start")
    shuffled = rows[:]
    rng.shuffle(shuffled)
    again = rows_by(W.window_metrics(ticks(spark, shuffled)), "window_start")
    scaled = rows_by(W.window_metrics(ticks(spark, [(s, t, c * 3.0) for s, t, c in rows])), "window_start")
    assert base.keys() == again.keys() == scaled.keys()
    for k in base:
        assert close(base[k]["avg_price"], again[k]["avg_price"])
        assert close(base[k]["avg_price"] * 3.0, scaled[k]["avg_price"])
        assert close(base[k]["price_volatility"] * 3.0, scaled[k]["price_volatility"], 1e-7)
        assert close(base[k]["price_pct_change"], scaled[k]["price_pct_change"], 1e-7)


def test_ticks_are_gathered_before_they_are_copied_into_windows(spark, capsys):
    rows = [("A", at(9, 50) + timedelta(minutes=m, seconds=30), float(m % 7)) for m in range(130)]
    metrics = W.window_metrics(ticks(spark, rows))
    # Windows around the full hours are whole: each has its row once.
    starts = [r["window_start"] for r in metrics.orderBy("window_start").collect()]
    assert len(starts) == 133 and all(b - a == timedelta(minutes=1) for a, b in zip(starts, starts[1:]))
    metrics.explain()
    plan = capsys.readouterr().out
    # One exchange, below the copies and all of their sums.
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_clean_ticks_merges_carets_and_repeats(spark):
    df = ticks(spark, [("^A", at(10, 0, 30), 1.0), ("A", at(10, 0, 30), 1.0), ("A", at(10, 1, 30), 3.0)])
    cleaned = W.clean_ticks(df)
    assert cleaned.count() == 2
    got = rows_by(W.window_metrics(cleaned), "ticker", "window_start")
    assert {k[0] for k in got} == {"A"}


def test_null_ticker_is_its_own_group(spark):
    df = ticks(spark, [(None, at(10, 0, 30), 1.0), (None, at(10, 1, 30), 3.0), ("A", at(10, 0, 30), 5.0)])
    fused = rows_by(W.window_metrics(df), "ticker", "window_start")
    joined = rows_by(W.previous_window_step(W.window_stats(df).drop("tick_count")), "ticker", "window_start")
    assert fused.keys() == joined.keys()
    assert {k[0] for k in fused} == {None, "A"}


@pytest.mark.parametrize("scale", [1e-20, 1e-6, 1.0, 1e20])
def test_prices_of_any_size(spark, scale):
    df = ticks(spark, [("A", at(10, m, 30), scale * (m + 1)) for m in range(8)])
    for r in W.window_metrics(df).where("window_start = timestamp'2024-01-02 10:01:00'").collect():
        assert close(r["avg_price"] / scale, 4.0) and close(r["price_pct_change"], 100 / 3)
