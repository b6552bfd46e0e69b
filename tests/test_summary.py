"""Market summary: threshold, strict alerts, directions, movers order, history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from helpers import at, close, rows_by
from tickstream.operators import summary as S
from tickstream.schemas import METRICS_SCHEMA


def metrics(spark, rows):
    """Metrics rows from (ticker, window_start, pct, volatility)."""
    data = [(w, w.replace(minute=w.minute + 5) if w.minute < 55 else w, t, 100.0, v, p) for t, w, p, v in rows]
    return spark.createDataFrame(data, METRICS_SCHEMA)


W5, W4 = at(10, 5), at(10, 4)
CASE = [
    ("DJI", W5, 0.5, 10.0),
    ("IXIC", W5, 1.5, 4.0),
    ("FTSE", W5, -0.2, 3.0),
    ("N225", W5, 0.0, 2.0),
    ("000001.SS", W5, None, 1.0),
    ("STALE", W4, 9.0, 99.0),
]


def test_summary_case(spark):
    out = S.market_summary(metrics(spark, CASE)).collect()
    assert [r["ticker"] for r in out] == ["IXIC", "DJI", "N225", "FTSE", "000001.SS"]
    assert [r["direction"] for r in out] == ["up", "up", "flat", "down", None]
    assert {r["ticker"] for r in out if r["volatility_alert"] == 1} == {"DJI"}
    th = S.volatility_threshold(metrics(spark, CASE)).collect()
    assert len(th) == 1 and close(th[0]["threshold"], 7.6) and th[0]["symbols"] == 5


def test_tie_at_top_and_lone_symbol_flag_nothing(spark):
    tied = [(t, w, p, 10.0 if t == "IXIC" else v) for t, w, p, v in CASE]
    assert sum(r["volatility_alert"] for r in S.market_summary(metrics(spark, tied)).collect()) == 0
    lone = [CASE[0]]
    assert [r["volatility_alert"] for r in S.market_summary(metrics(spark, lone)).collect()] == [0]


def test_empty_metrics_give_no_rows(spark):
    empty = spark.createDataFrame([], METRICS_SCHEMA)
    assert S.market_summary(empty).count() == 0
    assert S.volatility_threshold(empty).count() == 0
    assert S.movers_ranking(empty).count() == 0


def test_nan_and_null_volatility_count_as_zero(spark):
    rows = [("A", W5, 1.0, None), ("B", W5, float("nan"), float("nan")), ("C", W5, 2.0, 5.0)]
    out = rows_by(S.market_summary(metrics(spark, rows)), "ticker")
    assert out[("A",)]["price_volatility"] == 0.0 and out[("B",)]["price_volatility"] == 0.0
    assert out[("B",)]["direction"] is None
    order = [r["ticker"] for r in S.movers_ranking(metrics(spark, rows)).collect()]
    assert order == ["C", "A", "B"]  # NaN change ranks with the missing ones, last


def test_history_latest_window_matches_summary(spark):
    m = metrics(spark, CASE)
    hist = rows_by(S.summary_history(m).where(F.col("window_start") == W5.replace(tzinfo=None)), "ticker")
    summ = rows_by(S.market_summary(m), "ticker")
    assert hist.keys() == summ.keys()
    for k, r in summ.items():
        assert r["volatility_alert"] == hist[k]["volatility_alert"]


def test_top_movers_and_alert_counts(spark):
    m = metrics(spark, CASE)
    top = S.top_movers_per_window(m, 3).collect()
    by_window = {}
    for r in top:
        by_window.setdefault(r["window_start"], []).append((r["rank"], r["ticker"]))
    assert sorted(by_window[W5.replace(tzinfo=None)]) == [(1, "IXIC"), (2, "DJI"), (3, "N225")]
    assert by_window[W4.replace(tzinfo=None)] == [(1, "STALE")]
    counts = rows_by(S.alert_counts(S.summary_history(m)), "ticker")
    assert counts[("DJI",)]["alerts"] == 1 and counts[("FTSE",)]["downs"] == 1


def test_latest_per_symbol_keeps_stale_symbols(spark):
    out = rows_by(S.latest_per_symbol(metrics(spark, CASE)), "ticker")
    assert out[("STALE",)]["window_start"] == datetime(2024, 1, 2, 10, 4)
    assert len(out) == 6


def test_latest_window_fast_path_equals_general(spark, data_root):
    import os

    from tickstream.operators import windows
    from tickstream.plans.summary import latest_window_metrics
    from tickstream.sources.tables import read_ticks

    data_dir = os.path.join(data_root, "sf0.001")
    for profile in (windows.DEFAULT_PROFILE, windows.HOURLY_PROFILE, windows.TUMBLING_PROFILE):
        fast = rows_by(latest_window_metrics(spark, data_dir, profile), "ticker")
        general = rows_by(S.latest_window(windows.window_metrics(read_ticks(spark, data_dir), profile)), "ticker")
        assert fast.keys() == general.keys() and fast
        for k in fast:
            assert fast[k]["window_start"] == general[k]["window_start"]
            assert close(fast[k]["avg_price"], general[k]["avg_price"])
