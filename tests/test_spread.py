"""Shuffles get more parts for more rows, whatever the session's number is."""

from __future__ import annotations

import re
from datetime import timedelta

from helpers import at, ticks
from tickstream import spread
from tickstream.operators import alerts
from tickstream.operators import windows as W
from tickstream.operators.ingest import exact_dedup
from tickstream.operators.summary import summary_history


def stored_ticks(spark, path, n=60):
    """Ticks of three symbols in a file whose folder has a name that URLs escape."""
    ticks(spark, [(s, at(10 + m // 60, m % 60, 30), float(m)) for s in ("A", "^B", "C") for m in range(n)]).write.parquet(path)
    return spark.read.parquet(path)


def test_window_parts_follow_the_rows(spark, tmp_store, monkeypatch):
    stored = stored_ticks(spark, tmp_store + "/some %ticks")
    assert spread.source_rows(stored.where("ticker = 'A'")) == 180
    few = W.window_stats(stored)
    monkeypatch.setattr(spread, "ROWS_PER_PART", 5)
    many = W.window_stats(stored)
    assert many.rdd.getNumPartitions() == 36 > few.rdd.getNumPartitions()
    assert sorted(map(repr, many.collect())) == sorted(map(repr, few.collect()))


def test_repeats_are_found_in_parts_that_follow_the_rows(spark, tmp_store, monkeypatch):
    stored = stored_ticks(spark, tmp_store + "/t")
    monkeypatch.setattr(spread, "ROWS_PER_PART", 5)
    once = exact_dedup(stored.unionByName(stored))
    assert once.count() == 180 and once.rdd.getNumPartitions() == 36


def test_summary_parts_follow_the_rows(spark, tmp_store, monkeypatch):
    metrics = W.window_metrics(stored_ticks(spark, tmp_store + "/t"))
    monkeypatch.setattr(spread, "ROWS_PER_PART", 5)
    assert summary_history(metrics).rdd.getNumPartitions() == 36


def test_moves_after_alerts_cross_midnight_and_are_gathered_by_day(spark):
    starts = [at(23, 50) + timedelta(minutes=m) for m in range(20)]
    history = spark.createDataFrame([("A", t, 100.0 + m, int(m == 5)) for m, t in enumerate(starts)], "ticker string, window_start timestamp, avg_price double, volatility_alert int")
    moves = alerts.alert_follow_up(history)
    got = {r["horizon_minutes"]: r for r in moves.collect()}
    assert [(h, got[h]["alerts"], got[h]["others"]) for h in (5, 15, 60)] == [(5, 1, 14), (15, 0, 5), (60, 0, 0)]
    assert abs(got[5]["alert_move"] - 500 / 105) < 1e-9
    plan = moves._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(ticker#\d+, day#\d+", plan) and not re.search(r"hashpartitioning\([^)]*\bat#", plan)
