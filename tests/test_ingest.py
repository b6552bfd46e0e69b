"""Ingest: bar versions, as-of snapshot, poll stamping and symbol bookkeeping."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from helpers import at, bars, rows_by, ticks
from tickstream.functions.times import local_offset_text, parse_offset_time
from tickstream.operators import ingest as I
from tickstream.schemas import WATCHLIST_SCHEMA
from tickstream.session import sql_conf


def test_asof_snapshot_case(spark):
    b = bars(spark, [("^DJI", at(10, 0), 100.0, at(10, 0, 5)), ("^DJI", at(10, 1), 101.0, at(10, 1, 5)),
                     ("^DJI", at(10, 4), 104.0, at(10, 4, 5))])
    snap = I.asof_snapshot(b, at(10, 0), at(10, 6))
    got = [r["close_price"] for r in snap.orderBy("poll_time").collect()]
    assert got == [100.0, 101.0, 101.0, 101.0, 104.0, 104.0]
    short = I.asof_snapshot(b, at(10, 0), at(10, 6), lookback=timedelta(minutes=2))
    times = [r["poll_time"].strftime("%H:%M") for r in short.orderBy("poll_time").collect()]
    assert times == ["10:00", "10:01", "10:02", "10:04", "10:05"]


def test_asof_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = [("S" + str(rng.randrange(3)), at(9, rng.randrange(60)), float(i), at(11, 0)) for i in range(60)]
    b = bars(spark, rows)
    start, end, back = at(9, 0), at(10, 30), timedelta(minutes=7)
    got = {(r["symbol"], r["poll_time"]): r["bar_start"] for r in I.asof_snapshot(b, start, end, lookback=back).collect()}
    want = {}
    for k in range(90):
        p = start + timedelta(minutes=k)
        for sym in {r[0] for r in rows}:
            cands = [r[1] for r in rows if r[0] == sym and p - back < r[1] <= p]
            if cands:
                want[(sym, p.replace(tzinfo=None))] = max(cands).replace(tzinfo=None)
    assert got == want


def test_latest_version_wins(spark):
    b = bars(spark, [("A", at(10, 0), 1.0, at(10, 1)), ("A", at(10, 0), 2.0, at(10, 5)), ("A", at(10, 0), 2.0, at(10, 5))])
    v = I.latest_bar_versions(b).collect()
    assert len(v) == 1 and v[0]["close_price"] == 2.0
    assert I.latest_bar(b).collect()[0]["fetched_at"] == at(10, 5).replace(tzinfo=None)


def test_poll_stamps_local_time_and_skips(spark):
    b = bars(spark, [("^DJI", at(13, 31), float("nan"), at(13, 32)), ("0001.XT", at(1, 0), 5.0, at(1, 1))])
    w = spark.createDataFrame(
        [("^DJI", None, "NWX", "America/New_York", "USD"), ("0001.XT", None, "TKX", "Asia/Tokyo", "JPY"),
         ("NONE", None, "LDX", "Europe/London", "GBP")],
        WATCHLIST_SCHEMA,
    )
    got, skipped = I.poll_once(b, w, at(15, 0))
    rows = rows_by(got, "ticker")
    assert rows[("DJI",)]["bar_start"] == "2024-01-02 08:31:00-05:00"
    assert rows[("DJI",)]["close_price"] is None
    assert rows[("0001.XT",)]["bar_start"] == "2024-01-02 10:00:00+09:00"
    assert [r["symbol"] for r in skipped.collect()] == ["NONE"]


def test_offset_text_round_trip(spark):
    df = spark.createDataFrame([(datetime(2025, 6, 6, 13, 31, tzinfo=timezone.utc),)], "t timestamp")
    text = df.select(local_offset_text("t", "Asia/Kolkata").alias("s")).collect()[0]["s"]
    assert text == "2025-06-06 19:01:00+05:30"
    back = spark.createDataFrame([(text,), ("2025-06-06 19:01:00",), (None,)], "s string")
    vals = [r[0] for r in back.select(parse_offset_time("s")).collect()]
    assert vals[0] == datetime(2025, 6, 6, 13, 31) and vals[1] is None and vals[2] is None


def test_symbol_sets(spark):
    b = bars(spark, [("^A", at(10, 0), 1.0, at(10, 1)), ("^A", at(10, 1), None, at(10, 2)), ("B", at(10, 0), 1.0, at(10, 1))])
    w = spark.createDataFrame([("^A", "x", "NWX", "UTC", "USD"), ("C", "y", "NWX", "UTC", "USD")], WATCHLIST_SCHEMA)
    assert I.watchlist_filter(b, w).count() == 2
    assert [r["symbol"] for r in I.missing_symbols(b, w).collect()] == ["C"]
    assert rows_by(I.unlisted_symbols(b, w), "symbol") == {("B",): {"symbol": "B", "bar_rows": 1}}
    t = ticks(spark, [("A", at(10, 0), 1.0), ("^A", at(10, 1), 1.0)])
    spell = rows_by(I.symbol_spellings(w, b, t), "raw_symbol")
    assert spell[("^A",)]["symbol"] == "A" and spell[("C",)]["symbol"] == "C" and len(spell) == 4


def test_dedup_keeps_the_ticks_of_an_hour_together(spark):
    rows = [("A", at(10, m, s), float(m)) for m in range(60) for s in (5, 5, 35)] + [("A", None, 1.0)] * 2
    kept = I.exact_dedup(ticks(spark, rows))
    assert kept.count() == 121 and kept.columns == ticks(spark, []).columns
    parts = kept.where("stream_time is not null").select(F.spark_partition_id()).distinct()
    with sql_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert parts.count() == 1


def test_dedup_and_nan_cleaning(spark):
    t = ticks(spark, [("A", at(10, 0), float("nan")), ("A", at(10, 0), float("nan")), ("A", at(10, 0), None)])
    assert I.exact_dedup(t).count() == 2
    cleaned = I.nan_prices_to_null(t).collect()
    assert len(cleaned) == 3 and all(r["close_price"] is None for r in cleaned)


def test_latest_tick_ignores_landing_order(spark):
    t = ticks(spark, [("A", at(10, 5), 2.0), ("A", at(10, 0), 1.0), ("A", None, 9.0)])
    r = I.latest_tick(t).collect()
    assert len(r) == 1 and r[0]["close_price"] == 2.0


def test_local_wall_clock_to_instant(spark):
    from tickstream.functions.times import COMPACT_LABEL, local_to_instant, wall_clock_text

    from tickstream.session import sql_conf

    df = spark.createDataFrame([("2025-06-06 09:31:00.250",), ("2025-01-06 09:31:00",)], "s string")
    for session_zone in ("UTC", "Asia/Kolkata"):
        with sql_conf(spark, {"spark.sql.session.timeZone": session_zone}):
            out = df.select(
                F.unix_micros(local_to_instant(df["s"].cast("timestamp_ntz"), "America/New_York")).alias("us")
            ).collect()
        assert out[0]["us"] == int(datetime(2025, 6, 6, 13, 31, 0, 250000, tzinfo=timezone.utc).timestamp() * 1e6)
        assert out[1]["us"] == int(datetime(2025, 1, 6, 14, 31, tzinfo=timezone.utc).timestamp() * 1e6)
    label = spark.createDataFrame([(datetime(2025, 6, 6, 13, 31, 5, tzinfo=timezone.utc),)], "t timestamp")
    assert label.select(wall_clock_text("t", "UTC", COMPACT_LABEL)).collect()[0][0] == "20250606_133105"
