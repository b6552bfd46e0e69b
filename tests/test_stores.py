"""Landing store, metrics store and keyed upserts."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import at, rows_by
from tickstream.operators.windows import window_metrics
from tickstream.schemas import TICK_SCHEMA
from tickstream.sources.landing import land_ticks, read_landed_ticks
from tickstream.sources.store import read_metrics, read_metrics_or_empty, upsert_metrics, write_metrics

# Symbols that look like numbers or carry a caret must come back as the same text.
ODD_SYMBOLS = ["12345", "0000001.XS", "^ABCDE", "AB CD"]


def odd_ticks(spark):
    rows = [(s, at(10, m), "2024-01-02 10:00:00+00:00", float(m), None, float("nan"), 1.0 * m, None, 0.0, None)
            for s in ODD_SYMBOLS for m in range(3)]
    return spark.createDataFrame(rows + rows[:2], TICK_SCHEMA)


def test_landing_round_trip(spark, tmp_store):
    df = odd_ticks(spark)
    land_ticks(df, tmp_store + "/t")
    back = read_landed_ticks(spark, tmp_store + "/t")
    assert back.schema == TICK_SCHEMA
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_metrics_store_keeps_symbol_text(spark, tmp_store):
    m = window_metrics(odd_ticks(spark))
    write_metrics(m, tmp_store + "/m")
    back = read_metrics(spark, tmp_store + "/m")
    assert {r["ticker"] for r in back.collect()} == set(ODD_SYMBOLS)
    assert back.count() == m.count()
    assert read_metrics_or_empty(spark, tmp_store + "/missing").count() == 0


def test_metrics_upsert_replaces_by_key(spark, tmp_store):
    df = odd_ticks(spark)
    first = window_metrics(df.where("close_price < 1"))
    upsert_metrics(first, tmp_store + "/u")
    full = window_metrics(df)
    upsert_metrics(full, tmp_store + "/u")
    upsert_metrics(full, tmp_store + "/u")
    got = rows_by(read_metrics(spark, tmp_store + "/u"), "ticker", "window_start")
    want = rows_by(full, "ticker", "window_start")
    assert got.keys() == want.keys()


def test_refreshed_metrics_need_no_folder_per_symbol(spark, tmp_store):
    import os

    df = odd_ticks(spark)
    full = window_metrics(df)
    upsert_metrics(full, tmp_store + "/hours")
    folders = {n for n in os.listdir(tmp_store + "/hours") if "=" in n}
    assert folders == {"window_hour=2024010209", "window_hour=2024010210"}
    # A store that was appended to by symbol keeps its layout.
    write_metrics(window_metrics(df.where("close_price < 1")), tmp_store + "/symbols")
    upsert_metrics(full, tmp_store + "/symbols")
    assert all(n.startswith("ticker=") for n in os.listdir(tmp_store + "/symbols") if "=" in n)
    for store in ("hours", "symbols"):
        assert sorted(map(repr, read_metrics(spark, f"{tmp_store}/{store}").collect())) == sorted(map(repr, full.collect()))


def test_both_layouts_are_read_together(spark, tmp_store):
    rows = odd_ticks(spark).where("ticker is not null")
    land_ticks(rows, tmp_store + "/mixed")
    rows.withColumn("folder", F.col("ticker")).write.mode("append").partitionBy("folder").parquet(tmp_store + "/mixed")
    got = read_landed_ticks(spark, tmp_store + "/mixed")
    assert sorted(map(repr, got.collect())) == sorted(2 * [repr(r) for r in rows.collect()])
