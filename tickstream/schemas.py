"""Explicit schemas for every table the engine reads or writes.

Reading with a declared schema (never an inferred one) keeps partition values such as
``0000001.XS`` or ``12345`` as text, lets empty folders be read, and makes the streaming
file source possible at all.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed ticks: one row per symbol per poll.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("stream_time", T.TimestampType()),
        T.StructField("bar_start", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)
TICK_COLUMNS = TICK_SCHEMA.fieldNames()
TICK_PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "dividends", "stock_splits"]

# Provider bar history: one row per symbol per traded minute per fetch.
BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_start", T.TimestampType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
BAR_COLUMNS = BAR_SCHEMA.fieldNames()

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

# Window metrics, unique on (ticker, window_start).
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("price_volatility", T.DoubleType()),
        T.StructField("price_pct_change", T.DoubleType()),
    ]
)
METRICS_COLUMNS = METRICS_SCHEMA.fieldNames()

# Market summary of one window, in display order.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("price_pct_change", T.DoubleType()),
        T.StructField("price_volatility", T.DoubleType()),
        T.StructField("volatility_alert", T.IntegerType()),
        T.StructField("direction", T.StringType()),
    ]
)
SUMMARY_COLUMNS = SUMMARY_SCHEMA.fieldNames()

# Summary of every window, with the window's alert threshold.
SUMMARY_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("price_pct_change", T.DoubleType()),
        T.StructField("price_volatility", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("volatility_alert", T.IntegerType()),
        T.StructField("direction", T.StringType()),
    ]
)
SUMMARY_HISTORY_COLUMNS = SUMMARY_HISTORY_SCHEMA.fieldNames()

# Daily price record of a symbol, by local trading day.
RECAP_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("bars", T.LongType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("pct_change", T.DoubleType()),
    ]
)
