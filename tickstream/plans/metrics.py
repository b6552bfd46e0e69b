"""Window-metrics jobs over the landed ticks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickstream.functions.times import parse_offset_time
from tickstream.operators import views, windows
from tickstream.sources.tables import read_ticks


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick count, mean and deviation per ticker and 5-minute window sliding by 1 minute."""
    return windows.window_stats(read_ticks(spark, data_dir))


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship metrics: 5-minute windows sliding by 1 minute, change against the
    window one minute earlier."""
    return windows.window_metrics(read_ticks(spark, data_dir))


def window_metrics_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics with 5-hour windows sliding by 1 hour."""
    return windows.window_metrics(read_ticks(spark, data_dir), windows.HOURLY_PROFILE)


def window_metrics_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics with tumbling 5-minute windows, change against the adjacent earlier window."""
    return windows.window_metrics(read_ticks(spark, data_dir), windows.TUMBLING_PROFILE)


def window_metrics_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics with market time as event time: the bar's own start, parsed from its text."""
    ticks = read_ticks(spark, data_dir).withColumn("bar_time", parse_offset_time("bar_start"))
    return windows.window_metrics(ticks, time_col="bar_time")


def window_metrics_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics after removing carets from tickers and counting exact repeats once."""
    return windows.window_metrics(windows.clean_ticks(read_ticks(spark, data_dir)))


def metrics_display_time(spark: SparkSession, data_dir: str, zone: str = "Asia/Riyadh") -> DataFrame:
    """Metrics with window bounds as wall-clock text in a display zone."""
    return views.metrics_display_time(window_metrics(spark, data_dir), zone)


def metrics_for_symbols(
    spark: SparkSession,
    data_dir: str,
    symbols: list | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Metrics of chosen symbols and window-start range, for one chart.

    The symbol filter reaches the Parquet scan; the range prunes ticks to those the
    requested windows and their predecessors can hold.
    """
    wanted = symbols if symbols is not None else ["ZQX"]
    ticks = views.ticks_for_window_range(read_ticks(spark, data_dir), start, end)
    return views.metrics_for_symbols(windows.window_metrics(ticks), wanted, start, end)
