"""Market-summary jobs: latest window, thresholds, alerts, movers and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tickstream.functions.times import micros
from tickstream.operators import summary, windows
from tickstream.operators.windows import DEFAULT_PROFILE, HOURLY_PROFILE, WindowProfile
from tickstream.plans.metrics import window_metrics
from tickstream.sources.tables import read_ticks


def latest_window_metrics(
    spark: SparkSession, data_dir: str, profile: WindowProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Metrics rows of the latest window start, reading only the ticks that window needs.

    With sliding windows (length at least two slides) the latest window start is the
    slide-aligned start holding the newest tick: that window and its predecessor both
    contain the newest tick. Its metrics depend only on ticks in
    ``[start - slide, start + length)``, a range the Parquet scan can skip to. Tumbling
    windows take the general path.
    """
    if profile.slots < 2:
        return summary.latest_window(windows.window_metrics(read_ticks(spark, data_dir), profile))
    raw = read_ticks(spark, data_dir)
    newest = raw.agg(F.unix_micros(F.max("stream_time")).alias("us")).first()["us"]
    ticks = read_ticks(spark, data_dir)
    if newest is None:
        return windows.window_metrics(ticks.limit(0), profile)
    step, length = micros(profile.slide), micros(profile.length)
    start = newest - newest % step
    recent = ticks.where(
        (F.col("stream_time") >= F.timestamp_micros(F.lit(start - step)))
        & (F.col("stream_time") < F.timestamp_micros(F.lit(start + length)))
    )
    return windows.window_metrics(recent, profile).where(F.col("window_start") == F.timestamp_micros(F.lit(start)))


def latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics rows of the latest window start over all symbols."""
    return latest_window_metrics(spark, data_dir)


def latest_metrics_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's own latest metrics row."""
    return summary.latest_per_symbol(window_metrics(spark, data_dir))


def volatility_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.9-quantile volatility threshold of the latest window."""
    return summary.volatility_threshold(latest_window_metrics(spark, data_dir))


def volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-window symbols flagged when strictly above the threshold."""
    return summary.volatility_alerts(latest_window_metrics(spark, data_dir))


def direction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metrics row labelled up, down or flat."""
    return summary.direction_flags(window_metrics(spark, data_dir))


def movers_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-window symbols ranked by change."""
    return summary.movers_ranking(latest_window_metrics(spark, data_dir))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market summary of the latest window."""
    return summary.market_summary(latest_window_metrics(spark, data_dir))


def market_summary_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market summary of the latest window of the hourly profile."""
    return summary.market_summary(latest_window_metrics(spark, data_dir, HOURLY_PROFILE))


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market summary of every window in history."""
    return summary.summary_history(window_metrics(spark, data_dir))


def alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every volatility alert in history."""
    return summary.alert_events(summary_history(spark, data_dir))


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol counts of windows, alerts, rises and falls."""
    return summary.alert_counts(summary_history(spark, data_dir))


def top_movers_per_window(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k biggest risers of every window."""
    return summary.top_movers_per_window(window_metrics(spark, data_dir), k)


def approx_volatility_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-window volatility threshold for very many symbols."""
    return summary.approx_volatility_threshold(window_metrics(spark, data_dir))

