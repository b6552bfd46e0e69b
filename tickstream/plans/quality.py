"""Data-quality and coverage jobs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import floor_time
from tickstream.operators import curation, ingest, quality
from tickstream.operators.asof import price_errors
from tickstream.sources.tables import read_bars, read_ticks, read_watchlist


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol profile of landed ticks."""
    return quality.tick_quality_report(read_ticks(spark, data_dir))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol profile of provider bars."""
    return quality.bar_quality_report(read_bars(spark, data_dir))


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks and distinct symbols per UTC minute."""
    return quality.ingest_rate(read_ticks(spark, data_dir))


def symbols_per_window_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols per UTC hour."""
    return quality.symbols_per_hour_approx(read_ticks(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars, ticks and poll range per watched symbol."""
    return quality.watchlist_coverage(
        read_watchlist(spark, data_dir), read_bars(spark, data_dir), read_ticks(spark, data_dir)
    )


def poll_gaps(spark: SparkSession, data_dir: str, threshold: timedelta = timedelta(minutes=2)) -> DataFrame:
    """Pauses in each symbol's polling longer than the threshold."""
    return quality.poll_gaps(read_ticks(spark, data_dir), threshold)


def poll_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar age at poll time per symbol and hour: the provider's delay."""
    return quality.poll_latency_report(read_ticks(spark, data_dir))


def stale_bar_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of polls that kept seeing the same bar."""
    return quality.stale_bar_runs(read_ticks(spark, data_dir))


def tick_bar_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick's bar time as a UTC instant and its age at the poll."""
    return quality.tick_bar_times(read_ticks(spark, data_dir))


def replay_vs_landed(spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=7)) -> DataFrame:
    """Minutes whose landed ticks disagree with a replay of the poller over the provider's bars."""
    ticks, minute = read_ticks(spark, data_dir), timedelta(minutes=1)
    times = F.floor(F.unix_micros(floor_time("stream_time", minute)) / 1_000_000)
    first, last = ticks.agg(F.min(times), F.max(times)).first()
    start, end = (datetime.fromtimestamp(t or 0, timezone.utc) for t in (first, last))
    replayed = ingest.replay_ticks(read_bars(spark, data_dir), read_watchlist(spark, data_dir), start, end + minute, minute, lookback)
    return curation.audit_ticks(ticks, replayed)


def poll_price_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far polled prices were from the final close of the newest bar at that instant."""
    ticks = curation.curate_ticks(read_ticks(spark, data_dir)).where("problem is null")
    return price_errors(ticks, read_bars(spark, data_dir))
