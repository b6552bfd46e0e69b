"""Alerting jobs over the usable ticks: what alerts are worth, spikes, and shifts of the price level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import alerts, shifts
from tickstream.operators.curation import usable_ticks
from tickstream.operators.summary import summary_history
from tickstream.operators.windows import window_metrics, window_stats
from tickstream.session import new_work_dir
from tickstream.sources.store import keep_table, read_or_empty, upsert
from tickstream.sources.tables import read_ticks


def alert_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far prices moved 5, 15 and 60 minutes after volatility alerts, and without one."""
    return alerts.alert_follow_up(summary_history(window_metrics(usable_ticks(read_ticks(spark, data_dir)))))


def volatility_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows more volatile than their symbol usually is, per hour.

    Hourly volatility summaries are stored by day and read back for the thresholds.
    """
    store = new_work_dir(spark, "volatility") + "/hours"
    metrics = keep_table(window_metrics(usable_ticks(read_ticks(spark, data_dir))), "spike-metrics")
    upsert(alerts.summarise_volatility(metrics), store, alerts.VOLATILITY_STORE_SCHEMA, ["ticker", "hour_start"], "day_start")
    summaries = read_or_empty(spark, store, alerts.VOLATILITY_STORE_SCHEMA)
    return alerts.volatility_spikes(metrics, alerts.past_thresholds(summaries))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rises and falls that build up from changes too small for a volatility alert."""
    return shifts.level_shifts(window_stats(usable_ticks(read_ticks(spark, data_dir))))
