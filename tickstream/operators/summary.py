"""Market summary: latest window, volatility thresholds and alerts, directions, movers.

The alert threshold is the exact, linearly interpolated 0.9 quantile of volatility across
the symbols of one window (``percentile``, which equals pandas ``quantile`` and DuckDB
``quantile_cont``). It is computed as a window aggregate partitioned by ``window_start``:
one shuffle, and each group holds one row per symbol of that window, bounded by the
number of watched symbols rather than by the data volume. Missing volatility counts as 0.0
and the test is strict, so a lone symbol or a tie at the top flags nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.prices import direction, nan_to_null, zero_if_missing
from tickstream.operators.windows import HOURLY_PROFILE, metrics_cte_sql
from tickstream.operators.windows import METRICS_VIEW_SQL as _MM
from tickstream.schemas import SUMMARY_COLUMNS, SUMMARY_HISTORY_COLUMNS
from tickstream.spread import gather

ALERT_QUANTILE = 0.9
# Volatilities within this relative distance of the threshold count as equal to it: such
# differences come from the order of floating-point sums, not from prices, and would
# otherwise break ties at the threshold arbitrarily.
ALERT_RTOL = 1e-12


def above_threshold(vol, threshold):
    """Strictly above the threshold, equal values (up to rounding noise) excluded."""
    return vol > threshold + F.lit(ALERT_RTOL) * F.abs(threshold)


def latest_window(metrics: DataFrame) -> DataFrame:
    """Rows at the greatest ``window_start`` over all symbols.

    A symbol without a row in that window is absent. The greatest start is a one-row
    aggregate, broadcast into a semi join; no value reaches the Spark driver.
    """
    # Both branches carry the same NULL filter, so Spark computes the metrics once and
    # reuses that exchange for the maximum.
    dated = metrics.where(F.col("window_start").isNotNull())
    latest = dated.agg(F.max("window_start").alias("window_start"))
    return dated.join(F.broadcast(latest), "window_start", "left_semi").select(*metrics.columns)


def latest_per_symbol(metrics: DataFrame) -> DataFrame:
    """Each ticker's own most recent metrics row, values unchanged."""
    cols = [c for c in metrics.columns if c != "ticker"]
    agg = metrics.groupBy("ticker").agg(F.max_by(F.struct(*cols), F.col("window_start")).alias("_row"))
    return agg.select(*[F.col("_row." + c).alias(c) if c != "ticker" else F.col("ticker") for c in metrics.columns])


def summary_history(metrics: DataFrame, quantile: float = ALERT_QUANTILE) -> DataFrame:
    """The market summary of every window: threshold, strict alert and direction per row.

    Columns: ``ticker, window_start, avg_price, price_pct_change, price_volatility,
    threshold, volatility_alert, direction``.
    """
    vol = zero_if_missing("price_volatility")
    per_window = Window.partitionBy("window_start")
    scored = gather(metrics, "window_start").select(
        "ticker",
        "window_start",
        "avg_price",
        "price_pct_change",
        vol.alias("price_volatility"),
        F.percentile(vol, F.lit(quantile)).over(per_window).alias("threshold"),
    )
    return scored.select(
        *SUMMARY_HISTORY_COLUMNS[:6],
        above_threshold(F.col("price_volatility"), F.col("threshold")).cast("int").alias("volatility_alert"),
        direction("price_pct_change").alias("direction"),
    )


def movers_order() -> list:
    """Biggest rise first, missing (NULL or NaN) changes last, ties by ticker."""
    return [F.desc_nulls_last(nan_to_null("price_pct_change")), F.asc("ticker")]


def market_summary(metrics: DataFrame, quantile: float = ALERT_QUANTILE) -> DataFrame:
    """Summary of the latest window, ordered as movers."""
    return summary_history(latest_window(metrics), quantile).select(*SUMMARY_COLUMNS).orderBy(*movers_order())


def volatility_threshold(metrics: DataFrame, quantile: float = ALERT_QUANTILE) -> DataFrame:
    """One row for the latest window: ``window_start, symbols, threshold``; none if empty."""
    latest = latest_window(metrics)
    return latest.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.percentile(zero_if_missing("price_volatility"), F.lit(quantile)).alias("threshold"),
    )


def volatility_alerts(metrics: DataFrame, quantile: float = ALERT_QUANTILE) -> DataFrame:
    """Latest-window rows with their threshold and strict 0/1 alert."""
    return summary_history(latest_window(metrics), quantile).select(
        "ticker", "window_start", "price_volatility", "threshold", "volatility_alert"
    )


def direction_flags(metrics: DataFrame) -> DataFrame:
    """Every metrics row labelled 'up', 'down', 'flat' or NULL from its change."""
    return metrics.select("ticker", "window_start", "price_pct_change", direction("price_pct_change").alias("direction"))


def _ranked(metrics: DataFrame) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy(*movers_order())
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))


def movers_ranking(metrics: DataFrame) -> DataFrame:
    """Latest-window symbols ranked 1..n by change, biggest rise first, NULLs last."""
    ranked = _ranked(latest_window(metrics))
    return ranked.select("rank", "ticker", "window_start", "avg_price", "price_pct_change").orderBy("rank")


def top_movers_per_window(metrics: DataFrame, k: int = 3) -> DataFrame:
    """For every window start, the ``k`` biggest risers, ranked.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so only ``k`` rows per window and task cross the network.
    """
    ranked = _ranked(metrics.select("window_start", "ticker", "avg_price", "price_pct_change"))
    return ranked.where(F.col("rank") <= k).select("window_start", "rank", "ticker", "price_pct_change")


def alert_events(history: DataFrame) -> DataFrame:
    """Every alert in history with its window's threshold."""
    return history.where(F.col("volatility_alert") == 1).select(
        "ticker", "window_start", "price_volatility", "threshold", "avg_price"
    )


def alert_counts(history: DataFrame) -> DataFrame:
    """Per ticker: windows, alerts, rises and falls over the whole history."""
    return history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("volatility_alert") == 1).alias("alerts"),
        F.count_if(F.col("direction") == "up").alias("ups"),
        F.count_if(F.col("direction") == "down").alias("downs"),
    )


def approx_volatility_threshold(
    metrics: DataFrame, quantile: float = ALERT_QUANTILE, accuracy: int = 10_000
) -> DataFrame:
    """Approximate per-window quantile for very many symbols per window.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches
    map-side; its rank error is at most ``n / accuracy`` and it returns an observed value.
    """
    return metrics.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.percentile_approx(zero_if_missing("price_volatility"), quantile, accuracy).alias("threshold_approx"),
    )


# DuckDB statements of the summary family over view ``ticks``, built on the metrics
# relation ``mm``: the per-window quantile is ``quantile_cont`` (linear interpolation).

_HISTORY_CTE = _MM + """, s AS (
  SELECT ticker, window_start, avg_price, price_pct_change,
         coalesce(CASE WHEN isnan(price_volatility) THEN NULL ELSE price_volatility END, 0.0) AS price_volatility
  FROM mm
), h AS (
  SELECT s.*, quantile_cont(price_volatility, 0.9) OVER (PARTITION BY window_start) AS threshold FROM s
), hist AS (
  SELECT ticker, window_start, avg_price, price_pct_change, price_volatility, threshold,
         CAST(price_volatility > threshold + 1e-12 * abs(threshold) AS INTEGER) AS volatility_alert,
         CASE WHEN price_pct_change > 0 THEN 'up' WHEN price_pct_change < 0 THEN 'down'
              WHEN price_pct_change = 0 THEN 'flat' END AS direction
  FROM h
)
"""
_LATEST = "(SELECT max(window_start) FROM mm)"

LATEST_WINDOW_SQL = _MM + f"SELECT * FROM mm WHERE window_start = {_LATEST}"
LATEST_PER_SYMBOL_SQL = _MM + """
SELECT window_start, window_end, ticker, avg_price, price_volatility, price_pct_change
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC) AS rn FROM mm) WHERE rn = 1
"""
SUMMARY_HISTORY_SQL = _HISTORY_CTE + "SELECT * FROM hist"
MARKET_SUMMARY_SQL = _MM + """, s AS (
  SELECT ticker, window_start, avg_price, price_pct_change,
         coalesce(CASE WHEN isnan(price_volatility) THEN NULL ELSE price_volatility END, 0.0) AS price_volatility
  FROM mm WHERE window_start = (SELECT max(window_start) FROM mm)
), h AS (SELECT s.*, quantile_cont(price_volatility, 0.9) OVER () AS threshold FROM s)
SELECT ticker, window_start, avg_price, price_pct_change, price_volatility,
       CAST(price_volatility > threshold + 1e-12 * abs(threshold) AS INTEGER) AS volatility_alert,
       CASE WHEN price_pct_change > 0 THEN 'up' WHEN price_pct_change < 0 THEN 'down'
            WHEN price_pct_change = 0 THEN 'flat' END AS direction
FROM h ORDER BY price_pct_change DESC NULLS LAST, ticker
"""
VOLATILITY_THRESHOLD_SQL = _MM + f"""
SELECT window_start, count(*) AS symbols,
       quantile_cont(coalesce(CASE WHEN isnan(price_volatility) THEN NULL ELSE price_volatility END, 0.0), 0.9) AS threshold
FROM mm WHERE window_start = {_LATEST} GROUP BY window_start
"""
VOLATILITY_ALERTS_SQL = _HISTORY_CTE + f"""
SELECT ticker, window_start, price_volatility, threshold, volatility_alert
FROM hist WHERE window_start = (SELECT max(window_start) FROM hist)
"""
DIRECTION_FLAGS_SQL = _HISTORY_CTE + "SELECT ticker, window_start, price_pct_change, direction FROM hist"
MOVERS_RANKING_SQL = _MM + f"""
SELECT CAST(row_number() OVER (ORDER BY price_pct_change DESC NULLS LAST, ticker) AS INTEGER) AS rank,
       ticker, window_start, avg_price, price_pct_change
FROM mm WHERE window_start = {_LATEST}
"""
TOP_MOVERS_PER_WINDOW_SQL = _MM + """
SELECT window_start, rank, ticker, price_pct_change FROM (
  SELECT window_start, ticker, price_pct_change,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY price_pct_change DESC NULLS LAST, ticker) AS INTEGER) AS rank
  FROM mm) WHERE rank <= 3
"""
ALERT_EVENTS_SQL = _HISTORY_CTE + """
SELECT ticker, window_start, price_volatility, threshold, avg_price FROM hist WHERE volatility_alert = 1
"""
ALERT_COUNTS_SQL = _HISTORY_CTE + """
SELECT ticker, count(*) AS windows, count(*) FILTER (WHERE volatility_alert = 1) AS alerts,
       count(*) FILTER (WHERE direction = 'up') AS ups, count(*) FILTER (WHERE direction = 'down') AS downs
FROM hist GROUP BY ticker
"""

# The same summary over the hourly profile (5-hour windows sliding by 1 hour).
MARKET_SUMMARY_HOURLY_SQL = MARKET_SUMMARY_SQL.replace(
    _MM,
    metrics_cte_sql(HOURLY_PROFILE)
    + """, mm AS (
  SELECT to_timestamp(ws // 1000000) AS window_start,
         to_timestamp((ws + 18000000000) // 1000000) AS window_end,
         ticker, avg_price, price_volatility, price_pct_change
  FROM m
)
""",
)
