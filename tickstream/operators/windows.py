"""Sliding-window statistics and the flagship window metrics.

A tick belongs to every window ``[s, s + length)`` whose start ``s`` lies on an
epoch-aligned multiple of ``slide``; with the default profile (5 minutes sliding by 1
minute) that is five windows. Per (ticker, window) the metrics are the mean close, its
sample standard deviation (0.0 below two prices) and the percent change of the mean
against the window one slide earlier. A window without an existing predecessor (the first
window of a ticker, or the first after a gap) gives no row.

Batch plan: one aggregation. Ticks are first gathered by ticker and hour of their windows,
as a tick takes far less room than the sums of the windows it falls into. Each is expanded into ``k + 1`` window slots
(``k = length / slide``), flagged as lying in the slot's own window and/or in the window
one slide earlier. A single hash aggregate keyed by (ticker, window start) then yields
the window's mean and deviation *and* the previous window's mean, so there is exactly one
shuffle, and no self-join or per-ticker sort. A ticker holding a third of all ticks still
spreads over the hours of its history. Long windows hold many ticks, so these are summed up
where they are read instead, and their sums are shuffled.

Streaming plan (see ``tickstream.streaming``): the same numbers from two chained
event-time window aggregations, which Spark can finalize and evict under a watermark.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickstream.functions.prices import exact_mean, exact_price, nan_to_null, pct_change, sample_std
from tickstream.functions.times import micros
from tickstream.spread import parts_for


@dataclass(frozen=True)
class WindowProfile:
    """Window length, slide and the streaming watermark delay."""

    length: timedelta = timedelta(minutes=5)
    slide: timedelta = timedelta(minutes=1)
    delay: timedelta = timedelta(minutes=15)

    def __post_init__(self) -> None:
        if micros(self.slide) <= 0 or micros(self.length) % micros(self.slide) != 0:
            raise ValueError("window length must be a positive multiple of the slide")

    @property
    def slots(self) -> int:
        """Windows each tick belongs to: ``length / slide``."""
        return micros(self.length) // micros(self.slide)


DEFAULT_PROFILE = WindowProfile()
HOURLY_PROFILE = WindowProfile(timedelta(hours=5), timedelta(hours=1), timedelta(hours=15))
TUMBLING_PROFILE = WindowProfile(timedelta(minutes=5), timedelta(minutes=5), timedelta(minutes=15))


# Ticks are gathered by blocks of window starts of this length; longer windows are summed up first.
BLOCK = timedelta(hours=1)


def _slot_base(time_col: Column, slide_us: int) -> Column:
    """Epoch microseconds of the slide-aligned slot holding ``time_col``."""
    us = F.unix_micros(time_col)
    return us - F.pmod(us, F.lit(slide_us))


def _prepared(ticks: DataFrame, time_col: str, symbol_col: str, price_col: str) -> DataFrame:
    """Only the three columns the metrics need, NaN prices as NULL, undated ticks dropped."""
    return ticks.where(F.col(time_col).isNotNull()).select(
        F.col(symbol_col).alias("ticker"),
        F.col(time_col).alias("_t"),
        nan_to_null(price_col).alias("_price"),
    )


def _by_window(t: DataFrame, profile: WindowProfile, first: int) -> GroupedData:
    """Prepared ticks grouped by ``ticker`` and window start ``_ws``.

    A tick has a row for each slot offset ``_o`` from ``first`` on: it joins the window that
    starts ``_o`` slides before its own slot.
    """
    step, block = micros(profile.slide), micros(BLOCK)
    t = t.select("ticker", "_price", _slot_base(F.col("_t"), step).alias("_base"))
    start = F.col("_base") - F.col("_o") * F.lit(step)
    offsets = F.explode(F.array(*[F.lit(i) for i in range(first, profile.slots)])).alias("_o")
    exact = exact_price("_price").alias("_exact")
    if micros(profile.length) > block:
        return t.select("*", exact).select("*", offsets).groupBy("ticker", start.alias("_ws"))

    def block_of(ws: Column) -> Column:
        return F.floor(ws / F.lit(block)).cast("long")

    # The starts of a tick's windows span at most one block's length, so they lie in one or two blocks.
    ends = [block_of(F.col("_base") - F.lit(o * step)) for o in (first, profile.slots - 1)]
    # A fixed number of parts: Spark would merge them by their size before the ticks are copied.
    gathered = t.select("*", F.explode(F.array_distinct(F.array(*ends))).alias("_block")).repartition(parts_for(t), "ticker", "_block")
    placed = gathered.select("*", exact).select("*", offsets).withColumn("_ws", start)
    return placed.where(block_of(F.col("_ws")) == F.col("_block")).groupBy("ticker", "_block", "_ws")


def window_stats(
    ticks: DataFrame,
    profile: WindowProfile = DEFAULT_PROFILE,
    time_col: str = "stream_time",
    symbol_col: str = "ticker",
    price_col: str = "close_price",
) -> DataFrame:
    """Per (ticker, window): tick count, mean close and sample deviation, before the
    previous-window step.

    Columns: ``window_start, window_end, ticker, tick_count, avg_price, price_volatility``.
    """
    length = micros(profile.length)
    agg = _by_window(_prepared(ticks, time_col, symbol_col, price_col), profile, first=0).agg(
        F.count(F.lit(1)).alias("tick_count"),
        exact_mean("_price", "_exact").alias("avg_price"),
        sample_std("_price").alias("price_volatility"),
    )
    return agg.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(length)).alias("window_end"),
        "ticker",
        "tick_count",
        "avg_price",
        "price_volatility",
    )


def window_metrics(
    ticks: DataFrame,
    profile: WindowProfile = DEFAULT_PROFILE,
    time_col: str = "stream_time",
    symbol_col: str = "ticker",
    price_col: str = "close_price",
) -> DataFrame:
    """Flagship metrics: mean, volatility and percent change against the previous window.

    Columns: ``window_start, window_end, ticker, avg_price, price_volatility,
    price_pct_change``; unique on (ticker, window_start).
    """
    length, k = micros(profile.length), profile.slots
    t = _prepared(ticks, time_col, symbol_col, price_col)
    # Slot offset o: the tick lies in window (base - o * slide) when 0 <= o <= k - 1, and
    # in that window's predecessor when -1 <= o <= k - 2.
    in_cur = F.col("_o") >= 0
    in_prev = F.col("_o") <= k - 2
    agg = (
        _by_window(t, profile, first=-1)
        .agg(
            F.count_if(in_cur).alias("_n"),
            exact_mean(F.when(in_cur, F.col("_price")), F.when(in_cur, F.col("_exact"))).alias("avg_price"),
            sample_std(F.when(in_cur, F.col("_price"))).alias("price_volatility"),
            F.count_if(in_prev).alias("_n_prev"),
            exact_mean(F.when(in_prev, F.col("_price")), F.when(in_prev, F.col("_exact"))).alias("_prev_avg"),
        )
        .where((F.col("_n") > 0) & (F.col("_n_prev") > 0))
    )
    return agg.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(length)).alias("window_end"),
        "ticker",
        "avg_price",
        "price_volatility",
        pct_change("avg_price", "_prev_avg").alias("price_pct_change"),
    )


def previous_window_step(stats: DataFrame, profile: WindowProfile = DEFAULT_PROFILE) -> DataFrame:
    """Metrics from precomputed window stats by an explicit join with the window one slide
    earlier (inner: rows without a predecessor are dropped).

    ``window_metrics`` fuses this step into its aggregation; this form serves callers that
    already hold window stats, such as a stored stats table.
    """
    cur = stats.alias("cur")
    prev = stats.select(
        "ticker",
        (F.col("window_start") + F.lit(profile.slide)).alias("_next_start"),
        F.col("avg_price").alias("_prev_avg"),
    ).alias("prev")
    joined = cur.join(
        prev,
        F.col("cur.ticker").eqNullSafe(F.col("prev.ticker")) & (F.col("cur.window_start") == F.col("prev._next_start")),
        "inner",
    )
    return joined.select(
        F.col("cur.window_start").alias("window_start"),
        F.col("cur.window_end").alias("window_end"),
        F.col("cur.ticker").alias("ticker"),
        F.col("cur.avg_price").alias("avg_price"),
        F.col("cur.price_volatility").alias("price_volatility"),
        pct_change(F.col("cur.avg_price"), F.col("prev._prev_avg")).alias("price_pct_change"),
    )


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Basic tick cleaning: carets removed from tickers, then exact repeats kept once.

    Repeats are compared on all ten columns after the ticker change (NULL equals NULL,
    NaN equals NaN). NaN prices stay NaN here; the metrics treat them as missing.
    """
    from tickstream.functions.symbols import normalize_symbol
    from tickstream.operators.ingest import exact_dedup

    return exact_dedup(ticks.withColumn("ticker", normalize_symbol("ticker")))


# DuckDB statement of the window metrics over view ``ticks``: expansion into windows,
# aggregation, and an inner self-join with the window one slide earlier.
_METRICS_SQL_TEMPLATE = """
WITH t AS (
  SELECT {symbol} AS ticker, epoch_us({time}) AS us,
         CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS price
  FROM {source} WHERE {time} IS NOT NULL
), w AS (
  SELECT ticker, (us - (us % {slide_us})) - o * {slide_us} AS ws, price
  FROM t, range(0, {slots}) r(o)
), g AS (
  SELECT ticker, ws, count(*) AS tick_count, CAST(avg(CAST(price AS DECIMAL(38,16))) AS DOUBLE) AS avg_price,
         coalesce(stddev_samp(price), 0.0) AS price_volatility
  FROM w GROUP BY ticker, ws
), m AS (
  SELECT c.ws, c.ticker, c.avg_price, c.price_volatility,
         (c.avg_price - p.avg_price) / nullif(p.avg_price, 0) * 100 AS price_pct_change
  FROM g c JOIN g p ON c.ticker IS NOT DISTINCT FROM p.ticker AND p.ws = c.ws - {slide_us}
)
"""

_METRICS_SELECT = """
SELECT to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + {length_us}) // 1000000) AS window_end,
       ticker, avg_price, price_volatility, price_pct_change
FROM m
"""


def metrics_cte_sql(
    profile: WindowProfile = DEFAULT_PROFILE,
    source: str = "ticks",
    time_expr: str = "stream_time",
    symbol_expr: str = "ticker",
) -> str:
    """``WITH`` clause defining ``g`` (window stats) and ``m`` (metrics) in DuckDB SQL."""
    return _METRICS_SQL_TEMPLATE.format(
        source=source,
        time=time_expr,
        symbol=symbol_expr,
        slide_us=micros(profile.slide),
        slots=profile.slots,
    )


WINDOW_METRICS_SQL = metrics_cte_sql() + _METRICS_SELECT.format(length_us=micros(DEFAULT_PROFILE.length))
WINDOW_METRICS_HOURLY_SQL = metrics_cte_sql(HOURLY_PROFILE) + _METRICS_SELECT.format(
    length_us=micros(HOURLY_PROFILE.length)
)
WINDOW_METRICS_TUMBLING_SQL = metrics_cte_sql(TUMBLING_PROFILE) + _METRICS_SELECT.format(
    length_us=micros(TUMBLING_PROFILE.length)
)
WINDOW_STATS_SQL = metrics_cte_sql() + """
SELECT to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 300000000) // 1000000) AS window_end,
       ticker, tick_count, avg_price, price_volatility
FROM g
"""
# Event time = the bar's own time, parsed from its local text with offset.
WINDOW_METRICS_BAR_TIME_SQL = metrics_cte_sql(
    source="(SELECT *, CASE WHEN regexp_full_match(bar_start, "
    "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}') "
    "THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS bar_time FROM ticks)",
    time_expr="bar_time",
) + _METRICS_SELECT.format(length_us=micros(DEFAULT_PROFILE.length))
# Carets removed, exact repeats (after that change) counted once.
WINDOW_METRICS_CLEAN_SQL = metrics_cte_sql(
    source="(SELECT DISTINCT replace(ticker, '^', '') AS ticker, stream_time, bar_start, open_price, "
    "high_price, low_price, close_price, volume, dividends, stock_splits FROM ticks)",
) + _METRICS_SELECT.format(length_us=micros(DEFAULT_PROFILE.length))

# The metrics as a named relation ``mm`` with timestamp columns, for statements built on it.
METRICS_VIEW_SQL = metrics_cte_sql() + """, mm AS (
  SELECT to_timestamp(ws // 1000000) AS window_start,
         to_timestamp((ws + 300000000) // 1000000) AS window_end,
         ticker, avg_price, price_volatility, price_pct_change
  FROM m
)
"""
