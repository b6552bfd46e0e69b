"""Data-quality profiles of ticks and bars, ingest rates, coverage, gaps and stale runs.

Sequence questions per symbol (gaps between polls, runs of the same bar) need rows in
time order. Ordering all of one symbol's rows in one task would put a hot symbol, which
may hold a third of all ticks, on a single executor. Instead rows are ordered within
(symbol, time bucket) partitions, and each bucket's boundary is stitched to the previous
non-empty bucket through a per-bucket summary, whose size is bounded by the time span
rather than by the row count. The per-row tables the stale-run job reads several times
(distinct pairs, flagged pairs) are written once to the session's checkpoint folder with
``checkpoint()``, which also cuts the lineage back to the scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.times import floor_time, parse_offset_time, seconds_between
from tickstream.schemas import BAR_COLUMNS, TICK_COLUMNS
from tickstream.session import checkpoint_root


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


DEFAULT_BUCKET = timedelta(minutes=1)


def _isnan(c: str):
    return F.coalesce(F.isnan(c), F.lit(False))


def tick_quality_report(ticks: DataFrame) -> DataFrame:
    """Per ticker: rows, NULL/NaN/zero closes, exact repeats, first and last poll.

    Copies are first collapsed into (row, multiplicity) pairs, partially aggregated
    map-side, so a large group of re-landed copies never meets in one task.
    """
    grouped = ticks.groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    return grouped.groupBy("ticker").agg(
        F.sum(c).alias("rows"),
        F.sum(F.when(F.col("close_price").isNull(), c).otherwise(0)).alias("null_close"),
        F.sum(F.when(_isnan("close_price"), c).otherwise(0)).alias("nan_close"),
        F.sum(F.when(F.col("close_price") == 0, c).otherwise(0)).alias("zero_close"),
        (F.sum(c) - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("stream_time").alias("first_poll"),
        F.max("stream_time").alias("last_poll"),
    )


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct bar minutes, revised bars, repeats, NULL/NaN closes, range."""
    grouped = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    per_bar = grouped.groupBy("symbol", "bar_start").agg(
        F.sum(c).alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("fetched_at").alias("_fetches"),
        F.sum(F.when(F.col("close_price").isNull(), c).otherwise(0)).alias("_null"),
        F.sum(F.when(_isnan("close_price"), c).otherwise(0)).alias("_nan"),
    )
    return per_bar.groupBy("symbol").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("_fetches") >= 2).alias("revised_bars"),
        (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
        F.sum("_null").alias("null_close"),
        F.sum("_nan").alias("nan_close"),
        F.min("bar_start").alias("first_bar"),
        F.max("bar_start").alias("last_bar"),
    )


def ingest_rate(ticks: DataFrame, every: timedelta = timedelta(minutes=1)) -> DataFrame:
    """Ticks and distinct symbols polled per UTC minute (minutes without ticks: no row)."""
    return (
        ticks.where(F.col("stream_time").isNotNull())
        .groupBy(floor_time("stream_time", every).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("ticks"), F.count_distinct("ticker").alias("symbols"))
    )


def symbols_per_hour_approx(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols and exact tick count per UTC hour (HyperLogLog++)."""
    return (
        ticks.where(F.col("stream_time").isNotNull())
        .groupBy(floor_time("stream_time", timedelta(hours=1)).alias("hour_start"))
        .agg(F.approx_count_distinct("ticker", rsd).alias("symbols_approx"), F.count(F.lit(1)).alias("ticks"))
    )


def watchlist_coverage(watchlist: DataFrame, bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per watched symbol: bar rows, tick rows (caret-free match) and first/last poll."""
    bar_counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_rows"))
    tick_stats = ticks.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("tick_rows"),
        F.min("stream_time").alias("first_tick"),
        F.max("stream_time").alias("last_tick"),
    )
    w = watchlist.select("symbol", F.translate("symbol", "^", "").alias("_ticker"))
    return (
        w.join(bar_counts, "symbol", "left")
        .join(tick_stats, F.col("_ticker") == F.col("ticker"), "left")
        .select(
            "symbol",
            F.coalesce("bar_rows", F.lit(0)).cast("long").alias("bar_rows"),
            F.coalesce("tick_rows", F.lit(0)).cast("long").alias("tick_rows"),
            "first_tick",
            "last_tick",
        )
    )


def tick_bar_times(ticks: DataFrame) -> DataFrame:
    """Each tick's bar time as a UTC instant and the bar's age at the poll, in seconds."""
    bar_time = parse_offset_time("bar_start")
    return ticks.select(
        "ticker",
        "stream_time",
        "bar_start",
        bar_time.alias("bar_time"),
        seconds_between(bar_time, F.col("stream_time")).alias("lag_seconds"),
    )


def poll_gaps(ticks: DataFrame, threshold: timedelta = timedelta(minutes=2)) -> DataFrame:
    """Pauses longer than ``threshold`` between consecutive distinct poll instants per ticker.

    A pause that long never fits into a time bucket of the same length, so the first and last
    poll of each bucket say everything, and no ticker's polls are sorted.
    """
    buckets = (
        ticks.where(F.col("stream_time").isNotNull())
        .groupBy("ticker", floor_time("stream_time", threshold).alias("_b"))
        .agg(F.min("stream_time").alias("gap_end"), F.max("stream_time").alias("_last"))
    )
    before = F.lag("_last").over(Window.partitionBy("ticker").orderBy("_b"))
    gaps = buckets.select("ticker", before.alias("gap_start"), "gap_end").where(F.col("gap_start").isNotNull())
    gaps = gaps.withColumn("_s", seconds_between("gap_start", "gap_end")).where(F.col("_s") > threshold.total_seconds())
    return gaps.select("ticker", "gap_start", "gap_end", (F.col("_s") / 60.0).alias("gap_minutes"))


def poll_latency_report(ticks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per ticker and UTC hour the distribution of the bar's age at the poll, in seconds.

    Quantiles are approximate to ``1 / accuracy`` of the rank. Unreadable bar times are left out.
    """
    lag = F.col("lag_seconds")
    ages = tick_bar_times(ticks).where(lag.isNotNull())
    return ages.groupBy("ticker", floor_time("stream_time", timedelta(hours=1)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min(lag).alias("min_lag"),
        F.avg(lag).alias("avg_lag"),
        F.percentile_approx(lag, 0.5, accuracy).alias("p50_lag"),
        F.percentile_approx(lag, 0.9, accuracy).alias("p90_lag"),
        F.max(lag).alias("max_lag"),
    )


def stale_bar_runs(ticks: DataFrame, bucket: timedelta = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of consecutive polls of one ticker that saw the same bar (2+ polls).

    Order is (stream_time, bar_start text) over distinct pairs. A pair starts a run when
    its predecessor saw another bar; each pair belongs to the latest run start at or
    before it. Both steps are carried across bucket boundaries by per-bucket summaries.
    """
    pairs = _materialized(
        ticks.where(F.col("stream_time").isNotNull() & F.col("bar_start").isNotNull())
        .select("ticker", "stream_time", "bar_start")
        .distinct()
        .withColumn("_b", floor_time("stream_time", bucket))
    )
    key = F.struct("stream_time", "bar_start")
    by_bucket = Window.partitionBy("ticker").orderBy("_b")
    in_bucket = Window.partitionBy("ticker", "_b").orderBy("stream_time", "bar_start")

    last_bar = pairs.groupBy("ticker", "_b").agg(F.max_by("bar_start", key).alias("_last_bar"))
    carried_bar = last_bar.select("ticker", "_b", F.lag("_last_bar").over(by_bucket).alias("_carry_bar"))
    prev_bar = F.coalesce(F.lag("bar_start").over(in_bucket), F.col("_carry_bar"))
    flagged = pairs.join(carried_bar, ["ticker", "_b"], "left").withColumn(
        "_is_start", prev_bar.isNull() | (prev_bar != F.col("bar_start"))
    )
    start_key = F.when(F.col("_is_start"), key)
    flagged = _materialized(
        flagged.withColumn(
            "_run_in", F.last(start_key, ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
        )
    )
    last_start = flagged.groupBy("ticker", "_b").agg(F.max(start_key).alias("_last_start"))
    carried_start = last_start.select(
        "ticker",
        "_b",
        F.last("_last_start", ignorenulls=True)
        .over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry_start"),
    )
    runs = (
        flagged.join(carried_start, ["ticker", "_b"], "left")
        .withColumn("_run", F.coalesce("_run_in", "_carry_start"))
        .groupBy("ticker", "_run")
        .agg(F.max("stream_time").alias("run_end"), F.count(F.lit(1)).alias("polls"))
        .where(F.col("polls") >= 2)
    )
    return runs.select(
        "ticker",
        F.col("_run.bar_start").alias("bar_start"),
        F.col("_run.stream_time").alias("run_start"),
        "run_end",
        "polls",
    )


# DuckDB statements over views ``ticks``, ``bars`` and ``watchlist``.
TICK_QUALITY_REPORT_SQL = """
WITH d AS (SELECT ticker, count(*) AS n FROM (SELECT DISTINCT * FROM ticks) GROUP BY ticker)
SELECT t.ticker, count(*) AS rows,
       count(*) FILTER (WHERE close_price IS NULL) AS null_close,
       count(*) FILTER (WHERE isnan(close_price)) AS nan_close,
       count(*) FILTER (WHERE close_price = 0) AS zero_close,
       count(*) - any_value(d.n) AS repeated_rows,
       min(stream_time) AS first_poll, max(stream_time) AS last_poll
FROM ticks t JOIN d ON d.ticker IS NOT DISTINCT FROM t.ticker GROUP BY t.ticker
"""
BAR_QUALITY_REPORT_SQL = """
WITH d AS (SELECT symbol, count(*) AS n FROM (SELECT DISTINCT * FROM bars) GROUP BY symbol),
r AS (SELECT symbol, count(*) AS revised FROM (
        SELECT symbol, bar_start FROM bars GROUP BY symbol, bar_start HAVING count(DISTINCT fetched_at) >= 2)
      GROUP BY symbol)
SELECT b.symbol, count(*) AS rows, count(DISTINCT bar_start) AS bars,
       coalesce(any_value(r.revised), 0) AS revised_bars,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE close_price IS NULL) AS null_close,
       count(*) FILTER (WHERE isnan(close_price)) AS nan_close,
       min(bar_start) AS first_bar, max(bar_start) AS last_bar
FROM bars b JOIN d ON d.symbol = b.symbol LEFT JOIN r ON r.symbol = b.symbol GROUP BY b.symbol
"""
INGEST_RATE_SQL = """
SELECT to_timestamp((epoch_us(stream_time) // 60000000) * 60) AS minute_start,
       count(*) AS ticks, count(DISTINCT ticker) AS symbols
FROM ticks WHERE stream_time IS NOT NULL GROUP BY 1
"""
WATCHLIST_COVERAGE_SQL = """
SELECT w.symbol,
       (SELECT count(*) FROM bars b WHERE b.symbol = w.symbol) AS bar_rows,
       (SELECT count(*) FROM ticks t WHERE t.ticker = replace(w.symbol, '^', '')) AS tick_rows,
       (SELECT min(stream_time) FROM ticks t WHERE t.ticker = replace(w.symbol, '^', '')) AS first_tick,
       (SELECT max(stream_time) FROM ticks t WHERE t.ticker = replace(w.symbol, '^', '')) AS last_tick
FROM watchlist w
"""
TICK_BAR_TIME_PARSE_SQL = """
WITH p AS (
  SELECT ticker, stream_time, bar_start,
         CASE WHEN regexp_full_match(bar_start, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}')
              THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS bar_time
  FROM ticks
)
SELECT ticker, stream_time, bar_start, bar_time,
       (epoch_us(stream_time) - epoch_us(bar_time)) / 1000000.0 AS lag_seconds
FROM p
"""
POLL_GAPS_SQL = """
SELECT ticker, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes FROM (
  SELECT ticker, lag(stream_time) OVER (PARTITION BY ticker ORDER BY stream_time) AS gap_start, stream_time AS gap_end
  FROM (SELECT DISTINCT ticker, stream_time FROM ticks WHERE stream_time IS NOT NULL)
) WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 2 MINUTE
"""
STALE_BAR_RUNS_SQL = """
WITH p AS (SELECT DISTINCT ticker, stream_time, bar_start FROM ticks WHERE stream_time IS NOT NULL AND bar_start IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(bar_start) OVER (PARTITION BY ticker ORDER BY stream_time, bar_start) IS DISTINCT FROM bar_start
                     THEN 1 ELSE 0 END AS s FROM p),
g AS (SELECT *, sum(s) OVER (PARTITION BY ticker ORDER BY stream_time, bar_start ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT ticker, any_value(bar_start) AS bar_start, min(stream_time) AS run_start, max(stream_time) AS run_end, count(*) AS polls
FROM g GROUP BY ticker, run HAVING count(*) >= 2
"""
