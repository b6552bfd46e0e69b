"""Ingest: provider bars to ticks, symbol bookkeeping and tick cleaning.

A poller fetches each watched symbol's newest bar about once a minute and lands it as a
tick stamped with the poll instant. Here that loop is a Spark job over the bar table:

* bar versions: per (symbol, bar_start) the latest fetch wins (one aggregation);
* as-of snapshot: each version is valid from its own start until the next bar, the end of
  the lookback or the end of the range, whichever comes first; the poll instants inside
  that half-open interval are generated with ``sequence``. This replaces a range join and
  emits exactly one row per (poll, symbol) that has a bar;
* stamping: carets removed from the symbol, the bar start rendered as local time with its
  UTC offset in the venue's zone, NaN prices turned into NULL.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.prices import nan_to_null
from tickstream.functions.symbols import normalize_symbol
from tickstream.functions.times import epoch_micros as _us
from tickstream.functions.times import floor_time, instant, local_offset_text, micros
from tickstream.schemas import BAR_COLUMNS, TICK_COLUMNS, TICK_PRICE_COLUMNS
from tickstream.spread import gather

BAR_VALUE_COLUMNS = [c for c in BAR_COLUMNS if c not in ("symbol", "bar_start")]
SNAPSHOT_COLUMNS = [
    "symbol", "poll_time", "bar_start", "open_price", "high_price", "low_price", "close_price", "volume",
]


def latest_bar_versions(bars: DataFrame) -> DataFrame:
    """One row per (symbol, bar_start): the version with the greatest ``fetched_at``.

    Rows equal in (symbol, bar_start, fetched_at) are identical, so exact repeats give one
    row. Values, NULL and NaN included, are copied unchanged.
    """
    agg = bars.groupBy("symbol", "bar_start").agg(
        F.max_by(F.struct(*BAR_VALUE_COLUMNS), F.col("fetched_at")).alias("_v")
    )
    return agg.select("symbol", "bar_start", *[F.col("_v." + c).alias(c) for c in BAR_VALUE_COLUMNS])


def latest_bar(bars: DataFrame) -> DataFrame:
    """Each symbol's newest bar, in its latest fetched version."""
    others = [c for c in BAR_COLUMNS if c != "symbol"]
    agg = bars.groupBy("symbol").agg(
        F.max_by(F.struct(*others), F.struct("bar_start", "fetched_at")).alias("_v")
    )
    return agg.select("symbol", *[F.col("_v." + c).alias(c) for c in others])


def _polls_in_validity(
    versions: DataFrame, start: datetime, end: datetime, every: timedelta, lookback: timedelta
) -> DataFrame:
    """Attach ``poll_time``: every poll instant at which each version is the newest bar."""
    start_us, end_us, step, back = _us(start), _us(end), micros(every), micros(lookback)
    nxt = F.lead("bar_start").over(Window.partitionBy("symbol").orderBy("bar_start"))
    b = F.unix_micros("bar_start")
    lo = F.greatest(b, F.lit(start_us))
    hi = F.least(F.coalesce(F.unix_micros("_next"), F.lit(end_us)), b + F.lit(back), F.lit(end_us))
    first = lo + F.pmod(F.lit(start_us) - lo, F.lit(step))
    last = (hi - 1) - F.pmod(hi - 1 - F.lit(start_us), F.lit(step))
    return (
        versions.withColumn("_next", nxt)
        .withColumn("_first", first)
        .withColumn("_last", last)
        .where(F.col("_first") <= F.col("_last"))
        .withColumn("_poll_us", F.explode(F.sequence("_first", "_last", F.lit(step))))
        .withColumn("poll_time", F.timestamp_micros("_poll_us"))
        .drop("_next", "_first", "_last", "_poll_us")
    )


def _bars_in_reach(bars: DataFrame, start: datetime, end: datetime, lookback: timedelta) -> DataFrame:
    """The bars that a poll in ``[start, end)`` can see; the scan skips all others."""
    return bars.where((F.col("bar_start") > instant(start - lookback)) & (F.col("bar_start") < instant(end)))


def asof_snapshot(
    bars: DataFrame,
    start: datetime,
    end: datetime,
    every: timedelta = timedelta(minutes=1),
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """For every poll instant in ``[start, end)`` and symbol, the newest bar version with
    ``poll - lookback < bar_start <= poll``; no row when there is none. Symbols stay raw."""
    versions = latest_bar_versions(_bars_in_reach(bars, start, end, lookback))
    return _polls_in_validity(versions, start, end, every, lookback).select(*SNAPSHOT_COLUMNS)


def stamp_ticks(rows: DataFrame, time_col: str = "poll_time", tz_col: str = "tz") -> DataFrame:
    """Bars seen at a poll, as rows of the tick schema."""
    cleaned = {c: nan_to_null(c) for c in TICK_PRICE_COLUMNS}
    exprs: dict[str, Column] = {
        "ticker": normalize_symbol("symbol"),
        "stream_time": F.col(time_col),
        "bar_start": local_offset_text("bar_start", F.col(tz_col)),
        "volume": F.col("volume"),
        **cleaned,
    }
    return rows.select(*[exprs[c].alias(c) for c in TICK_COLUMNS])


def _watched_versions(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bar versions of watchlist symbols (exact match), with the venue's zone."""
    watched = bars.join(watchlist.select("symbol"), "symbol", "left_semi")
    return latest_bar_versions(watched).join(watchlist.select("symbol", "tz"), "symbol", "inner")


def replay_ticks(
    bars: DataFrame,
    watchlist: DataFrame,
    start: datetime,
    end: datetime,
    every: timedelta = timedelta(minutes=1),
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """The minute poller replayed over history: one tick per poll instant and watched
    symbol that has a bar within the lookback. A closed market repeats its last bar."""
    reach = _bars_in_reach(bars, start, end, lookback)
    polled = _polls_in_validity(_watched_versions(reach, watchlist), start, end, every, lookback)
    return stamp_ticks(polled)


def poll_once(
    bars: DataFrame, watchlist: DataFrame, poll_time: datetime | None = None, lookback: timedelta = timedelta(days=7)
) -> tuple[DataFrame, DataFrame]:
    """One poll at ``poll_time`` (now, by the poller's clock, when not given): the ticks,
    and the watchlist symbols skipped for lack of a bar in ``(poll_time - lookback, poll_time]``."""
    if poll_time is None:
        poll_time = datetime.now(timezone.utc)
    window = bars.where(
        (F.col("bar_start") <= instant(poll_time)) & (F.col("bar_start") > instant(poll_time - lookback))
    )
    versions = _watched_versions(window, watchlist)
    others = [c for c in versions.columns if c != "symbol"]
    newest = versions.groupBy("symbol").agg(F.max_by(F.struct(*others), F.col("bar_start")).alias("_v"))
    seen = newest.select("symbol", *[F.col("_v." + c).alias(c) for c in others]).withColumn(
        "poll_time", instant(poll_time)
    )
    skipped = watchlist.join(seen.select("symbol"), "symbol", "left_anti")
    return stamp_ticks(seen), skipped


def watchlist_filter(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bars of watchlist symbols only; repeats and revisions kept, no columns added."""
    return bars.join(watchlist.select("symbol"), "symbol", "left_semi")


def missing_symbols(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watchlist rows whose symbol has no bar at all (a bar with NULL prices counts)."""
    quoted = bars.select("symbol").distinct()
    return watchlist.join(quoted, "symbol", "left_anti").select("symbol", "exchange")


def unlisted_symbols(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Symbols with bars but not on the watchlist, with their bar row counts."""
    counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_rows"))
    return counts.join(watchlist.select("symbol"), "symbol", "left_anti")


def distinct_symbols(ticks: DataFrame) -> DataFrame:
    """Distinct tick symbols as exact strings (a NULL symbol gives one NULL row)."""
    return ticks.select("ticker").distinct()


def symbol_spellings(watchlist: DataFrame, bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every raw symbol spelling in the data mapped to its caret-free form."""
    raw = (
        watchlist.select(F.col("symbol").alias("raw_symbol")).distinct()
        .unionByName(bars.select(F.col("symbol").alias("raw_symbol")).distinct())
        .unionByName(ticks.select(F.col("ticker").alias("raw_symbol")).distinct())
        .where(F.col("raw_symbol").isNotNull())
        .distinct()
    )
    return raw.select("raw_symbol", normalize_symbol("raw_symbol").alias("symbol"))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """All tick feeds in one set, matched by column name, duplicates kept."""
    out = feeds[0].select(*TICK_COLUMNS)
    for f in feeds[1:]:
        out = out.unionByName(f.select(*TICK_COLUMNS))
    return out


def exact_dedup(ticks: DataFrame) -> DataFrame:
    """One of each set of rows equal in every column (NULL = NULL, NaN = NaN).

    Repeats are looked for among the ticks of one ticker and hour. These stay together, so a
    grouping by ticker and time that follows is mostly summed up before its rows are moved.
    """
    hour = floor_time("stream_time", timedelta(hours=1)).alias("_hour")
    return gather(ticks.select("*", hour), "ticker", "_hour").dropDuplicates().drop("_hour")


def nan_prices_to_null(ticks: DataFrame) -> DataFrame:
    """Every NaN price, dividend or split becomes NULL; nothing else changes."""
    return ticks.select(*[nan_to_null(c).alias(c) if c in TICK_PRICE_COLUMNS else F.col(c) for c in ticks.columns])


def latest_tick(ticks: DataFrame) -> DataFrame:
    """Each symbol's most recent tick by poll time, whatever the landing order."""
    agg = ticks.where(F.col("stream_time").isNotNull()).groupBy("ticker").agg(
        F.max_by(F.struct("stream_time", "bar_start", "close_price", "volume"), F.col("stream_time")).alias("_t")
    )
    return agg.select("ticker", *[F.col("_t." + c).alias(c) for c in ("stream_time", "bar_start", "close_price", "volume")])


# DuckDB statements over views ``bars``, ``watchlist`` and ``ticks``.
_VERSIONS_SQL = """
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_start ORDER BY fetched_at DESC) AS rn FROM bars
  ) WHERE rn = 1
)
"""
LATEST_BAR_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_start DESC, fetched_at DESC) AS rn FROM bars
) WHERE rn = 1
"""
ASOF_SNAPSHOT_SQL = _VERSIONS_SQL + """
, p AS (SELECT range AS poll_time FROM range(TIMESTAMPTZ '2025-06-06 00:00:00+00', TIMESTAMPTZ '2025-06-08 00:00:00+00', INTERVAL 1 MINUTE))
SELECT symbol, poll_time, bar_start, open_price, high_price, low_price, close_price, volume FROM (
  SELECT v.*, p.poll_time,
         row_number() OVER (PARTITION BY v.symbol, p.poll_time ORDER BY v.bar_start DESC) AS rn
  FROM p JOIN v ON v.bar_start <= p.poll_time AND v.bar_start > p.poll_time - INTERVAL 168 HOUR
) WHERE rn = 1
"""
WATCHLIST_FILTER_SQL = "SELECT * FROM bars WHERE symbol IN (SELECT symbol FROM watchlist)"
MISSING_SYMBOLS_SQL = "SELECT symbol, exchange FROM watchlist WHERE symbol NOT IN (SELECT symbol FROM bars WHERE symbol IS NOT NULL)"
UNLISTED_SYMBOLS_SQL = """
SELECT symbol, count(*) AS bar_rows FROM bars
WHERE symbol NOT IN (SELECT symbol FROM watchlist) GROUP BY symbol
"""
DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT ticker FROM ticks"
SYMBOL_NORMALIZE_SQL = """
SELECT raw_symbol, replace(raw_symbol, '^', '') AS symbol FROM (
  SELECT symbol AS raw_symbol FROM watchlist UNION SELECT symbol FROM bars UNION SELECT ticker FROM ticks
) WHERE raw_symbol IS NOT NULL
"""
TICK_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM ticks"
TICK_NAN_TO_NULL_SQL = """
SELECT ticker, stream_time, bar_start,
  CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS open_price,
  CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS high_price,
  CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS low_price,
  CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close_price,
  volume,
  CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends,
  CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits
FROM ticks
"""
LATEST_TICK_SQL = """
SELECT ticker, stream_time, bar_start, close_price, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY stream_time DESC) AS rn
  FROM ticks WHERE stream_time IS NOT NULL
) WHERE rn = 1
"""
# One poll at 2025-06-06 15:00 UTC: newest version within 7 days per watched symbol.
TICK_POLL_INGEST_SQL = _VERSIONS_SQL + """
SELECT replace(v.symbol, '^', '') AS ticker, TIMESTAMPTZ '2025-06-06 15:00:00+00' AS stream_time,
       strftime(v.bar_start AT TIME ZONE w.tz, '%Y-%m-%d %H:%M:%S') ||
         CASE WHEN (v.bar_start AT TIME ZONE w.tz) >= (v.bar_start AT TIME ZONE 'UTC') THEN '+' ELSE '-' END ||
         lpad(CAST(abs(date_diff('minute', v.bar_start AT TIME ZONE 'UTC', v.bar_start AT TIME ZONE w.tz)) // 60 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST(abs(date_diff('minute', v.bar_start AT TIME ZONE 'UTC', v.bar_start AT TIME ZONE w.tz)) % 60 AS VARCHAR), 2, '0') AS bar_start,
       CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS open_price,
       CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS high_price,
       CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS low_price,
       CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close_price,
       volume,
       CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends,
       CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits
FROM (
  SELECT v.*, row_number() OVER (PARTITION BY v.symbol ORDER BY v.bar_start DESC) AS rn2 FROM v
  WHERE v.bar_start <= TIMESTAMPTZ '2025-06-06 15:00:00+00' AND v.bar_start > TIMESTAMPTZ '2025-05-30 15:00:00+00'
) v JOIN watchlist w ON w.symbol = v.symbol
WHERE rn2 = 1
"""

# Replay of the minute poller over 2025-06-06 and 2025-06-07 for watched symbols.
TICK_REPLAY_INGEST_SQL = _VERSIONS_SQL + """
, p AS (SELECT range AS poll_time FROM range(TIMESTAMPTZ '2025-06-06 00:00:00+00', TIMESTAMPTZ '2025-06-08 00:00:00+00', INTERVAL 1 MINUTE)),
s AS (
  SELECT * FROM (
    SELECT v.*, w.tz, p.poll_time,
           row_number() OVER (PARTITION BY v.symbol, p.poll_time ORDER BY v.bar_start DESC) AS rn2
    FROM p JOIN v ON v.bar_start <= p.poll_time AND v.bar_start > p.poll_time - INTERVAL 168 HOUR
    JOIN watchlist w ON w.symbol = v.symbol
  ) WHERE rn2 = 1
)
SELECT replace(symbol, '^', '') AS ticker, poll_time AS stream_time,
       strftime(bar_start AT TIME ZONE tz, '%Y-%m-%d %H:%M:%S') ||
         CASE WHEN (bar_start AT TIME ZONE tz) >= (bar_start AT TIME ZONE 'UTC') THEN '+' ELSE '-' END ||
         lpad(CAST(abs(date_diff('minute', bar_start AT TIME ZONE 'UTC', bar_start AT TIME ZONE tz)) // 60 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST(abs(date_diff('minute', bar_start AT TIME ZONE 'UTC', bar_start AT TIME ZONE tz)) % 60 AS VARCHAR), 2, '0') AS bar_start,
       CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS open_price,
       CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS high_price,
       CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS low_price,
       CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close_price,
       volume,
       CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends,
       CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits
FROM s
"""
FEED_UNION_SQL = "SELECT * FROM ticks UNION ALL (" + TICK_REPLAY_INGEST_SQL + ")"
