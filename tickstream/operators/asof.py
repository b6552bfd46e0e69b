"""Each tick with the newest bar at its own instant, and how far off its price was.

Ticks and bars meet in short stretches of time. Within a stretch the newest earlier bar is found
by order; ticks before a stretch's first bar take the last bar of an earlier stretch, which is
carried along in one row for each stretch. No symbol's history is sorted in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.symbols import normalize_symbol
from tickstream.functions.times import floor_time
from tickstream.operators.curation import TICK_STORE_CURATION_SQL
from tickstream.operators.ingest import latest_bar_versions

STRETCH = timedelta(minutes=15)


def final_closes(bars: DataFrame) -> DataFrame:
    """``ticker, time, price``: the final usable close of every bar.

    Of symbols that differ by carets alone, the greatest close of a minute counts.
    """
    usable = latest_bar_versions(bars).where((F.col("close_price") > 0) & (F.col("close_price") < float("inf")))
    return usable.groupBy(normalize_symbol("symbol").alias("ticker"), F.col("bar_start").alias("time")).agg(F.max("close_price").alias("price"))


def with_newest_price(ticks: DataFrame, prices: DataFrame, stretch: timedelta = STRETCH) -> DataFrame:
    """``ticker, stream_time, close_price, price``: ``price`` is the newest one at or before the tick.

    ``prices`` has one row per ``ticker, time``. ``price`` is NULL if there is none so far. Every
    tick is returned once; those without a ticker or time have no price.
    """
    asked = ticks.select("ticker", F.col("stream_time").alias("time"), "close_price", F.lit(True).alias("is_tick"))
    both = asked.unionByName(prices.select("ticker", "time", "price", F.lit(False).alias("is_tick")), allowMissingColumns=True)
    both = both.withColumn("stretch", floor_time("time", stretch))
    # A bar counts for ticks at its own instant: False sorts first.
    so_far = Window.partitionBy("ticker", "stretch").orderBy("time", "is_tick").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("here", F.last("price", ignorenulls=True).over(so_far)).where("is_tick")
    last = both.groupBy("ticker", "stretch").agg(F.max_by("price", F.when(~F.col("is_tick"), F.col("time"))).alias("last"))
    earlier = Window.partitionBy("ticker").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("ticker", "stretch", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    joined = within.join(carried, ["ticker", "stretch"], "left")
    known = F.col("ticker").isNotNull() & F.col("time").isNotNull()
    price = F.when(known, F.coalesce("here", "carried"))
    return joined.select("ticker", F.col("time").alias("stream_time"), "close_price", price.alias("price"))


def price_errors(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker and UTC hour how far polled closes were from the newest bar's final close, in percent.

    ``matched`` counts the ticks that have such a bar; without one, both errors are NULL.
    """
    priced = with_newest_price(ticks, final_closes(bars))
    error = F.abs(F.col("close_price") - F.col("price")) / F.col("price") * 100
    return priced.groupBy("ticker", floor_time("stream_time", timedelta(hours=1)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count("price").alias("matched"), F.avg(error).alias("avg_error"), F.max(error).alias("max_error")
    )


# DuckDB statement over views ``ticks`` and ``bars``.
POLL_PRICE_ERROR_SQL = f"""
WITH t AS (SELECT ticker, stream_time, close_price FROM ({TICK_STORE_CURATION_SQL}) WHERE problem IS NULL),
v AS (
  SELECT symbol, bar_start, close_price FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_start ORDER BY fetched_at DESC) = 1
), b AS (
  SELECT replace(symbol, '^', '') AS ticker, bar_start, max(close_price) AS price FROM v
  WHERE close_price > 0 AND isfinite(close_price) GROUP BY ALL
), e AS (
  SELECT t.ticker, t.stream_time, abs(t.close_price - b.price) / b.price * 100 AS error
  FROM t ASOF LEFT JOIN b ON t.ticker = b.ticker AND t.stream_time >= b.bar_start
)
SELECT ticker, date_trunc('hour', stream_time) AS hour_start, count(*) AS ticks, count(error) AS matched,
       avg(error) AS avg_error, max(error) AS max_error
FROM e GROUP BY ALL
"""
