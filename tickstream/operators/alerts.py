"""What volatility alerts are worth, and alerts that judge a symbol by its own past.

``alert_follow_up`` compares how far prices moved after alerts with how far they move anyway.

Spikes are windows more volatile than a symbol usually is. The usual level is a quantile of its
last day. Each symbol and hour is summed up once in a small quantile sketch; the sketches of any
hours merge into the threshold of that period, without the ticks or metrics behind them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.functions.times import floor_time, micros
from tickstream.operators.curation import USABLE_TICKS_SQL
from tickstream.operators.summary import ALERT_QUANTILE, SUMMARY_HISTORY_SQL, above_threshold
from tickstream.spread import gather

HORIZONS = (5, 15, 60)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SKETCH_SIZE = 1000  # keeps the rank of a threshold within about 0.3 % of the windows
VOLATILITY_STORE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("windows", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
        T.StructField("day_start", T.TimestampType()),
    ]
)


def alert_follow_up(history: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per ticker and horizon in minutes, the mean price move after alerts and after other windows.

    ``history`` is the summary of every window. A move is the absolute percent change of the mean
    to the window exactly one horizon later; a window without such a later one has no move.
    """
    # Each window meets the later ones in one grouping: it is sent to the instants it follows. Windows
    # are gathered by ticker and day before that, so that few of them are moved more than once.
    instants = [F.col("window_start") - F.lit(timedelta(minutes=h)) for h in (0, *horizons)]
    days = F.explode(F.array_distinct(F.array(*[floor_time(at, DAY) for at in instants]))).alias("day")
    gathered = gather(history.select("ticker", "window_start", "avg_price", "volatility_alert", days), "ticker", "day")
    places = [F.struct(F.lit(h).alias("h"), at.alias("at")) for h, at in zip((0, *horizons), instants, strict=True)]
    sent = gathered.select("ticker", "day", "avg_price", "volatility_alert", F.explode(F.array(*places)).alias("p"))
    sent = sent.where(floor_time(F.col("p.at"), DAY).eqNullSafe(F.col("day")))

    def price(h: int):
        return F.max(F.when(F.col("p.h") == h, F.col("avg_price")))

    met = sent.groupBy("ticker", "day", F.col("p.at").alias("at")).agg(
        F.max(F.when(F.col("p.h") == 0, F.col("volatility_alert"))).alias("alert"), price(0).alias("own"), *(price(h).alias(f"in_{h}") for h in horizons)
    )
    moves = [F.struct(F.lit(h).alias("h"), (F.abs(F.try_divide(F.col(f"in_{h}") - F.col("own"), "own")) * 100).alias("move")) for h in horizons]
    moved = met.where("alert is not null").select("ticker", "alert", F.explode(F.array(*moves)).alias("m"))
    alert, other = (F.when(F.col("alert") == flag, F.col("m.move")) for flag in (1, 0))
    return moved.groupBy("ticker", F.col("m.h").alias("horizon_minutes")).agg(
        F.count(alert).alias("alerts"), F.avg(alert).alias("alert_move"), F.count(other).alias("others"), F.avg(other).alias("other_move")
    )


def summarise_volatility(metrics: DataFrame) -> DataFrame:
    """One row for each ticker and UTC hour, with a sketch of its windows' volatility."""
    hours = metrics.where("price_volatility is not null").groupBy("ticker", floor_time("window_start", HOUR).alias("hour_start"))
    summed = hours.agg(F.count(F.lit(1)).alias("windows"), F.kll_sketch_agg_double("price_volatility", F.lit(SKETCH_SIZE)).alias("sketch"))
    return summed.withColumn("day_start", floor_time("hour_start", timedelta(days=1)))


def past_thresholds(summaries: DataFrame, past_hours: int = 24, quantile: float = ALERT_QUANTILE) -> DataFrame:
    """``ticker, hour_start, windows, past_windows, threshold`` for every summarised hour.

    ``threshold`` is the quantile of volatility over the ``past_hours`` before that hour; NULL
    when they hold no window.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(past_hours))).alias("ahead")
    hour = F.timestamp_micros(F.unix_micros("hour_start") + F.col("ahead") * F.lit(micros(HOUR)))
    own = F.col("ahead") == 0
    merged = summaries.select("ticker", "hour_start", "windows", "sketch", ahead).groupBy("ticker", hour.alias("hour_start")).agg(
        F.max(F.when(own, F.col("windows"))).alias("windows"),
        F.coalesce(F.sum(F.when(~own, F.col("windows"))), F.lit(0)).alias("past_windows"),
        F.kll_merge_agg_double(F.when(~own, F.col("sketch"))).alias("past"),
    )
    threshold = F.when(F.col("past_windows") > 0, F.kll_sketch_get_quantile_double("past", F.lit(quantile)))
    return merged.where("windows is not null").select("ticker", "hour_start", "windows", "past_windows", threshold.alias("threshold"))


def volatility_spikes(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``thresholds`` with ``spikes``: the hour's windows above its threshold; NULL without one."""
    windows = metrics.select(F.col("ticker").alias("_ticker"), floor_time("window_start", HOUR).alias("_hour"), "price_volatility")
    same = F.col("ticker").eqNullSafe(F.col("_ticker")) & (F.col("hour_start") == F.col("_hour"))
    above = above_threshold(F.col("price_volatility"), F.col("threshold"))
    columns = ["ticker", "hour_start", "windows", "past_windows", "threshold"]
    counted = thresholds.join(windows, same).groupBy(*columns).agg(F.count_if(above).alias("n"))
    return counted.select(*columns, F.when(F.col("threshold").isNotNull(), F.col("n")).alias("spikes"))


# DuckDB statement over view ``ticks``.
ALERT_FOLLOW_UP_SQL = f"""
WITH h AS ({SUMMARY_HISTORY_SQL.replace("FROM ticks ", f"FROM ({USABLE_TICKS_SQL}) ")}),
m AS (
  SELECT a.ticker, n.n AS horizon_minutes, a.volatility_alert, abs(b.avg_price - a.avg_price) / a.avg_price * 100 AS move
  FROM h a CROSS JOIN (SELECT unnest([5, 15, 60]) AS n) n
  LEFT JOIN h b ON a.ticker IS NOT DISTINCT FROM b.ticker AND b.window_start = a.window_start + to_minutes(n.n)
)
SELECT ticker, horizon_minutes,
       count(move) FILTER (volatility_alert = 1) AS alerts, avg(move) FILTER (volatility_alert = 1) AS alert_move,
       count(move) FILTER (volatility_alert = 0) AS others, avg(move) FILTER (volatility_alert = 0) AS other_move
FROM m GROUP BY ALL
"""
