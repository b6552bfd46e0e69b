"""Lasting shifts of a symbol's price level: many small changes that add up.

Two running scores add up the percent changes of the mean price, one for rises and one for falls,
less an allowance for ordinary noise. A score above the limit is reported, and both start again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators.curation import USABLE_TICKS_SQL
from tickstream.operators.windows import metrics_cte_sql


def level_shifts(stats: DataFrame, slack: float = 0.02, limit: float = 1.0) -> DataFrame:
    """``ticker, window_start, direction, since, score`` of every reported shift.

    ``stats`` has one row for each ``ticker`` and ``window_start`` with its ``avg_price``; rows
    without a price above 0 are left out. Changes are percentages against the ticker's row
    before, however long ago. ``since`` is where the reported score last rose from 0.

    Each task reads its tickers' rows in order and keeps only the scores, so a history of any
    length needs no more memory; Spark sorts it on disk where needed.
    """
    found_schema = pa.schema([("ticker", pa.string()), ("at", pa.int64()), ("direction", pa.string()), ("start", pa.int64()), ("score", pa.float64())])

    # Self-contained, so that executors need nothing but pyarrow.
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ticker, before, up, down, up_since, down_since = None, None, 0.0, 0.0, None, None
        for batch in batches:
            found = []
            for name, at, price in zip(*(column.to_pylist() for column in batch.columns)):
                if before is None or name != ticker:
                    ticker, before, up, down = name, price, 0.0, 0.0
                    continue
                change, before = (price - before) / before * 100, price
                up_since, down_since = up_since if up else at, down_since if down else at
                up, down = max(0.0, up + change - slack), max(0.0, down - change - slack)
                if up > limit or down > limit:
                    rose = up > limit
                    found.append((name, at, "up" if rose else "down", up_since if rose else down_since, up if rose else down))
                    up = down = 0.0
            yield pa.RecordBatch.from_pylist([dict(zip(found_schema.names, row)) for row in found], schema=found_schema)

    rows = stats.where("avg_price > 0").select("ticker", F.unix_micros("window_start").alias("at"), "avg_price")
    ordered = rows.repartition("ticker").sortWithinPartitions("ticker", "at")
    shifts = ordered.mapInArrow(follow, "ticker string, at long, direction string, start long, score double")
    return shifts.select("ticker", F.timestamp_micros("at").alias("window_start"), "direction", F.timestamp_micros("start").alias("since"), "score")


# DuckDB statement over view ``ticks``: one step of all tickers at a time.
LEVEL_SHIFTS_SQL = metrics_cte_sql(source=f"({USABLE_TICKS_SQL})").replace("WITH t AS", "WITH RECURSIVE t AS") + """, o AS MATERIALIZED (
  SELECT ticker, ws, row_number() OVER w AS i, (avg_price / lag(avg_price) OVER w - 1) * 100 AS c
  FROM g WINDOW w AS (PARTITION BY ticker ORDER BY ws)
), s AS (
  SELECT ticker, ws, i, 0.0::DOUBLE AS up, 0.0::DOUBLE AS down, ws AS up_since, ws AS down_since FROM o WHERE i = 1
  UNION ALL
  SELECT o.ticker, o.ws, o.i,
         greatest(0, CASE WHEN greatest(s.up, s.down) > 1 THEN 0 ELSE s.up END + c - 0.02),
         greatest(0, CASE WHEN greatest(s.up, s.down) > 1 THEN 0 ELSE s.down END - c - 0.02),
         CASE WHEN s.up = 0 OR greatest(s.up, s.down) > 1 THEN o.ws ELSE s.up_since END,
         CASE WHEN s.down = 0 OR greatest(s.up, s.down) > 1 THEN o.ws ELSE s.down_since END
  FROM s JOIN o ON o.ticker IS NOT DISTINCT FROM s.ticker AND o.i = s.i + 1
)
SELECT ticker, to_timestamp(ws // 1000000) AS window_start, CASE WHEN up > 1 THEN 'up' ELSE 'down' END AS direction,
       to_timestamp(CASE WHEN up > 1 THEN up_since ELSE down_since END // 1000000) AS since, greatest(up, down) AS score
FROM s WHERE greatest(up, down) > 1
"""
