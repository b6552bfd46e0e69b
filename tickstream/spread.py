"""How many parts a shuffle gets, by the number of rows behind it.

Spark deals rows into as many parts as the session says, however many rows there are, and only
merges small parts. The parts of a long history then outgrow the memory of a task.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Window sums of so many ticks take about 170 MB in a task.
ROWS_PER_PART = 250_000


def source_rows(df: DataFrame) -> int:
    """Rows in the Parquet files that ``df`` is computed from, read from their footers; 0 without files."""
    files = [unquote(f) for f in df.inputFiles() if f.endswith(".parquet")]
    return df.sparkSession.read.schema("ticker string").parquet(*files).count() if files else 0


def session_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parts_for(df: DataFrame, rows: int | None = None) -> int:
    """Parts for a shuffle of ``df``: at least the session's number, more for many ``rows``.

    Unless given, ``rows`` are those of the files behind ``df``.
    """
    n = source_rows(df) if rows is None else rows
    return max(session_parts(df.sparkSession), math.ceil(n / ROWS_PER_PART))


def gather(df: DataFrame, *keys: str, ordered: bool = False, rows: int | None = None) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one part, and parts of limited size.

    With ``ordered``, the parts hold ascending ranges of the keys, so that a sort by them moves
    nothing. Where the session's number of parts is enough, Spark may merge small ones.
    """
    deal = df.repartitionByRange if ordered else df.repartition
    parts = parts_for(df, rows)
    return deal(parts, *keys) if parts > session_parts(df.sparkSession) else deal(*keys)
