"""Batch scans of the market tables, always under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickstream.schemas import BAR_SCHEMA, TICK_SCHEMA, WATCHLIST_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ticks: ``ticker, stream_time, bar_start, prices, volume, dividends, stock_splits``."""
    return read_table(spark, data_dir, "ticks", TICK_SCHEMA)


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider bar history, every fetched version of every bar."""
    return read_table(spark, data_dir, "bars", BAR_SCHEMA)


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched symbols with their venue time zone."""
    return read_table(spark, data_dir, "watchlist", WATCHLIST_SCHEMA)
