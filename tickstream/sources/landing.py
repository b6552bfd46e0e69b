"""The landed tick store: append ticks partitioned by symbol, and read them back.

Two folder layouts are read:

* ``<root>/ticker=<symbol>/part-*.parquet``, written by ``land_ticks``; the symbol lives
  only in the folder name and is recovered as text under the declared schema;
* ``<root>/<symbol>/<yyyyMMdd_HHmmss>.parquet``, plain per-symbol folders whose files
  carry the symbol themselves, as single-machine pollers write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.schemas import TICK_COLUMNS, TICK_SCHEMA
from tickstream.session import PARQUET_WRITE_CONF, sql_conf

# Rows per landed file at most, so a hot symbol's hour never becomes one huge file.
MAX_RECORDS_PER_FILE = 1_000_000


def land_ticks(
    ticks: DataFrame,
    root: str,
    partition_col: str = "ticker",
    columns: list[str] = TICK_COLUMNS,
) -> None:
    """Append ticks to ``root`` partitioned by symbol, timestamps in microseconds.

    Rows are gathered by symbol first, so that each task writes few, large files; Spark splits
    the partition of a symbol that holds more than its share.
    """
    spark = ticks.sparkSession
    out = ticks.select(*columns).hint("rebalance", partition_col)
    with sql_conf(spark, PARQUET_WRITE_CONF):
        (
            out.write.mode("append")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(partition_col)
            .parquet(root)
        )


def child_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the entries directly under ``root`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a store partitioned by folders, partition values typed by ``schema``."""
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def read_landed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """All ticks under a landing root, of either layout or both, under the ten-column tick schema."""
    names = [n for n in child_names(spark, root) if not n.startswith(("_", "."))]
    by_symbol = [n for n in names if n.startswith("ticker=")]
    if by_symbol and len(by_symbol) == len(names):
        return read_partitioned(spark, root, TICK_SCHEMA)
    files = spark.read.schema(TICK_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    plain = files.parquet(root)
    if not by_symbol:
        return plain.select(*TICK_COLUMNS)
    # Files in ``ticker=`` folders hold no symbol; they are read by folder instead.
    plain = plain.where(~F.col("_metadata.file_path").contains("/ticker=")).select(*TICK_COLUMNS)
    partitioned = spark.read.schema(TICK_SCHEMA).option("basePath", root).parquet(f"{root}/ticker=*")
    return plain.unionByName(partitioned.select(*TICK_COLUMNS))
