"""The stored metrics table and keyed upserts of Parquet tables.

Metrics that are only appended are Parquet partitioned by ``ticker``; the symbol lives only in folder
names and is read back as text under the declared metrics schema, so ``12345`` or
``0000001.XS`` are never mistaken for numbers.

Upsert without a table format: the merged rows of the touched partitions (stored rows
whose key is not replaced, plus the new rows) are written to the session's checkpoint
folder to cut the lineage to the store, then swapped in with a dynamic partition
overwrite. Partitions the new rows do not touch are neither read nor rewritten, and
merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.functions.times import wall_clock_text
from tickstream.schemas import METRICS_COLUMNS, METRICS_SCHEMA
from tickstream.session import PARQUET_WRITE_CONF, checkpoint_root, new_work_dir, sql_conf
from tickstream.sources.landing import MAX_RECORDS_PER_FILE, child_names, read_partitioned


def write_metrics(metrics: DataFrame, root: str, mode: str = "append") -> None:
    """Write metrics partitioned by ticker (batch form of the streaming sink).

    Rows are routed to one writer per ticker (bounded by the ticker's windows, so without
    skew), giving few files per folder; ``maxRecordsPerFile`` caps their size.
    """
    with sql_conf(metrics.sparkSession, PARQUET_WRITE_CONF):
        (
            metrics.select(*METRICS_COLUMNS)
            .repartition("ticker")
            .write.mode(mode)
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("ticker")
            .parquet(root)
        )


def read_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stored metrics under the explicit metrics schema."""
    return read_partitioned(spark, root, METRICS_SCHEMA)


def read_or_empty(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A stored table, or a typed empty table when nothing has been written yet."""
    try:
        df = read_partitioned(spark, root, schema)
        df.schema  # resolves the path now
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e.getCondition() or e):
            raise
        return spark.createDataFrame([], schema)


def read_metrics_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """Stored metrics, or no rows when the store does not exist yet."""
    return read_or_empty(spark, root, METRICS_SCHEMA)


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    What uses it several times then computes it once, and a lost executor loses none of it.
    """
    path = new_work_dir(df.sparkSession, name)
    with sql_conf(df.sparkSession, PARQUET_WRITE_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert(
    new_rows: DataFrame,
    root: str,
    schema: T.StructType,
    keys: list[str],
    partition_col: str,
    version_col: str | None = None,
) -> None:
    """Merge ``new_rows`` into the Parquet table at ``root`` keyed by ``keys``.

    Without ``version_col`` a new row replaces the stored row of its key. With it, the row
    with the greatest version wins whichever side it comes from, so an older fetch never
    replaces a newer one. ``partition_col`` is a column of ``schema``.
    """
    spark = new_rows.sparkSession
    cols = schema.fieldNames()
    checkpoint_root(spark)
    incoming = new_rows.select(*cols).checkpoint(eager=True)  # read several times below
    stored = read_or_empty(spark, root, schema)
    touched = incoming.select(partition_col).distinct()
    stored = stored.join(touched, partition_col, "left_semi")
    if version_col is None:
        merged = stored.join(incoming.select(*keys).distinct(), keys, "left_anti").unionByName(incoming)
    else:
        others = [c for c in cols if c not in keys]
        merged = (
            stored.unionByName(incoming)
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.col(version_col)).alias("_v"))
            .select(*keys, *[F.col("_v." + c).alias(c) for c in others])
            .select(*cols)
        )
    merged = merged.checkpoint(eager=True)
    conf = dict(PARQUET_WRITE_CONF)
    conf["spark.sql.sources.partitionOverwriteMode"] = "dynamic"
    with sql_conf(spark, conf):
        merged.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(root)


def upsert_metrics(metrics: DataFrame, root: str, schema: T.StructType = METRICS_SCHEMA) -> None:
    """Refresh stored metrics: rows replaced by (ticker, window_start).

    A new store is partitioned by the hour of the window: a refresh brings windows of nearly
    every symbol, and replacing a folder for each of many thousand symbols takes far longer than
    the merge. A store that has ``ticker=`` folders keeps them.
    """
    if any(n.startswith("ticker=") for n in child_names(metrics.sparkSession, root)):
        upsert(metrics, root, schema, ["ticker", "window_start"], "ticker")
        return
    hourly = T.StructType([*schema.fields, T.StructField("window_hour", T.StringType())])
    rows = metrics.withColumn("window_hour", wall_clock_text("window_start", "UTC", "yyyyMMddHH"))
    upsert(rows, root, hourly, ["ticker", "window_start"], "window_hour")
