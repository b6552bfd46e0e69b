"""Table scans and bounded samples shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.session import checkpoint_root, new_work_dir
from tickstream.sources.tables import table_path

# Texts are handled in slices of about this many characters, which bounds a task's arrays.
SLICE_CHARS = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, with every column it has."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def bounded_sample(df: DataFrame, key: Column, max_rows: int, classes: str | None = None) -> DataFrame:
    """About ``max_rows`` rows (all, if there are fewer), chosen by a hash of ``key``.

    With ``classes``, each value of that column gets an equal share, so that rare classes are
    not lost. The column must hold few distinct values. The choice is the same in every run.
    """
    uniform = F.xxhash64(key, F.lit("sample")).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    if classes is None:
        total = df.count()
        return df.where(uniform < F.lit(max_rows / max(total, 1)))
    counts = {r[0]: r[1] for r in df.groupBy(classes).count().collect()}
    share = max_rows / max(len(counts), 1)
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | (F.col(classes).eqNullSafe(F.lit(value)) & (uniform < F.lit(share / n)))
    return df.where(chosen)


def text_slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of bounded total length: (first index, texts); NULL is empty."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > SLICE_CHARS:
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield start, run


def code_points(text: str) -> np.ndarray:
    """The text's code points as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def persist_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    This cuts the lineage with files that outlive any executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it needs the shared checkpoint folder."""
    checkpoint_root(spark)
