"""Near duplicates among embeddings by lattice hashing.

Random projections take each unit vector to eight dimensions, where it is rounded to the nearest
point of the E8 lattice. Vectors in the same cells are candidates; each vector is also filed
under neighbouring cells, and in several tables. What the cells bring together is verified by
cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.corpus import persist_table, read_corpus_table
from tickstream.llm.linking import connected_components, link_groups
from tickstream.llm.shipping import ship_package

CELL = 2.2  # how much a unit of projected distance is stretched before rounding


def _nearest_even(y: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates add up to an even number."""
    near = np.rint(y)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = y[odd] - near[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_cells(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of every row and the nearest one in the other half of the lattice, doubled."""
    whole, half = _nearest_even(y), _nearest_even(y - 0.5) + 0.5
    nearer = (((y - whole) ** 2).sum(axis=1) <= ((y - half) ** 2).sum(axis=1))[:, None]
    return np.where(nearer, 2 * whole, 2 * half).astype(np.int64), np.where(nearer, 2 * half, 2 * whole).astype(np.int64)


def cell_keys(vectors: np.ndarray, tables: int, blocks: int, seed: int = 3) -> np.ndarray:
    """For every unit vector its bucket keys: own cells and neighbours, for each table.

    A key joins the cells of ``blocks`` projections; a neighbour key changes one of them.
    """
    rng = np.random.default_rng(seed)
    keys = []
    for table in range(tables):
        own, other = [], []
        for _ in range(blocks):
            projected = vectors @ rng.normal(size=(vectors.shape[1], 8)) * (CELL / math.sqrt(8)) + rng.uniform(0, 2, 8)
            mix = rng.integers(1, 1 << 62, 8) * 2 + 1
            nearest, second = nearest_cells(projected)
            own.append(nearest @ mix)
            other.append(second @ mix)
        base = sum(own) + table
        keys += [base, *(base - o + p for o, p in zip(own, other, strict=True))]
    return np.stack(keys, axis=1)


def tables_needed(cosine: float, dimensions: int, blocks: int, recall: float, seed: int = 4) -> int:
    """Tables after which a pair at exactly ``cosine`` shares a key with probability ``recall``."""
    rng = np.random.default_rng(seed)
    a, b = rng.normal(size=(2, 2000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    x, y = cell_keys(a, 8, blocks, seed), cell_keys(b, 8, blocks, seed)
    per_table = [(p[:, :, None] == q[:, None]).any(axis=(1, 2)) for p, q in zip(np.split(x, 8, axis=1), np.split(y, 8, axis=1), strict=True)]
    return math.ceil(math.log(1 - recall) / math.log(1 - min(np.mean(per_table), 0.999)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_vectors(cosine: float):
    """Compares lists of serialized unit vectors: which pairs reach the cosine."""

    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(side), np.float64).reshape(len(side), -1) for side in (left, right))
        return a @ b.T >= cosine

    return compare


def link_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    ``vectors`` has a unique ``vec_id``, ``embedding`` and ``label``. Rows are linked when their
    labels are equal and not NULL and their cosine is at least ``cosine``. A NULL or zero vector,
    or one with a NULL or non-finite component, is linked with nothing; so are vectors of
    different lengths.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & finite)
    # Equal vectors are one: a large group of copies takes part once.
    same = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = persist_table(same, "vectors")
    n = max(distinct.count(), 1)
    # Unrelated vectors share the cells of one projection about once in a thousand times.
    blocks = max(2, math.ceil(math.log(100 * n) / math.log(1000)))

    def hash_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables: dict[int, int] = {}
        for pdf in batches:
            lengths = pdf["embedding"].map(len)
            for dimensions, part in pdf.groupby(lengths):
                if dimensions not in tables:
                    tables[dimensions] = tables_needed(cosine, dimensions, blocks, recall)
                unit = _unit(np.stack(part["embedding"].to_numpy()))
                keys = cell_keys(unit, tables[dimensions], blocks)
                yield pd.DataFrame({"id": part["id"], "size": dimensions, "cells": list(keys), "unit": [u.tobytes() for u in unit]})

    hashed = distinct.select("id", "embedding").mapInPandas(hash_cells, "id long, size int, cells array<long>, unit binary")
    hashed = persist_table(hashed.join(distinct.select("id", "label", "copies"), "id"), "cells")
    filed = hashed.select("id", "label", "size", F.explode(F.array_distinct("cells")).alias("cell"))
    first = filed.groupBy("label", "size", "cell").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    edges = filed.join(first, ["label", "size", "cell"]).select(F.col("id").alias("a"), "b")
    groups = connected_components(edges).withColumnRenamed("component", "grp")
    members = hashed.select("id", F.col("copies").alias("weight"), F.col("unit").alias("data")).join(groups, "id")
    links = persist_table(link_groups(members, similar_vectors(cosine)), "links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = distinct.join(counts, "id", "left").join(components, "id", "left")
    found = found.select(
        "label", "embedding", F.coalesce("component", "id").alias("component_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = usable.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: ``vec_id, n_links, component_id, kept``."""
    return link_vectors(read_corpus_table(spark, data_dir, "embeddings"))
