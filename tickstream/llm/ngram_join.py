"""Similarity self-join of documents on word n-grams, by chosen paths.

Documents are sets of five-word shingles, embedded as MinHash signatures. A run starts from all
sets and splits them again and again: each bucket picks a few signature places at random, about
one over the similarity sought, and sets that agree there stay together. Buckets that have
become small are compared by brute force on their signatures; a bucket that stays large however
often it is split holds true near copies. Runs are repeated until a pair at the threshold is
found with the target recall. What was found is then compared exactly on the whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.corpus import code_points, persist_table, read_corpus_table, text_slices
from tickstream.llm.linking import connected_components, link_groups
from tickstream.llm.shipping import ship_package

SHINGLE_WORDS = 5
PLACES = 64  # length of a signature
SMALL = 32  # sets that a bucket may hold to be compared by brute force
DEPTH = 6
_SPREAD = np.random.default_rng(5).integers(1, 1 << 62, PLACES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingle_hashes(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's five-word shingles.

    Words end at white space. A text with fewer than five words is one shingle; one without
    words has none.
    """
    out = []
    for text in texts:
        chars = code_points(text).astype(np.uint64)
        blank = (chars == 32) | (chars - np.uint64(9) <= 4)
        inside = np.flatnonzero(~blank)
        if not len(inside):
            out.append(np.zeros(0, np.uint64))
            continue
        first = np.concatenate([[True], np.diff(inside) > 1])
        begins = np.flatnonzero(first)
        place = (np.arange(len(inside)) - np.repeat(begins, np.diff(np.append(begins, len(inside))))).astype(np.uint64)
        words = _mix(np.add.reduceat(_mix(chars[inside] + (place << np.uint64(21)) + np.uint64(1)), begins))
        width = min(SHINGLE_WORDS, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            hashes = _mix(hashes * np.uint64(31) + words[k : len(words) - width + 1 + k])
        out.append(np.unique(hashes))
    return out


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document a key of its shingle set, and its MinHash signature."""
    for pdf in batches:
        ids = pdf["doc_id"].to_numpy()
        for start, texts in text_slices(pdf["text"].tolist()):
            sets = shingle_hashes(texts)
            there = np.flatnonzero([len(s) for s in sets])
            if not len(there):
                continue
            begins = np.cumsum([0, *(len(sets[i]) for i in there[:-1])])
            hashes = np.concatenate([sets[i] for i in there])
            least = np.stack([np.minimum.reduceat(hashes * a >> np.uint64(32), begins) for a in _SPREAD], axis=1).astype("<u4")
            keys = np.stack([np.add.reduceat(hashes, begins), np.bitwise_xor.reduceat(_mix(hashes), begins)], axis=1)
            yield pd.DataFrame({"doc_id": ids[start + there], "set_key": [k.tobytes() for k in keys], "signature": [s.tobytes() for s in least]})


def runs_needed(similarity: float, recall: float, depth: int) -> int:
    """Runs after which a pair of that similarity has shared a bucket with probability ``recall``."""
    alive, two = 1.0, 1 / similarity - 1
    for _ in range(depth):
        one = similarity * alive
        alive = (1 - two) * one + two * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def _split(rows: DataFrame, similarity: float) -> DataFrame:
    """One more level: each bucket's sets by their values in one or two places it picks."""

    def child(k: int) -> Column:
        place = F.pmod(F.xxhash64("path", F.lit(k)), F.lit(PLACES)).cast("int")
        return F.xxhash64("path", F.lit(k), F.substring("signature", place * 4 + 1, F.lit(4)))

    second = F.pmod(F.xxhash64("path", F.lit("second")), F.lit(1 << 20)) < F.lit(int((1 / similarity - 1) * (1 << 20)))
    return rows.select("id", F.explode(F.when(second, F.array(child(0), child(1))).otherwise(F.array(child(0)))).alias("path"))


def _brute_force(least_match: int):
    """Ties the sets of small buckets whose signatures agree in ``least_match`` places or more."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            sizes = pdf["ids"].map(len).to_numpy()
            for n in np.unique(sizes):
                rows = np.flatnonzero(sizes == n)
                for part in np.array_split(rows, math.ceil(len(rows) * n * n * PLACES / (1 << 25))):
                    ids = np.stack(pdf["ids"].to_numpy()[part])
                    values = np.frombuffer(b"".join(b"".join(s) for s in pdf["signatures"].to_numpy()[part]), "<u4").reshape(len(part), n, PLACES)
                    near = (values[:, :, None] == values[:, None]).sum(axis=3) >= least_match
                    root = np.broadcast_to(np.arange(n), (len(part), n))
                    while True:
                        lower = np.where(near, root[:, None], n).min(axis=2)
                        if np.array_equal(lower, root):
                            break
                        root = lower
                    to = np.take_along_axis(ids, root, axis=1)
                    found.append(pd.DataFrame({"a": ids[ids != to], "b": to[ids != to]}))
            yield pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return compare


def candidate_edges(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``a, b``: edges that connect the sets which chosen paths bring together.

    ``sets`` has ``id`` and ``signature``. Rows that stay alone in their bucket drop out at once.
    """
    # Buckets of documents that share much of their text stay large down to the last level.
    runs = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs_needed(similarity, recall, depth=DEPTH)).cast("long")))
    rows, edges = sets.select("id", "signature", runs.alias("path")), None
    slack = 3 * math.sqrt(similarity * (1 - similarity) / PLACES)
    for level in range(1, DEPTH + 1):
        split = _split(rows, similarity)
        shared = split.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
        buckets = persist_table(split.join(shared, "path"), "buckets")
        small = buckets.where(F.col("n") <= SMALL).join(sets.select("id", "signature"), "id")
        gathered = small.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("id", "signature"))).alias("m"))
        near = gathered.select(F.col("m.id").alias("ids"), F.col("m.signature").alias("signatures"))
        found = near.mapInPandas(_brute_force(math.floor((similarity - slack) * PLACES)), "a long, b long")
        edges = found if edges is None else edges.unionByName(found)
        large = buckets.where(F.col("n") > SMALL)
        if large.isEmpty():
            return edges
        rows = large.select("id", "path").join(sets.select("id", "signature"), "id")
    return edges.unionByName(large.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")))


def similar_sets(similarity: float):
    """Compares lists of serialized hash sets: which pairs reach the Jaccard similarity."""

    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = ([np.frombuffer(x, np.uint64) for x in side] for side in (left, right))
        size_a, size_b = (np.array([len(x) for x in side]) for side in (a, b))
        row_a, row_b = np.repeat(np.arange(len(a)), size_a), np.repeat(np.arange(len(b)), size_b)
        a, b = np.concatenate(a), np.concatenate(b)
        shared = np.intersect1d(a, b)
        both = np.zeros((len(size_a), len(size_b)), np.float32)
        if len(shared):
            at_a, at_b = (np.minimum(np.searchsorted(shared, x), len(shared) - 1) for x in (a, b))
            keep_a, keep_b = shared[at_a] == a, shared[at_b] == b
            at_a, row_a, at_b, row_b = at_a[keep_a], row_a[keep_a], at_b[keep_b], row_b[keep_b]
            for low in range(0, len(shared), 8192):
                width = min(8192, len(shared) - low)
                one, two = np.zeros((len(size_a), width), np.float32), np.zeros((len(size_b), width), np.float32)
                for matrix, rows, at in ((one, row_a, at_a), (two, row_b, at_b)):
                    here = (at >= low) & (at < low + width)
                    matrix[rows[here], at[here] - low] = 1
                both += one @ two.T
        return both >= similarity * (size_a[:, None] + size_b - both) - 1e-6

    return compare


def _serialize_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = pdf[["id", "grp", "weight"]].copy()
        out["data"] = [s.tobytes() for _, texts in text_slices(pdf["text"].tolist()) for s in shingle_hashes(texts)]
        yield out


def join_similar(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``docs`` has a unique integer ``doc_id`` and ``text``. Two documents are linked when the
    Jaccard similarity of their five-word shingles is at least ``similarity``; ``n_links``
    counts the linked documents, copies included, and ``class_id`` is the smallest ``doc_id``
    that links reach. Texts without words (NULL, empty, blank) are linked with nothing. Rows that
    repeat a ``doc_id`` get equal answers.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = persist_table(texts.where("doc_id is not null").mapInPandas(_describe, "doc_id long, set_key binary, signature binary"), "signatures")
    # Equal sets are one: a large group of copies takes part once.
    grouped = described.groupBy("set_key").agg(F.min(F.struct("doc_id", "signature")).alias("s"), F.count(F.lit(1)).alias("copies"))
    sets = persist_table(grouped.select("set_key", F.col("s.doc_id").alias("id"), F.col("s.signature").alias("signature"), "copies"), "sets")
    groups = connected_components(candidate_edges(sets, similarity, recall)).withColumnRenamed("component", "grp")
    chosen = groups.join(sets.select("id", F.col("copies").alias("weight")), "id").join(texts.withColumnRenamed("doc_id", "id"), "id")
    members = chosen.select("id", "grp", "weight", "text").mapInPandas(_serialize_sets, "id long, grp long, weight long, data binary")
    links = persist_table(link_groups(members, similar_sets(similarity)), "links")
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    of_set = (
        sets.select("set_key", "id", "copies")
        .join(counts, "id", "left")
        .join(classes, "id", "left")
        .select("set_key", F.coalesce("component", "id").alias("class_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = described.select("doc_id", "set_key").join(of_set, "set_key")
    linked = linked.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return texts.select("doc_id").join(linked, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: ``doc_id, class_id, n_links``, one row per document."""
    return join_similar(read_corpus_table(spark, data_dir, "documents"))
