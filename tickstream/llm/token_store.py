"""A store of token ids: documents compressed one by one with a shared dictionary.

A store is a folder of three Parquet tables:

* ``dictionary``: one row with the zstandard dictionary, its hash, and the bytes per id.
* ``blocks``: consecutive documents in ascending key order. ``payload`` holds their compressed
  id arrays end to end, ``offsets`` where each begins, so one document can be read alone.
* ``parts``: for every written part the number of ids before it.

Ids are little-endian unsigned integers. Every document ends with the end id.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstream.llm.corpus import bounded_sample, read_corpus_table
from tickstream.llm.shipping import ship_package
from tickstream.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 4096
# Entries that a Python worker keeps at most: about 100 bytes for a word, 200 for a run.
CACHED_WORDS, CACHED_RUNS = 300_000, 900_000
SAMPLE_BYTES = 32 << 10
# How such a tokenizer cuts text before merging: contractions, letter runs, single digits, the rest.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ASCII_RUNS = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")
# A word that ends in a letter or digit, and the ASCII signs after it, which are a run of their own.
# The lower case of one letter, "İ", ends in a mark that would join that run.
_ENDING = re.compile(r"(.*(?!İ)[^\W_])([!-/:-@\[-`{-~]+)", re.DOTALL)
_encoders: dict[bytes, WordEncoder] = {}
BLOCK_SCHEMA = (
    "part int, first_id long, last_id long, doc_ids array<long>, starts array<long>, "
    "offsets array<long>, payload binary, dictionary_hash string"
)


class WordEncoder(dict):
    """Serialized ids by word: each distinct word is encoded once and then looked up.

    No token spans white space, so a text's ids are its words' ids in a row. Runs of letters and
    of signs have a cache of their own, because most new words are made of known runs.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.type, self.dtype = ("H", "<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else ("I", "<u4")
        rules = json.loads(spec).get("pre_tokenizer") or {}
        self.letter_runs = any(r.get("pattern", {}).get("Regex") == LETTER_RUNS for r in rules.get("pretokenizers", []))
        self.runs: dict[str, bytes] = {}

    def _run(self, run: str) -> bytes:
        """Ids of lower-case ASCII letters, of one digit, or of ASCII signs."""
        found = self.runs.get(run)
        if found is None:
            found = self.runs[run] = array(self.type, [t.id for t in self.tokenizer.model.tokenize(run)]).tobytes()
        return found

    def _whole(self, word: str) -> bytes:
        """Ids of any other word, its lower-casing left to the tokenizer, whose rules differ from Python's."""
        found = self.runs.get(word)
        if found is None:
            found = self.runs[word] = array(self.type, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return found

    def __missing__(self, word: str) -> bytes:
        if not self.letter_runs or "'" in word or "<|" in word:
            found = self._whole(word)
        elif word.isascii() and word.isprintable():
            run = word.lower()
            found = self._run(run) if run.isalpha() else b"".join(map(self._run, _ASCII_RUNS.findall(run)))
        elif ending := _ENDING.fullmatch(word):
            found = self._whole(ending[1]) + self._run(ending[2])
        else:
            found = self._whole(word)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as bytes, the same as encoding it in one piece."""
        if len(self) > CACHED_WORDS:
            self.clear()
        if len(self.runs) > CACHED_RUNS:
            self.runs.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def load_encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer, kept with its words for the life of a Python process."""
    key = hashlib.sha256(spec.encode()).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(spec)
    return _encoders[key]


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    """A tokenizer's JSON; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def train_dictionary(docs: DataFrame, spec: str, max_rows: int = 1_000, size: int = 64 << 10) -> bytes:
    """A compression dictionary from the first ``SAMPLE_BYTES`` of the id arrays of about ``max_rows`` texts.

    With too few documents to train on it is empty, and compression works without one.
    """
    ship_package(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast(spec)

    def serialize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(broadcast.value)
        for pdf in batches:
            yield pd.DataFrame({"ids": [encoder.encode(t)[:SAMPLE_BYTES] for t in pdf["text"]]})

    texts = bounded_sample(docs.where(F.length("text") > 0).select("text"), F.col("text"), max_rows).distinct()
    samples = sorted(bytes(r[0]) for r in texts.mapInPandas(serialize, "ids binary").collect())
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_store(docs: DataFrame, path: str, spec: str, end_id: int = 1, level: int = 3) -> None:
    """Encode ``text`` of ``doc_id, text`` rows and write them in ascending ``doc_id`` order.

    NULL counts as an empty text, which is its end id alone. Repeated keys are all kept, side
    by side; rows without a key couldn't be found again and are left out. The texts are dealt out
    by ranges of keys, so the order needs no single task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    dictionary = train_dictionary(docs, spec)
    digest = hashlib.sha256(dictionary).hexdigest()
    width = int(load_encoder(spec).dtype[-1])
    settings = spark.sparkContext.broadcast((spec, dictionary))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(settings.value[0])
        shared = settings.value[1]
        compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, done = TaskContext.get().partitionId(), 0
        ids, starts, frames, size = [], [], [], 0

        def block() -> pd.DataFrame:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            row = (part, ids[0], ids[-1], ids, starts, offsets, b"".join(frames), digest)
            return pd.DataFrame([row], columns=["part", "first_id", "last_id", "doc_ids", "starts", "offsets", "payload", "dictionary_hash"])

        for pdf in batches:
            for doc_id, text in zip(pdf["doc_id"].tolist(), pdf["text"], strict=True):
                raw = encoder.encode(text or "") + end
                ids.append(doc_id)
                starts.append(done)
                frames.append(compressor.compress(raw))
                done += len(raw) // len(end)
                size += len(frames[-1])
                if size >= BLOCK_BYTES or len(ids) >= BLOCK_DOCS:
                    starts.append(done)
                    yield block()
                    ids, starts, frames, size = [], [], [], 0
        if ids:
            starts.append(done)
            yield block()

    keyed = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    in_order = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    in_order.mapInPandas(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary), width)], "hash string, data binary, width int").write.parquet(f"{path}/dictionary")
    # One row for every task that wrote: few, whatever the number of documents.
    written = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").groupBy("part").agg(F.max(F.element_at("starts", -1)).alias("n"))
    totals = sorted((r["part"], r["n"]) for r in written.collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in totals])]).tolist()
    parts = [(part, start) for (part, _), start in zip(totals, before[:-1], strict=True)]
    spark.createDataFrame(parts, "part int, part_start long").write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, ids``: each document's first position and its ids as 32-bit integers.

    With ``doc_ids``, only the blocks whose key range holds one of them are read, and only the
    frames of those documents are decompressed.
    """
    ship_package(spark)
    digest, dictionary, width = spark.read.parquet(f"{path}/dictionary").first()
    settings = spark.sparkContext.broadcast(bytes(dictionary))
    wanted = None if doc_ids is None else set(doc_ids)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = settings.value
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        for pdf in batches:
            for part_start, keys, starts, offsets, payload, used in pdf.itertuples(index=False, name=None):
                if used != digest:
                    raise ValueError(f"a block of {path} was written with another dictionary")
                rows = []
                for i, doc_id in enumerate(keys):
                    if wanted is None or doc_id in wanted:
                        raw = decompressor.decompress(payload[offsets[i] : offsets[i + 1]])
                        rows.append((doc_id, part_start + starts[i], np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if doc_ids is not None:
        ranges = F.lit(False)
        for doc_id in sorted(wanted):
            ranges = ranges | F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
        blocks = blocks.where(ranges)
    # ``parts`` has one row per written file, so it is small enough to send everywhere.
    placed = blocks.join(F.broadcast(spark.read.schema("part int, part_start long").parquet(f"{path}/parts")), "part")
    columns = placed.select("part_start", "doc_ids", "starts", "offsets", "payload", "dictionary_hash")
    return columns.mapInPandas(documents, "doc_id long, start long, ids binary")


def document_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to a new store and describe what it holds.

    Returns ``doc_id, start, n_tokens, ids_crc32`` as read back from the store's files.
    """
    path = new_work_dir(spark, "token-store")
    write_token_store(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), path, read_tokenizer())
    stored = read_token_store(spark, path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return stored.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
