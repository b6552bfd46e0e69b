"""Sampled SentencePiece segmentations, reproducible by row key, and their exact decoding.

All pieces that occur in a text form a lattice. Forward filtering sums the weight of every way
to reach each position; backward sampling then draws one segmentation with probability in
proportion to its weight. The draws depend on the row's key and the place in the text alone.
Pieces never reach past a space or line break, so the lattice is built once per distinct word.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.corpus import code_points, read_corpus_table, text_slices
from tickstream.llm.shipping import ship_package

MODEL_FILE = "piece_bpe_32k.model"
_UNITS = re.compile(r" ?[^ \n]+|[ \n]")
_SPACE = "▁"
_SLOT_BITS = 20
# Distinct words are handled together up to this many characters, which bounds the lattice's memory.
GROUP_CHARS = 500_000
# Longer words are handled one by one, this many characters at a time.
LONG_WORD = 512
_LONG_STEP = 100_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_lattices: dict[tuple[int, float], PieceLattice] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: well-spread 64-bit values from counters."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PieceLattice:
    """Samples segmentations under a SentencePiece model, and decodes them.

    A merge-based model has no piece probabilities: its scores are ranks. A piece's weight is
    therefore ``(1 + rank) ** -sharpness``. Characters without a piece are written as bytes.
    """

    def __init__(self, model: bytes, sharpness: float):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(size)]
        self.bytes_of = np.array([b""] * size, dtype=object)
        self.byte_id = np.zeros(256, np.int32)
        texts, ids = [], []
        for i, name in enumerate(names):
            if sp.is_byte(i):
                self.byte_id[int(name[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(name[3:5], 16)])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or _SPACE in name[1:]):
                texts.append(name.replace(_SPACE, " "))
                ids.append(i)
                self.bytes_of[i] = texts[-1].encode()
        self.longest = max(map(len, texts))
        hashes = np.array([self._rolling(code_points(t))[0, -1] for t in texts], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        # A piece is found by the top bits of its hash, or else by the low bits.
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.more_slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slots[self.hashes >> np.uint64(64 - _SLOT_BITS)] = np.arange(len(self.hashes))
        crowded = np.flatnonzero(self.slots[self.hashes >> np.uint64(64 - _SLOT_BITS)] != np.arange(len(self.hashes)))
        self.more_slots[self.hashes[crowded] & np.uint64((1 << _SLOT_BITS) - 1)] = crowded
        if len(self._find(self.hashes)[0]) != len(self.hashes):
            raise ValueError("two pieces of the vocabulary share both slots")
        ranks = np.array([max(0.0, -sp.get_score(int(i))) for i in self.ids])
        self.weights = -sharpness * np.log1p(ranks)
        self.byte_weight = -sharpness * np.log1p(size)

    @staticmethod
    def _rolling(chars: np.ndarray) -> np.ndarray:
        """Hash of the one piece made of all of ``chars``, grown character by character."""
        h = np.zeros((1, 1), np.uint64)
        for c in chars:
            h = PieceLattice._extend(h, np.uint64(c))
        return h

    @staticmethod
    def _extend(h: np.ndarray, c: np.ndarray) -> np.ndarray:
        h = (h ^ (c + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        return h ^ h >> np.uint64(29)

    def _find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and where those stand in the piece arrays."""
        at = self.slots[h >> np.uint64(64 - _SLOT_BITS)]
        found = self.hashes[at] == h
        missed = np.flatnonzero(~found)
        second = self.more_slots[h[missed] & np.uint64((1 << _SLOT_BITS) - 1)]
        hit = self.hashes[second] == h[missed]
        at[missed[hit]], found[missed[hit]] = second[hit], True
        found = np.flatnonzero(found)
        return found, at[found]

    def _filter(self, units: list[str]) -> tuple[np.ndarray, ...]:
        """Forward filtering of all units at once.

        Characters are laid out by position, then by unit, longest first, so that each step
        works on one run of memory. Returns each unit's row and length, where each position
        begins, and for every character the piece ids and cumulative chances by length.
        """
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        order = np.argsort(-lengths, kind="stable")
        row_of = np.empty_like(order)
        row_of[order] = np.arange(len(order))
        active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max() + 1), side="right")
        offset = np.concatenate([[0], np.cumsum(active)])
        position = np.repeat(np.arange(len(active)), active)
        row = np.arange(offset[-1]) - offset[position]
        chars = np.empty(offset[-1], np.uint64)
        within = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        chars[offset[within] + np.repeat(row_of, lengths)] = code_points("".join(units))
        score = np.full((len(chars), self.longest), -np.inf, np.float32)
        piece = np.zeros((len(chars), self.longest), np.int32)
        # A character that is no piece of its own is kept as a negative code point until bytes are written.
        score[:, 0], piece[:, 0] = self.byte_weight, -1 - chars.astype(np.int32)
        h = np.zeros(len(chars), np.uint64)
        for k in range(min(self.longest, len(active))):
            fits = row < np.append(active, np.zeros(k + 1, np.int64))[position + k]
            position, row, h = position[fits], row[fits], h[fits]
            end = offset[position + k] + row
            h = self._extend(h, chars[end])
            found, at = self._find(h)
            score[end[found], k], piece[end[found], k] = self.weights[at], self.ids[at]
        mass = np.zeros(len(chars), np.float32)
        for j, n in enumerate(active):
            here, width = slice(offset[j], offset[j] + n), min(j + 1, self.longest)
            total = score[here, :width]
            for k in range(min(j, self.longest)):
                total[:, k] += mass[offset[j - k - 1] : offset[j - k - 1] + n]
            top = total.max(axis=1)
            chance = np.cumsum(np.exp(total - top[:, None]), axis=1)
            mass[here] = top + np.log(chance[:, -1])
            score[here, :width] = chance / chance[:, -1:]
            score[here, width:] = 2.0
        return row_of, lengths, offset, piece, score

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and how many belong to each text."""
        split = [_UNITS.findall(" " + t) if t else [] for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        which, units = pd.factorize(np.array([u for s in split for u in s], dtype=object))
        if not len(which):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        key = _mix(np.repeat(seeds.astype(np.uint64), counts) + within.astype(np.uint64) * _GOLDEN)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        taken, drawn = np.zeros(len(which), np.int64), []
        short = np.flatnonzero(lengths <= LONG_WORD)
        group = np.full(len(units), -1)
        group[short] = np.cumsum(lengths[short]) // GROUP_CHARS
        for g in np.unique(group[short]):
            members, rows = np.flatnonzero(group == g), np.flatnonzero(group[which] == g)
            drawn += self._draw(list(units[members]), np.searchsorted(members, which[rows]), rows, key[rows])
        for unit in np.flatnonzero(lengths > LONG_WORD):
            chars = code_points(units[unit])
            mass = self._long_masses(chars)
            for row in np.flatnonzero(which == unit):
                found = self._draw_long(chars, mass, key[row])
                drawn.append((np.full(len(found), row), np.arange(len(found)), found))
        for row, step, _ in drawn:  # steps of a row come in ascending order, so the last one stays
            taken[row] = step + 1
        ids, after = np.zeros(taken.sum(), np.int32), np.cumsum(taken)
        for row, step, found in drawn:  # drawn from the last piece to the first
            ids[after[row] - step - 1] = found
        per_text = np.diff(np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(counts)])])
        return self._write_bytes(ids, per_text)

    def _draw(self, units: list[str], which: np.ndarray, row: np.ndarray, key: np.ndarray) -> list[tuple]:
        """Backward sampling of many words at once: (rows, step, piece ids), the last piece first."""
        row_of, lengths, offset, piece, chance = self._filter(units)
        position, unit, drawn = lengths[which] - 1, row_of[which], []
        while len(row):
            key = _mix(key + _GOLDEN)
            u = (key >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            at = offset[position] + unit
            k = (chance[at] <= u[:, None]).sum(axis=1)
            drawn.append((row, len(drawn), piece[at, k]))
            position = position - k - 1
            more = position >= 0
            position, unit, row, key = position[more], unit[more], row[more], key[more]
        return drawn

    def _ending(self, chars: np.ndarray, start: int, end: int) -> list[list[tuple[int, float, int]]]:
        """The pieces that end at each position from ``start`` to ``end``: (length, weight, id)."""
        first = max(0, start - self.longest + 1)
        part = chars[first:end].astype(np.uint64)
        ending = [[(1, self.byte_weight, -1 - int(c))] for c in chars[start:end]]
        h = np.zeros(len(part), np.uint64)
        for k in range(min(self.longest, len(part))):
            h = self._extend(h[: len(part) - k], part[k:])
            found, at = self._find(h)
            inside = found + k + first >= start
            for j, w, i in zip((found[inside] + k + first - start).tolist(), self.weights[at[inside]].tolist(), self.ids[at[inside]].tolist(), strict=True):
                if k == 0:
                    ending[j][0] = (1, w, i)
                else:
                    ending[j].append((k + 1, w, i))
        return ending

    def _long_masses(self, chars: np.ndarray) -> np.ndarray:
        """Forward filtering of one long word: the log weight of all ways to reach each position."""
        mass = np.zeros(len(chars) + 1)
        recent = [0.0]  # the masses before the next character, as far back as a piece reaches
        for start in range(0, len(chars), _LONG_STEP):
            for pieces in self._ending(chars, start, min(start + _LONG_STEP, len(chars))):
                totals = [w + recent[-n] for n, w, _ in pieces]
                top = max(totals)
                recent.append(top + math.log(sum(math.exp(t - top) for t in totals)))
            end = min(start + _LONG_STEP, len(chars))
            mass[start + 1 : end + 1] = recent[start - end :]
            recent = recent[-self.longest :]
        return mass

    def _draw_long(self, chars: np.ndarray, mass: np.ndarray, key: np.uint64) -> np.ndarray:
        """Backward sampling of one long word: its piece ids, the last piece first."""
        drawn, position = [], len(chars)
        while position:
            start = max(0, position - _LONG_STEP)
            ending = self._ending(chars, start, position)
            reach = mass[max(0, start - self.longest) : position + 1].tolist()
            shift = max(0, start - self.longest)
            chances = (_mix(key + np.arange(start, position, dtype=np.uint64) * _GOLDEN) >> np.uint64(11)) / 2.0**53
            chances = chances.tolist()
            while position > start:
                left = chances[position - 1 - start]
                for n, w, i in ending[position - 1 - start]:
                    left -= math.exp(w + reach[position - n - shift] - reach[position - shift])
                    if left < 0:
                        break
                drawn.append(i)
                position -= n
        return np.array(drawn, np.int32)

    def _write_bytes(self, ids: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = np.flatnonzero(ids < 0)
        if not len(raw):
            return ids, per_text
        codes, which = np.unique(-1 - ids[raw], return_inverse=True)
        encoded = [chr(c).encode("utf-8", "surrogatepass") for c in codes]
        size = np.ones(len(ids), np.int64)
        size[raw] = np.fromiter(map(len, encoded), np.int64, len(encoded))[which]
        ends = np.cumsum(size)
        out = np.repeat(ids, size)
        flat = self.byte_id[np.frombuffer(b"".join(encoded[w] for w in which), np.uint8)]
        out[out < 0] = flat
        return out, np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])])

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, character for character."""
        return b"".join(self.bytes_of[ids]).decode("utf-8", "surrogatepass")[1:]


def load_lattice(model: bytes, sharpness: float) -> PieceLattice:
    """The lattice of a model, built once per Python process."""
    key = (hash(model), sharpness)
    if key not in _lattices:
        _lattices.clear()
        _lattices[key] = PieceLattice(model, sharpness)
    return _lattices[key]


def read_model(model_file: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def sample_pieces(
    docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", sharpness: float = 1.0, seed: int = 0
) -> DataFrame:
    """``docs`` with ``pieces`` (ids of one sampled segmentation) and ``lossless``.

    Rows with equal keys and texts get equal pieces; another ``seed`` gives other samples.
    NULL and empty texts have no pieces. ``lossless`` says that decoding the pieces gave the
    text back. Columns of these two names in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("pieces", "lossless")]
    seeded = docs.select(*(F.col(f"`{c}`") for c in kept), F.xxhash64(F.col(key).cast("string"), F.lit(seed)).alias("pieces"))
    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema.add("pieces", T.ArrayType(T.IntegerType())).add("lossless", "boolean")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = load_lattice(broadcast.value, sharpness)
        for batch in batches:
            seeds = batch.column(len(kept)).to_numpy(zero_copy_only=False).view(np.uint64)
            for start, texts in text_slices(batch.column(kept.index(text)).to_pylist()):
                ids, sizes = lattice.sample(texts, seeds[start : start + len(texts)])
                ends = np.concatenate([[0], np.cumsum(sizes)])
                same = [lattice.decode(ids[a:b]) == t for a, b, t in zip(ends[:-1], ends[1:], texts, strict=True)]
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                own = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns[: len(kept)], pieces, pa.array(same)], names=[*kept, "pieces", "lossless"])

    return seeded.mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sampled segmentation of every document: ``doc_id, n_pieces, pieces, lossless``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sample_pieces(docs, read_model())
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")
