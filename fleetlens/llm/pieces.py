"""SentencePiece encoding and decoding by suffix arrays.

A text falls into units that no piece crosses: a word with the spaces before
it, or a line break. All new units of a batch are put side by side and their
suffixes sorted. Binary search finds each piece's range of suffixes, and so
all places where the piece occurs. These edges, in order of position, say
which neighbouring symbols may merge. Merges are then relaxed best first, as
byte-pair models prescribe, in all units at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import chunks, ragged

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters of new units that are indexed at a time.
INDEX_CHARS = 300_000
#: Characters of units that a Python worker remembers before it starts afresh.
MEMORY_CHARS = 4_000_000
#: Longer units merge one by one from a heap.
LONG_UNIT = 48


class PieceModel:
    """Pieces of a byte-pair model with byte fallback and no normalisation."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = {*self.bytes.tolist(), *(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if model.is_unknown(int(self.bytes[0])):
            raise ValueError(f"{path} has no pieces for bytes")
        # Best first; equal scores don't occur in byte-pair models.
        own = sorted((i for i in ids if i not in special), key=lambda i: (-model.get_score(i), i))
        self.ids = np.array(own, np.int32)
        self.pieces = [model.id_to_piece(i) for i in own]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces):
            raise ValueError(f"{path} has pieces that run across words or lines")
        self.out = [b""] * len(ids)
        for i, piece in zip(own, self.pieces, strict=True):
            self.out[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.out[i] = bytes([b])

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids; control pieces have none, and broken bytes become U+FFFD."""
        return b"".join(map(self.out.__getitem__, ids)).decode("utf-8", "replace")[1:]


class Encoder:
    """Encodes texts and remembers the units it has seen."""

    _UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def __init__(self, model: PieceModel):
        self.model = model
        alphabet = sorted({c for p in model.pieces for c in p})
        self.codes = np.array([ord(c) for c in alphabet], np.uint32)
        self.longest = max(map(len, model.pieces))
        # Characters of a piece as one or more 64-bit words, so that words compare as texts do.
        self.bits = (len(alphabet) + 1).bit_length()
        self.per_word = 63 // self.bits
        self.lengths = np.array([len(p) for p in model.pieces])
        table = np.zeros((len(model.pieces), self.longest), np.int64)
        for row, piece in zip(table, model.pieces, strict=True):
            row[: len(piece)] = self._code(np.array([ord(c) for c in piece], np.uint32))
        self.low = self._pack(table)
        filled = np.where(np.arange(self.longest) < self.lengths[:, None], table, (1 << self.bits) - 1)
        self.high = self._pack(filled)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.flat, self.begin, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _code(self, points: np.ndarray) -> np.ndarray:
        """1 and up for characters of pieces, 0 for all others."""
        at = np.minimum(np.searchsorted(self.codes, points), len(self.codes) - 1)
        return np.where(self.codes[at] == points, at + 1, 0)

    def _pack(self, rows: np.ndarray) -> list[np.ndarray]:
        words = []
        for first in range(0, self.longest, self.per_word):
            word = np.zeros(len(rows), np.int64)
            for k in range(first, first + self.per_word):
                word = (word << self.bits) | (rows[:, k] if k < self.longest else 0)
            words.append(word)
        return words

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """For each position and length, the rank of the piece there, or the number of pieces."""
        padded = np.concatenate((codes, np.zeros(self.longest, codes.dtype)))
        suffixes = self._pack(np.lib.stride_tricks.sliding_window_view(padded, self.longest)[: len(codes)])
        order = np.lexsort(suffixes[::-1])
        ordered = [word[order] for word in suffixes]

        def search(wanted: list[np.ndarray], after: bool) -> np.ndarray:
            low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(order))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(order) - 1)
                less = np.full(len(low), after)
                for own, word in zip(ordered[::-1], wanted[::-1], strict=True):
                    found = own[middle]
                    less = (found < word) | (found == word) & less
                less &= low < high
                low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
            return low

        first, last = search(self.low, False), search(self.high, True)
        count = last - first
        rank = np.repeat(np.arange(len(count)), count)
        edges = np.full((len(codes) + 1, self.longest + 1), len(count), np.int32)
        edges[order[ragged(first, count)], self.lengths[rank]] = rank
        return edges

    def _learn(self, units: list[str]) -> None:
        """Encode new units and remember them."""
        text = "".join(units)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        stops = np.cumsum(sizes)
        self.held += len(points)
        edges = self._edges(self._code(points))
        none = len(self.lengths)
        after = np.arange(1, len(points) + 2)  # where the symbol at a position ends
        alive = np.ones(len(points), bool)
        stop = np.repeat(stops, sizes)
        wide = self.longest

        def rank(start: np.ndarray) -> np.ndarray:
            """Rank of the piece that a symbol and the next one make."""
            middle = after[start]
            end = after[np.minimum(middle, len(points))]
            length = end - start
            fits = (middle < stop[start]) & (length <= wide)
            return np.where(fits, edges[start, np.where(fits, length, 0)], none)

        short = np.flatnonzero(sizes <= LONG_UNIT)
        before = np.arange(-1, len(points))
        at = ragged((stops - sizes)[short], sizes[short])
        groups = np.repeat(np.arange(len(short)), sizes[short])
        keys = np.full(len(points), none, np.int64)
        keys[at] = rank(at)
        while len(at):
            first = np.flatnonzero(np.diff(groups, prepend=-1))
            merit = keys[at] * (1 << 32) + at
            best = np.minimum.reduceat(merit, first)
            left = (best & 0xFFFFFFFF)[best >> 32 < none]
            going = np.repeat(best >> 32 < none, np.diff(np.append(first, len(at))))
            gone = after[left]
            alive[gone], keys[gone] = False, none
            after[left] = after[gone]
            before[np.minimum(after[left], len(points))] = left
            keys[left] = rank(left)
            back = before[left]
            back = back[(back >= 0) & (stop[np.maximum(back, 0)] == stop[left])] if len(left) else back
            keys[back] = rank(back)
            going &= alive[at]
            at, groups = at[going], groups[going]
        for unit in np.flatnonzero(sizes > LONG_UNIT):
            self._merge(int(stops[unit] - sizes[unit]), int(stops[unit]), after, before, alive, edges)

        starts = np.flatnonzero(alive)
        found = edges[starts, np.minimum(after[starts] - starts, wide)]
        ids = np.where(found < none, self.model.ids[np.minimum(found, none - 1)], -1).astype(np.int32)
        count = np.ones(len(ids), np.int64)
        strange = np.flatnonzero(ids < 0)
        if len(strange):
            raw = [chr(points[starts[i]]).encode("utf-8", "surrogatepass") for i in strange]
            count[strange] = list(map(len, raw))
            place = np.cumsum(count) - count
            ids = np.repeat(ids, count)
            ids[ragged(place[strange], count[strange])] = self.model.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        ends = np.concatenate(([0], np.cumsum(count)))
        bounds = np.searchsorted(starts, np.concatenate(([0], stops)))
        begin = ends[bounds]
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units)), strict=True))
        self.begin = np.concatenate((self.begin, begin[:-1] + len(self.flat)))
        self.size = np.concatenate((self.size, np.diff(begin)))
        self.flat = np.concatenate((self.flat, ids))

    def _merge(self, first: int, stop: int, after: np.ndarray, before: np.ndarray, alive: np.ndarray, edges: np.ndarray) -> None:
        """The same merges for one long unit, from a heap."""
        none, wide = len(self.lengths), self.longest

        def offer(start: int) -> tuple[int, int, int] | None:
            middle = int(after[start])
            if middle < stop and (end := int(after[middle])) - start <= wide and (rank := int(edges[start, end - start])) < none:
                return rank, start, end
            return None

        heap = [pair for start in range(first, stop) if (pair := offer(start))]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            start = pair[1]
            if not alive[start] or offer(start) != pair:
                continue
            alive[after[start]] = False
            after[start] = pair[2]
            if pair[2] < stop:
                before[pair[2]] = start
            for near in (start, int(before[start])):
                if near >= first and (pair := offer(near)):
                    heappush(heap, pair)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each text has."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for run in chunks(texts):
            if self.held > MEMORY_CHARS:
                self._forget()
            own = [self._UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in run]
            units = list(chain.from_iterable(own))
            at = np.fromiter(map(self.known.get, units, repeat(-1)), np.int64, len(units))
            new = np.flatnonzero(at < 0)
            if len(new):
                unknown = [units[i] for i in new]
                for part in chunks(list(dict.fromkeys(unknown)), INDEX_CHARS):
                    self._learn(part)
                at[new] = list(map(self.known.get, unknown))
            size = self.size[at]
            ids.append(self.flat[ragged(self.begin[at], size)])
            ends = np.cumsum([0, *map(len, own)])
            counts.append(np.diff(np.concatenate(([0], np.cumsum(size)))[ends]))
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=1)
def _encoder(model: PieceModel) -> Encoder:
    """A Python worker keeps the encoder, and the units it knows, for its next tasks with the same model."""
    return Encoder(model)


def encode_and_decode(text: Column, model: PieceModel, spark: SparkSession) -> Column:
    """``ids`` of the text's pieces and ``decoded``, the text made from them again."""
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, counts = _encoder(held.value).encode(batch.fill_null("").to_pylist())
            ends = np.cumsum(counts)
            decoded = pa.array([held.value.decode(ids[a:b].tolist()) for a, b in zip(ends - counts, ends, strict=True)], pa.string())
            offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), decoded], ["ids", "decoded"])

    return F.when(text.isNotNull(), encode(text))


def add_pieces(docs: DataFrame, text: str = "text", model_file: str | None = None) -> DataFrame:
    """Add ``pieces``, the ids of each whole text, and ``decoded``, the text made from them again.

    Null texts have null in both, empty texts no pieces. ``model_file`` is by
    default the 32,000-piece model in the folder that TOKENIZER_DIR names; only
    Spark's driver reads it. Columns with these names are replaced.
    """
    model = PieceModel(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    coded = docs.withColumn("_coded", encode_and_decode(F.col(text), model, docs.sparkSession))
    return coded.withColumns({"pieces": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as piece ids, and whether these give the text back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return add_pieces(docs).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip")
    )
