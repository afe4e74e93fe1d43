"""Finds passages of benchmark items in training documents.

Rare runs of words that a document shares with an item seed the comparison. A
local alignment at the seeds then finds edited and paraphrased copies as well
as exact ones. A run is rare if few items have it, so instructions that all
items of a benchmark begin with seed nothing, while what is an item's own is
found however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlens.llm.passages import PassageIndex, words_of

SEED_WORDS = 3
MIN_SEEDS = 2
#: A seed is rare if so many pieces have it at most; a piece without such seeds keeps its rarest.
RARE_PIECES = 10
#: Share of an item's words, in order, that makes a copy.
MIN_COVERAGE = 0.6
#: Longer items are compared in pieces of equal size, of which so much must be there to count.
PIECE_WORDS = 200
PIECE_COVERAGE = 0.3
#: Shorter items are found word for word only.
MIN_WORDS = 5
#: Words of the items that are looked for at a time; more take further passes over the documents.
WORDS_PER_PASS = 1_000_000


def rare_index(pieces: Sequence[Sequence[str]]) -> PassageIndex:
    """Index of the pieces' rare seeds."""
    index = PassageIndex(pieces, SEED_WORDS)
    held = np.repeat(index.count, index.count)
    rarest = np.full(len(pieces), RARE_PIECES)
    least = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(least, index.passage, held)
    index.keep(held <= np.maximum(rarest, least)[index.passage])
    return index


class ItemIndex:
    """Finds benchmark items, given as lists of words, in texts."""

    def __init__(self, items: Sequence[Sequence[str]]):
        self.words = [len(words) for words in items]
        long = [k for k, size in enumerate(self.words) if size >= MIN_WORDS]
        self.owner, pieces = [], []
        for k in long:
            for piece in np.array_split(np.arange(self.words[k]), -(-self.words[k] // PIECE_WORDS)):
                self.owner.append(k)
                pieces.append(items[k][piece[0] : piece[-1] + 1])
        self.pieces = rare_index(pieces)
        # Items of one to four words, by their size.
        self.short = []
        for size in range(1, MIN_WORDS):
            if own := [k for k, words in enumerate(self.words) if words == size]:
                self.short.append((own, PassageIndex([items[k] for k in own], size)))

    def find(self, texts: Sequence[str]) -> list[tuple[int, int, float, int, int]]:
        """(text, item, coverage, first and last character), one for each text and item that it holds a copy of."""
        best: dict[tuple[int, int], dict[int, tuple[float, int, int]]] = {}
        for found in self.pieces.find(texts, PIECE_COVERAGE, MIN_SEEDS):
            own = best.setdefault((found.text, self.owner[found.passage]), {})
            own[found.passage] = max(own.get(found.passage, (0.0, 0, 0)), (found.coverage, found.start, found.end))
        out = []
        for (text, item), own in best.items():
            matched = sum(share * int(self.pieces.sizes[piece]) for piece, (share, _, _) in own.items())
            if matched >= MIN_COVERAGE * self.words[item]:
                out.append((text, item, matched / self.words[item], min(p[1] for p in own.values()), max(p[2] for p in own.values())))
        for items, index in self.short:
            exact = {}
            for found in index.exact(texts):
                exact.setdefault((found.text, items[found.passage]), (1.0, found.start, found.end))
            out.extend((*key, *place) for key, place in exact.items())
        return sorted(out)


def _items(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, list[str]]]]:
    """Items with their words, a bounded block at a time."""
    block: list[tuple[object, list[str]]] = []
    held = 0
    for row in benchmark.select(item_id, text).where(F.col(text).isNotNull()).distinct().orderBy(item_id, text).toLocalIterator():
        if words := words_of(row[1]):
            block.append((row[0], words))
            held += len(words)
        if held >= WORDS_PER_PASS:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Copies of benchmark items in documents: ``doc_id``, ``item_id``, ``coverage``, and the characters ``start`` to ``end``.

    One row per document row and item, the best copy; ``coverage`` is the share
    of the whole item's words. Items of fewer than five words match word for
    word, so a benchmark with answers like "yes" finds every text that says so:
    leave them out of ``benchmark`` if that isn't wanted. Null and empty texts
    match nothing; repeated items count once.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("item_id", benchmark.schema[item_id].dataType),
            T.StructField("coverage", T.DoubleType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
        ]
    )
    wire = to_arrow_schema(schema)
    parts = []
    for block in _items(benchmark, item_id, item_text):
        held = docs.sparkSession.sparkContext.broadcast((ItemIndex([words for _, words in block]), pa.array([item for item, _ in block])))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            index, items = held.value
            for batch in batches:
                found = index.find(batch.column(1).to_pylist())
                if found:
                    rows, own, *rest = zip(*found, strict=True)
                    columns = [batch.column(0).take(pa.array(rows)), items.take(pa.array(own)), *map(pa.array, rest)]
                    yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, wire, strict=True)], names=schema.names)

        parts.append(docs.where(F.col(text).isNotNull()).select(doc_id, text).mapInArrow(search, schema))
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold no copy of a benchmark item; rows with a null id are judged by nothing and stay."""
    leaks = find_leaks(docs, benchmark, doc_id, text).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs[doc_id] == leaks["_leak"], "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies of all benchmark items in all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
