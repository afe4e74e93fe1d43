"""Near-duplicate documents by SimHash and pigeonring filtering.

A fingerprint has 64 bits, cut into eight segments on a ring. If two
fingerprints differ in at most two bits, then from some segment on, every run
of ``l`` segments differs in at most ``l * 2 / 8`` bits. The first three
segments of that chain are therefore equal, which gives the join keys; the
longer runs of the chain drop most pairs before all bits are compared.

A cloud of near copies can put very many fingerprints under one key. Those
aren't paired: two fingerprints differ in at most two bits exactly if they
meet after each has flipped at most one, so grouping all one-bit variants
links them with work that grows with their number, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 8
#: Keys with more fingerprints than this are linked by variants instead of pairs.
MAX_PAIRED = 16

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; 0 without words.

    A bit is set if it is in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = (ends - sizes + 1).tolist()
    ends = ends[min(width, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=False)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 65536):
        part = hashes[first : first + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes))
    return int(bits.view(">i8")[0])


def fingerprints(text: Column, width: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for own in texts:
            yield pd.Series([simhash(x, width) for x in own], dtype="int64")

    return batch(text)


def _segment(value: Column, start: Column | int, count: int = 1) -> Column:
    """``count`` segments from segment ``start`` on around the ring."""
    bits = 64 // SEGMENTS
    turn = (F.lit(start) if isinstance(start, int) else start) * bits
    turned = F.when(turn == 0, value).otherwise(
        F.call_function("shiftleft", value, turn).bitwiseOR(F.call_function("shiftrightunsigned", value, 64 - turn))
    )
    return F.shiftrightunsigned(turned, 64 - bits * count)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fp`` within two bits of each other.

    Every link is a true one. Fingerprints under crowded keys get a link to the
    smallest that they meet instead of one to each, which keeps components the same.
    """
    exact = (SEGMENTS - 1) // MAX_BITS
    starts = F.array(*map(F.lit, range(SEGMENTS)))
    keys = prints.select("fp", F.explode(starts).alias("start")).withColumn("chain", _segment(F.col("fp"), F.col("start"), exact))
    crowds = keys.groupBy("start", "chain").count().where("count > 1")
    shared = keys.join(crowds, ["start", "chain"]).checkpoint()

    few = shared.where(F.col("count") <= MAX_PAIRED)
    pairs = few.select("start", "chain", F.col("fp").alias("a")).join(few.select("start", "chain", F.col("fp").alias("b")), ["start", "chain"]).where("a < b")
    apart = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(True)
    for length in range(exact + 1, SEGMENTS):
        within = within & (F.bit_count(_segment(apart, F.col("start"), length)) <= length * MAX_BITS // SEGMENTS)
    paired = pairs.where(within).where(F.bit_count(apart) <= MAX_BITS).select("a", "b")

    many = shared.where(F.col("count") > MAX_PAIRED).select("fp").distinct()
    flips = F.array(F.lit(0), *(F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)))
    variants = many.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("met"))
    hubs = variants.groupBy("met").agg(F.min("fp").alias("a"), F.max("fp").alias("top")).where("a != top").select("met", "a")
    return paired.union(variants.join(hubs, "met").where("a != fp").select("a", F.col("fp").alias("b")).distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``, the smallest id that its links reach.

    Null, empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows stay rows of one component. Null ids are never the smallest;
    a component of null ids alone has a null id.
    """
    marked = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), width).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(prints))
    grouped = prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fp", "component_id").checkpoint()
    return marked.join(named, "fp")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each component: that with the smallest id.

    Of rows that repeat this id, one stays. Rows with a null id can't be told
    apart and all stay.
    """
    roots = near_duplicates(docs.where(F.col(doc_id).isNotNull()), doc_id, text).where("doc_id = component_id")
    kept = roots.select(F.col("doc_id").alias("_id")).distinct()
    first = docs.join(kept, docs[doc_id] == kept["_id"], "left_semi").dropDuplicates([doc_id])
    return first.union(docs.where(F.col(doc_id).isNull()))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are linked by two bits or fewer."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
