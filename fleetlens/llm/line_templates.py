"""Removal of lines that recur across documents, by a tree of log templates.

As in log parsing, a line goes down a tree of fixed depth: first by its number
of words, then by its leading words. Words with digits are variable fields. In
a leaf, one more run of words, up to a fifth of a line that isn't short, may
vary as well: the line stands for one template for each place of that run. Such
a run is a field only once three different lines fill it, so that no line goes
for being like a single other one. The words that stay the same must be enough
to tell a template from data: short lines, rows of numbers and other lines that
are mostly fields recur only word for word. A template that occurs in more than
one document is boilerplate. Its lines stay in the document with the smallest
id and are dropped from all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.batches import chunks, codepoints, ragged
from fleetlens.llm.groups import join_groups
from fleetlens.llm.storage import stored

#: Words at the start of a line that, after the number of words, lead through the tree.
LEADING_WORDS = 4
#: So many words of a template must be the same; shorter lines recur word for word only.
MIN_WORDS = 5
#: The same, as a share of the line's words.
CONSTANT_SHARE = 0.5
#: Share of a line's words that may vary besides words with digits, and the fewest words of such a line.
VARIABLE_SHARE = 0.2
VARIABLE_WORDS = 10
#: Different lines that show that a run of words varies.
FILLINGS = 3

_BASE = 0x5851F42D4C957F2D
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FIELD = 1


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


class LineKeys(NamedTuple):
    """Places of the lines with a word (``filled``) and of those with a template (``told``).

    For each of the latter: its leaf, the template with fields only where the
    line has digits, the number of its templates with a varying run, and these.
    """

    filled: np.ndarray
    told: np.ndarray
    leaves: np.ndarray
    wholes: np.ndarray
    count: np.ndarray
    templates: np.ndarray


def line_keys(lines: Sequence[str]) -> LineKeys:
    """Keys of the lines; leaves and templates are 64-bit hashes.

    Sums over the characters so far give the hash of any run of words in one
    step. Lines that are mostly fields stand for no template.
    """
    points, starts = codepoints(lines)
    space = (points == 32) | (points >= 9) & (points <= 13)
    end = space.copy()
    end[1:] &= ~space[:-1]
    end[0] = False
    # One character ends each word; words with digits are that character alone.
    word = np.cumsum(end) - end
    numeric = np.zeros(int(end.sum()) + 1, bool)
    numeric[word[(points >= 48) & (points <= 57)]] = True
    letter = ((points | 32) >= 97) & ((points | 32) <= 122) | (points >= 0xC0) & ((points < 0x2000) | (points >= 0x2C00))
    constant = np.zeros(len(numeric), bool)
    constant[word[letter]] = True
    constants = np.concatenate(([0], np.cumsum(constant & ~numeric)))
    field = numeric[word]
    kept = end | ~space & ~field
    codes = np.where(end & field, _FIELD, np.where(end, 32, points))[kept].astype(np.uint64)
    ends = np.concatenate(([0], np.flatnonzero(end[kept]) + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(codes + np.uint64(77)) * _powers(_BASE, len(codes) + 1)[:-1], dtype=np.uint64)))
    back = _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)

    def run(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` up to ``last``."""
        return (sums[ends[last]] - sums[ends[first]]) * back[ends[first]]

    first = np.searchsorted(np.flatnonzero(end), starts)
    size = np.diff(np.append(first, len(ends) - 1))
    filled = np.flatnonzero(size)
    same = constants[first + size] - constants[first]
    told = np.flatnonzero((size >= MIN_WORDS) & (same >= np.maximum(MIN_WORDS, size * CONSTANT_SHARE)))
    first, size = first[told], size[told]
    leaves = _mixed(run(first, first + LEADING_WORDS) + _mixed(size.astype(np.uint64)))
    wholes = _mixed(run(first, first + size) ^ leaves)
    gap = np.where(size < VARIABLE_WORDS, 0, (size * VARIABLE_SHARE).astype(np.int64))
    count = np.where(gap == 0, 0, -(-(size - LEADING_WORDS) // np.maximum(1, gap)))
    place = ragged(np.zeros(len(count), np.int64), count)
    owner = np.repeat(np.arange(len(count)), count)
    first, size, gap, leaf = first[owner], size[owner], gap[owner], leaves[owner]
    open_ = first + LEADING_WORDS + place * gap
    close = np.minimum(open_ + gap, first + size)
    templates = _mixed(_mixed(run(first, open_) ^ leaf) + run(close, first + size) + _mixed(place.astype(np.uint64)))
    same = constants[first + size] - constants[first] - constants[close] + constants[open_]
    enough = same >= np.maximum(MIN_WORDS, size * CONSTANT_SHARE)
    count = np.bincount(owner[enough], minlength=len(count))
    return LineKeys(filled, told, leaves.view(np.int64), wholes.view(np.int64), count, templates[enough].view(np.int64))


def parsed_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line with a word: ``doc``, ``line`` (hash), ``leaf``, ``whole`` and ``templates``."""
    schema = T.StructType(
        [
            T.StructField("doc", docs.schema[doc_id].dataType),
            T.StructField("line", T.LongType()),
            T.StructField("leaf", T.LongType()),
            T.StructField("whole", T.LongType()),
            T.StructField("templates", T.ArrayType(T.LongType())),
        ]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in chunks(batch.column(1).to_pylist()):
                lines = [own.split("\n") for own in run]
                owner = np.repeat(np.arange(done, done + len(run)), [len(own) for own in lines])
                done += len(run)
                flat = [line for own in lines for line in own]
                keys = line_keys(flat)
                hashes = np.fromiter((xxhash.xxh64_intdigest(flat[i].encode(), 42) for i in keys.filled), np.uint64, len(keys.filled)).view(np.int64)
                # A line without a template stands for itself.
                leaves, wholes, count = hashes.copy(), hashes.copy(), np.zeros(len(hashes), np.int64)
                told = np.searchsorted(keys.filled, keys.told)
                leaves[told], wholes[told], count[told] = keys.leaves, keys.wholes, keys.count
                offsets = pa.array(np.concatenate(([0], np.cumsum(count))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owner[keys.filled])),
                        pa.array(hashes),
                        pa.array(leaves),
                        pa.array(wholes),
                        pa.ListArray.from_arrays(offsets, pa.array(keys.templates)),
                    ],
                    names=schema.names,
                )

    return docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(doc_id, text).mapInArrow(parse, schema)


def recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to drop, as ``doc`` and ``line``: those whose template a document with a smaller id has."""
    ends = F.min("doc").alias("keeper"), F.max("doc").alias("last")
    lines = stored(parsed_lines(docs, doc_id, text), "line-templates")
    shared = lines.groupBy("leaf").agg(*ends, F.count("*").alias("rows")).where("keeper < last").select("leaf", "rows")
    crowded = stored(join_groups(lines, shared, "leaf", "rows").select("doc", "line", "whole", "templates"), "line-templates")
    each = crowded.select("doc", "line", "whole", F.explode(F.concat(F.array("whole"), "templates")).alias("template"))
    filled = each.groupBy("template", "whole").agg(*ends, F.count("*").alias("rows"))
    found = filled.groupBy("template").agg(
        F.min("keeper").alias("keeper"), F.max("last").alias("last"), F.count("*").alias("fillings"), F.sum("rows").alias("rows")
    )
    recurring = stored(found.where((F.col("keeper") < F.col("last")) & ((F.col("fillings") == 1) | (F.col("fillings") >= FILLINGS))), "line-templates")
    return join_groups(each, recurring.select("template", "keeper", "rows"), "template", "rows").where("doc > keeper").select("doc", "line")


def drop_recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take recurring lines out of the texts and add ``dropped_lines``, their number.

    Texts without such lines stay as they are; null texts stay null. Rows with
    the same id count as one document. Rows with a null id keep all lines and
    make no template recur. A column already called ``dropped_lines`` is replaced.
    """
    gone = recurring_lines(docs, doc_id, text).groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_gone", F.xxhash64(line)))
    return (
        docs.join(gone, docs[doc_id] == gone["_doc"], "left")
        .withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
        .withColumn("dropped_lines", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)))
        .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join("_kept", "\n")))
        .drop("_doc", "_gone", "_kept")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that documents before them hold as well."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_recurring_lines(docs.select("doc_id", "text")).select("doc_id", "dropped_lines", "text")
