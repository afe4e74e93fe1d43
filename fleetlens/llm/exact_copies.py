"""Exact duplicates by progressive refinement.

Documents are told apart by the cheapest property first: the length of their
text, then a hash of its beginning, and last a hash of all of it. Only texts
that share both length and beginning with another one are hashed whole.

Which groups are shared is known to the scan through a table of marks with one
bit for each hash cell. It has a fixed greatest size, so it can be broadcast,
and no text moves between machines. Two groups may share a cell; the whole hash
tells their texts apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.groups import join_groups
from fleetlens.llm.storage import stored

#: Characters of a text's beginning that the second step compares.
PREFIX_CHARS = 256
#: The marks cover 2 to the power of this many cells, 64 in a row: 2^20 rows at most.
CELL_BITS = 26

#: What ``document_groups`` returns, for engines that can hold all texts at once.
DOCUMENT_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def _cell(*key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - CELL_BITS)


def _marks(rows: DataFrame, *key: str) -> DataFrame:
    """Cells in which a group of two or more rows lies: ``(_word, _bits)``, 64 cells in a row."""
    shared = rows.groupBy(*key).count().where("count > 1").select(_cell(*key).alias("cell"))
    return shared.groupBy(F.shiftright("cell", 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("cell").bitwiseAND(63).cast("int"))).alias("_bits")
    )


def _marked(rows: DataFrame, marks: DataFrame, *key: str) -> DataFrame:
    """``rows`` with ``_shared``: whether the row's cell is marked."""
    cell = _cell(*key)
    bit = F.getbit("_bits", cell.bitwiseAND(63).cast("int")) == 1
    return (
        rows.withColumn("_at", F.shiftright(cell, 6))
        .join(F.broadcast(marks), F.col("_at") == F.col("_word"), "left")
        .withColumn("_shared", F.coalesce(bit, F.lit(False)))
        .drop("_at", "_word", "_bits")
    )


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row without its text, with ``keep_id``, ``group_size`` and ``kept``.

    Rows are copies if their texts are identical; a null text counts as empty.
    Of each group the row with the largest id is kept, and exactly one row if
    several have this id. Null ids are below all others; ``keep_id`` is null in
    a group without ids. All columns but the text come along; those already
    called ``keep_id``, ``group_size`` or ``kept`` are replaced, and names that
    begin with an underscore are kept for the operator.
    """
    others = [c for c in docs.columns if c not in (text, "keep_id", "group_size", "kept")]
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(*others, whole.alias("_text"), F.octet_length(whole).alias("_length"))
    texts = texts.withColumn("_prefix", F.xxhash64(F.substring("_text", 1, PREFIX_CHARS)))

    sizes = stored(texts.select("_length", "_prefix"), "text-sizes")
    same_length = _marked(sizes, _marks(sizes, "_length"), "_length").where("_shared")
    same_prefix = _marks(same_length, "_length", "_prefix")

    refined = _marked(texts, same_prefix, "_length", "_prefix")
    rows = stored(
        refined.select(*others, F.when(F.col("_shared"), F.sha2("_text", 256)).alias("_hash"), F.monotonically_increasing_id().alias("_row")),
        "text-hashes",
    )
    alone = rows.where("_hash is null").withColumns({"keep_id": F.col(doc_id), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    hashed = rows.where("_hash is not null")
    best = hashed.groupBy("_hash").agg(F.max(F.struct(F.col(doc_id).alias("id"), F.col("_row").alias("row"))).alias("_best"), F.count("*").alias("group_size"))
    grouped = join_groups(hashed, stored(best, "text-groups"), "_hash", "group_size")
    copies = grouped.withColumns({"keep_id": F.col("_best.id"), "kept": F.col("_row") == F.col("_best.row")})
    columns = [*others, "keep_id", "group_size", "kept"]
    return alone.select(*columns).union(copies.select(*columns))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: the copy that stays, the number of copies, and the text's SHA-256."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return mark_copies(docs.select("doc_id", "text", digest.alias("text_sha256"))).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
