"""Turns raw documents into clean, deduplicated and tokenised training data.

Each stage takes the documents that the stage before kept. Between stages they
are written as Parquet to the shared folder, so that a lost executor costs no
more than the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import decontaminate, line_templates, pieces, quality_rules, simhash
from fleetlens.llm.storage import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge(docs.select(*COLUMNS)).where("kept").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; ``n_chars`` follows the text."""
    return line_templates.drop_recurring_lines(docs.select(*COLUMNS)).selectExpr(
        "doc_id", "text", "lang", "source", "if(dropped_lines > 0, cast(length(text) as bigint), n_chars) as n_chars"
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return simhash.keep_first(docs.select(*COLUMNS))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.drop_leaks(docs.select(*COLUMNS), benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their SentencePiece pieces."""
    return pieces.add_pieces(docs.select(*COLUMNS)).selectExpr("*", "size(pieces) as n_pieces", "decoded <=> text as round_trip").drop("decoded")


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
