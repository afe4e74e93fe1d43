"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[pd.DataFrame, float]:
    """``text`` and ``label`` of at most ``per_class`` documents of each class, and the share of label 1 among all labels.

    The labels that come first by a hash of ``doc_id`` are drawn before any
    text is read, so that only the drawn texts leave the scan. Labels other
    than 0 and 1 and documents with a null text are passed over.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = [row for c in sorted(counts) for row in known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()]
    ids = docs.sparkSession.createDataFrame(drawn, known.schema)
    texts = docs.where(F.col("text").isNotNull()).join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label")
    rows = texts.toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    return rows[["text", "label"]], counts.get(1, 0) / max(1, sum(counts.values()))
