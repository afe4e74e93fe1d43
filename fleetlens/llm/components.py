"""Connected components of a graph too large for one machine.

Alternating star steps: every node first hands its larger neighbours, then its
smaller ones, to the smallest node it knows, until each component is a star
around its smallest node. All steps are joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """Tells whether two sets of distinct edges are the same, up to a hash."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node of ``links`` reaches: rows ``(node, root)``, one per node.

    Links with a null end or equal ends, repeated links and links in both
    directions are harmless. An empty table gives an empty one.
    """
    high, low = F.greatest(F.col(a), F.col(b)), F.least(F.col(a), F.col(b))
    edges = links.where(F.col(a) != F.col(b)).select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
