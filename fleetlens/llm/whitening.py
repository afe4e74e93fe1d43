"""Whitened embeddings from exact variances (polarisation).

Entries are whole numbers on a grid, so their squares can be summed without
rounding. One pass adds up the squared centred values of each dimension and of
the sum of each two dimensions. As ``var(a + b) = var(a) + var(b) + 2 cov(a, b)``,
the differences of these variances are the covariances. Rounding starts where
the finished matrix is handed to ``eigh``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored

#: Steps of the grid in one unit of an entry.
GRID = 64
#: Entries beyond so many steps count as that many, so that sums of squares fit.
BOUND = 1 << 24
#: Vectors whose squares are added as 64-bit numbers, before the totals grow on as Python's integers.
ROWS_PER_SUM = 1_024
COMPONENTS = 16
#: A direction with less than this share of the largest variance is flat: there is nothing to scale up.
FLAT = 1e-10


@dataclass
class Whitening:
    """Centre and directions of a set of distinct grid vectors.

    ``centre`` is the whole number nearest each dimension's mean and ``rest``
    the sum of what the vectors exceed it by. ``directions`` has one column for
    each component, already divided by its standard deviation.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    explained: list[float]
    identity_error: float


def on_grid(embedding: Column) -> Column:
    """The entries' grid steps, rounded down; null if the vector or an entry is null, NaN or infinite."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    bounded = lambda c: F.greatest(F.least(c.cast("double") * GRID, F.lit(float(BOUND))), F.lit(-float(BOUND)))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(bounded(c)).cast("int")))


def squared_sums(steps: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension (on the diagonal) and of each two dimensions' sum (above it)."""
    size = steps.shape[1]
    total = np.zeros((size, size), object)
    for first in range(0, len(steps), ROWS_PER_SUM):
        rows = steps[first : first + ROWS_PER_SUM]
        part = np.zeros((size, size), np.int64)
        for a in range(size):
            both = rows[:, a:] + rows[:, a, None]
            both[:, 0] = rows[:, a]
            part[a, a:] = np.einsum("ij,ij->j", both, both)
        total += part
    return total


def covariance(squares: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """The covariance matrix from exact sums of squares, each entry rounded once."""
    size = len(rest)
    sums = [int(r) for r in rest]
    # n * n times each variance.
    spread = [[n * squares[a, b] - (sums[a] + (a != b) * sums[b]) ** 2 if a <= b else 0 for b in range(size)] for a in range(size)]
    found = np.zeros((size, size))
    for a in range(size):
        found[a, a] = spread[a][a] / (n * n)
        for b in range(a + 1, size):
            found[a, b] = found[b, a] = (spread[a][b] - spread[a][a] - spread[b][b]) / (2 * n * n)
    return found


def fit_whitening(vectors: DataFrame, steps: str, components: int = COMPONENTS) -> Whitening:
    """Fit on every distinct vector of the column ``steps``; all have the same length.

    Equal or no vectors give a whitening without components.
    """
    distinct = stored(vectors.select(F.col(steps).alias("steps")).distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("steps").alias("dimension", "step")).groupBy("dimension").agg(F.sum("step").alias("total"), F.count("*").alias("n"))
    by_dimension = sums.orderBy("dimension").collect()
    n = by_dimension[0]["n"] if by_dimension else 0
    totals = [row["total"] for row in by_dimension]
    centre = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    rest = np.array([t - n * int(c) for t, c in zip(totals, centre)], np.int64)
    if n < 2:
        return Whitening(n, centre, rest, np.zeros((len(centre), 0)), [], 0.0)

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centre), len(centre)), object)
        for batch in batches:
            if len(batch):
                total += squared_sums(np.stack(batch["steps"]).astype(np.int64) - centre)
        a, b = np.triu_indices(len(centre))
        yield pd.DataFrame({"a": a, "b": b, "squares": [Decimal(int(x)) for x in total[a, b]]})

    matrix = np.zeros((len(centre), len(centre)), object)
    for row in distinct.mapInPandas(squares, "a int, b int, squares decimal(38,0)").groupBy("a", "b").agg(F.sum("squares").alias("squares")).collect():
        matrix[row["a"], row["b"]] = int(row["squares"])
    found = covariance(matrix, rest, n)
    variances, directions = np.linalg.eigh(found)
    largest = np.arange(len(variances))[::-1][:components]
    largest = largest[variances[largest] > FLAT * variances[-1]]
    scaled = directions[:, largest] / np.sqrt(variances[largest])
    error = np.abs(scaled.T @ found @ scaled - np.eye(len(largest))).max(initial=0.0)
    return Whitening(n, centre, rest, scaled, (variances[largest] / np.trace(found)).tolist(), float(error))


def whitened(steps: Column, fit: Whitening) -> Column:
    """Struct of ``deviation`` and ``whitened``, the vector's place along each component.

    ``deviation`` is the exact sum over the dimensions of ``(n * step - total)``
    squared; it is null where it exceeds a long.
    """

    @F.pandas_udf("deviation long, whitened array<double>")
    def batch(column: pd.Series) -> pd.DataFrame:
        if not len(column):
            return pd.DataFrame({"deviation": pd.Series([], dtype="Int64"), "whitened": pd.Series([], dtype=object)})
        own = np.stack(column).astype(np.int64) - fit.centre
        squares, mixed = (own * own).sum(1).astype(object), (own @ fit.rest).astype(object)
        deviations = fit.n * (fit.n * squares - 2 * mixed) + sum(int(r) ** 2 for r in fit.rest)
        places = (own - fit.rest / fit.n) @ fit.directions
        return pd.DataFrame({"deviation": pd.Series([d if d < 1 << 63 else None for d in deviations], dtype="Int64"), "whitened": list(places)})

    # Else Spark would run it a second time to filter by its result.
    return batch.asNondeterministic()(steps)


def whiten(vectors: DataFrame, embedding: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """``vectors`` with ``deviation`` and ``whitened``, and the fit behind them.

    Rows whose vector is null, or holds a null or non-finite entry, are left
    out, as are vectors that don't have the most frequent length (of two equally
    frequent ones the smaller). Repeated vectors count once in the fit, and each
    row gets its result. Columns already called ``deviation`` or ``whitened``
    are replaced, and names that begin with an underscore are kept for the
    operator.
    """
    placed = vectors.withColumn("_steps", on_grid(F.col(embedding))).where("_steps is not null")
    lengths = placed.groupBy(F.size("_steps").alias("length")).count().orderBy(F.desc("count"), "length").first()
    placed = placed.where(F.size("_steps") == (lengths["length"] if lengths else 0))
    fit = fit_whitening(placed, "_steps", components)
    found = placed.withColumn("_found", whitened(F.col("_steps"), fit))
    return found.withColumns({"deviation": F.col("_found.deviation"), "whitened": F.col("_found.whitened")}).drop("_steps", "_found"), fit


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's place along the 16 strongest components, one row each."""
    rows, fit = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
    shares = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
