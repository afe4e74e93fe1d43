"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are shares of kinds of
characters, word lengths and repeated words of the line and of the lines next
to it, and the label of the line before. The marginal probabilities that the
lines are good, weighted by the lines' lengths, give the document's quality,
which one logistic curve turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import chunks, codepoints, id_fold
from fleetlens.llm.samples import labelled_sample

#: Labelled rows of each class, at most, that a model is fitted on.
SAMPLE_PER_CLASS = 2_000
#: Kinds of ASCII characters whose share of a line is a feature.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"-()", "!", "#*$%&|<>@^~_=+/\\{}[]`")


def _kind_table() -> np.ndarray:
    table = np.full(129, len(KINDS), np.uint8)
    for kind, members in enumerate(KINDS):
        table[[ord(c) for c in members]] = kind
    table[32] = len(KINDS) + 1
    return table


def line_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, its length, and the number of lines of each text."""
    lines = [line for text in texts for line in text.split("\n")]
    count = np.fromiter((text.count("\n") + 1 for text in texts), np.int64, len(texts))
    points, starts = codepoints(lines)
    length = np.diff(np.append(starts, len(points))) - 1
    kinds = _kind_table()[np.minimum(points, 128)]
    size = np.maximum(length, 1)
    shares = [np.add.reduceat(kinds == kind, starts, dtype=np.int64) / size for kind in range(len(KINDS))]
    words = [line.split() for line in lines]
    total = np.fromiter(map(len, words), np.float64, len(lines))
    distinct = np.fromiter((len(set(own)) for own in words), np.float64, len(lines))
    some = np.maximum(total, 1)
    seen = np.fromiter((own == last for own, last in zip(lines, ["", *lines], strict=False)), np.float64, len(lines))
    first = np.cumsum(count) - count
    seen[first] = 0
    own = np.stack(
        [
            np.sqrt(shares[1]), np.sqrt(shares[2]), np.sqrt(shares[3]), np.sqrt(shares[4]), np.sqrt(shares[5]),
            shares[5] > 0.04, shares[1] > 0.4, 1 - distinct / some, np.maximum(0, 0.5 - distinct / some),
            np.log1p(total) / 5, np.minimum(length / some, 40) / 10, total == 0, seen,
        ],
        1,
    )
    above, below = np.roll(own, 1, 0), np.roll(own, -1, 0)
    above[first] = 0
    below[first + count - 1] = 0
    return np.hstack([np.ones((len(lines), 1)), own, above, below]), length, count


def _chains(count: np.ndarray) -> list[np.ndarray]:
    """For each step, the lines at that place of their text; texts with more lines come first."""
    first = (np.cumsum(count) - count)[np.argsort(-count, kind="stable")]
    left = -np.sort(-count)
    return [first[: np.searchsorted(-left, -step, side="left")] + step for step in range(int(count.max(initial=0)))]


def marginals(good: np.ndarray, moves: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``good``: log-odds of each line by itself; ``moves``: 2 x 2 log weights of
    the label before and the label. Returns the probability that each line is
    good and the expected number of each kind of move.
    """
    steps = _chains(count)
    own = np.stack([np.zeros(len(good)), good], 1)
    ahead, behind = np.zeros_like(own), np.zeros_like(own)
    for step, at in enumerate(steps):
        if step:
            last = ahead[at - 1]
            ahead[at] = np.logaddexp(last[:, :1] + moves[0], last[:, 1:] + moves[1]) + own[at]
        else:
            ahead[at] = own[at]
        ahead[at] -= ahead[at].max(1, keepdims=True)
    expected = np.zeros((2, 2))
    for step in range(len(steps) - 1, 0, -1):
        at = steps[step]
        after = own[at] + behind[at]
        behind[at - 1] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        behind[at - 1] -= behind[at - 1].max(1, keepdims=True)
        pairs = np.exp((joint := ahead[at - 1][:, :, None] + moves + after[:, None, :]) - joint.max((1, 2), keepdims=True))
        expected += (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
    both = ahead + behind
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50))), expected


@dataclass(frozen=True)
class LineQualityModel:
    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def quality(self, texts: Sequence[str]) -> np.ndarray:
        """Log-odds of the length-weighted share of good text."""
        out = []
        for run in chunks(texts):
            features, length, count = line_features(run)
            good, _ = marginals(features @ self.weights, self.moves, count)
            first = np.cumsum(count) - count
            weight = length + 1.0
            share = np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)
            out.append(np.log((share + 1e-4) / (1 - share + 1e-4)))
        return np.concatenate(out) if out else np.zeros(0)

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Probability that each text is of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.quality(texts) + self.offset, -50, 50)))


def train(texts: Sequence[str], quality: Sequence[int], prior: float, steps: int = 150, rate: float = 0.1) -> LineQualityModel:
    """Fit the field with each line labelled as its text, then the curve on the texts.

    ``prior`` is the share of good rows outside the sample. With a single
    class, every text gets the prior.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    labels = np.asarray(quality, np.float64)
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        width = line_features([""])[0].shape[1]
        return LineQualityModel(np.zeros(width), np.zeros((2, 2)), 0.0, float(np.log(prior / (1 - prior))))
    features, _, count = line_features(texts)
    truth = np.repeat(labels, count)
    inner = (count - 1).astype(float)
    moved = np.diag([(inner * (1 - labels)).sum(), (inner * labels).sum()])
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    held = [np.zeros(features.shape[1]), np.zeros((2, 2))]
    scale = [np.zeros(features.shape[1]), np.zeros((2, 2))]
    for step in range(1, steps + 1):
        good, expected = marginals(features @ weights, moves, count)
        pulls = [features.T @ (truth - good) / len(truth) - 1e-4 * weights, (moved - expected) / len(truth) - 1e-2 * moves]
        for value, pull, mean, square in zip((weights, moves), pulls, held, scale, strict=True):
            mean += 0.1 * (pull - mean)
            square += 0.01 * (pull * pull - square)
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = LineQualityModel(weights, moves)
    found = model.quality(texts)
    slope, offset = 1.0, 0.0
    for _ in range(30):  # Newton's method for two numbers
        chance = 1 / (1 + np.exp(-np.clip(slope * found + offset, -50, 50)))
        slack = chance * (1 - chance)
        curve = np.array([[(slack * found * found).sum(), (slack * found).sum()], [(slack * found).sum(), slack.sum()]]) + 1e-2 * np.eye(2)
        change = np.linalg.solve(curve, [((labels - chance) * found).sum() - 1e-2 * slope, (labels - chance).sum()])
        slope, offset = slope + np.clip(change[0], -1, 1), offset + np.clip(change[1], -1, 1)
    offset += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return LineQualityModel(weights, moves, float(slope), float(offset))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> LineQualityModel:
    """Fit on at most ``per_class`` documents of each class."""
    sample, prior = labelled_sample(docs, labels, label, per_class)
    return train(sample["text"].tolist(), sample["label"].tolist(), prior)


def score_quality(docs: DataFrame, model: LineQualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality.

    Null and empty texts count as one empty line. A column that is already
    called ``into`` is replaced; other columns, repeated rows and empty tables
    pass through as they are.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(held.value.score(batch.fillna("").tolist()))

    return docs.withColumn(into, score(F.col(text)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that learns from four of five labelled folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = id_fold("doc_id", 5) == 0
    model = fit(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
