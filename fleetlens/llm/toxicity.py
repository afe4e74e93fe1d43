"""Toxicity scores from subword embeddings.

A text is the bag of its words' character n-grams, with the word's ends as
characters. Every n-gram hashes to a vector; the vectors are averaged and a
linear softmax tells the two classes apart. Vectors and softmax are trained
together, so a misspelling that training never saw still shares most of its
vectors with the word that it stands for.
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
ORDERS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
#: Averages over hundreds of n-grams are small; this brings them to the softmax's range.
GAIN = 30.0
#: Steps of an epoch.
BATCHES = 8


def _grams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram order: bucket at each character, whether an n-gram starts there, text starts."""
    points, starts = codepoints([text.lower() for text in texts])
    low = points < 128
    letter = (points >= 97) & (points <= 122) | (points >= 48) & (points <= 57)
    chars = np.where(low & ~letter, 32, points).astype(np.uint64)
    gaps = np.concatenate(([0], np.cumsum(chars == 32)))
    hashed = chars
    for order in range(2, max(ORDERS) + 1):
        if len(chars) < order:
            return
        hashed = hashed[: len(chars) - order + 1] * np.uint64(0x100000001B3) + chars[order - 1 :]
        if order in ORDERS:
            buckets = ((hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            inner = gaps[order - 1 : len(chars)] - gaps[1 : len(chars) - order + 2]
            yield buckets, inner == 0, starts


def _bags(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct buckets of each text with their share of its n-grams: (text, bucket, share)."""
    rows, buckets, shares = [], [], []
    done = 0
    for run in chunks(texts):
        keys = []
        for found, valid, starts in _grams(run):
            at = np.flatnonzero(valid)
            text = np.searchsorted(starts, at, side="right") - 1
            keys.append((text << BUCKET_BITS) | found[at])
        key, count = np.unique(np.concatenate(keys or [np.zeros(0, np.int64)]), return_counts=True)
        text = key >> BUCKET_BITS
        total = np.bincount(text, count, minlength=len(run))
        rows.append((text + done).astype(np.int32))
        buckets.append((key & ((1 << BUCKET_BITS) - 1)).astype(np.int32))
        shares.append((count / total[text]).astype(np.float32))
        done += len(run)
    return tuple(np.concatenate(x) for x in (rows, buckets, shares))


class _Adam:
    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.step = value, rate, 0
        self.mean, self.square = np.zeros_like(value), np.zeros_like(value)

    def update(self, gradient: np.ndarray) -> None:
        self.step += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        mean = self.mean / (1 - 0.9**self.step)
        square = self.square / (1 - 0.99**self.step)
        self.value -= self.rate * mean / (np.sqrt(square) + 1e-8)


@dataclass(frozen=True)
class ToxicityModel:
    """The embeddings times the softmax's weights: what each n-gram adds to the log-odds."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Probability that each text is toxic; a text without n-grams gets the bias alone."""
        out = []
        for run in chunks(texts):
            total, count = np.zeros(len(run)), np.zeros(len(run))
            for buckets, valid, starts in _grams(run):
                inside = starts < len(buckets)
                at = starts[inside]
                total[inside] += np.add.reduceat(self.weights[buckets] * valid, at, dtype=np.float64)
                count[inside] += np.add.reduceat(valid, at, dtype=np.int64)
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50))))
        return np.concatenate(out) if out else np.zeros(0)


def train(texts: Sequence[str], toxic: Sequence[int], prior: float, epochs: int = 30, decay: float = 1e-2) -> ToxicityModel:
    """Fit vectors and softmax together. ``prior`` is the share of toxic rows outside the sample.

    With a single class there is nothing to tell apart: every text gets the prior.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    labels = np.asarray(toxic, np.float32)
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(prior / (1 - prior))))
    text, bucket, part = _bags(texts)
    # An n-gram of one or two texts says nothing about others.
    common = np.bincount(bucket, minlength=1 << BUCKET_BITS) > 2
    kept = common[bucket]
    slots = np.cumsum(common) - 1
    text, bucket, part = text[kept], slots[bucket[kept]], part[kept] * GAIN
    rng = np.random.default_rng(7)
    size = int(common.sum())
    vectors = _Adam(rng.normal(0, 0.05, (size, DIMENSIONS)).astype(np.float32), 0.05)
    softmax = _Adam(rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), 0.02)
    bias = _Adam(np.zeros(2, np.float32), 0.02)
    truth = np.stack([1 - labels, labels], 1)
    order = rng.permutation(len(labels))
    groups = []
    for members in np.array_split(order, max(1, min(BATCHES, len(labels) // 32))):
        place = np.full(len(labels), -1)
        place[members] = np.arange(len(members))
        inside = place[text] >= 0
        groups.append((place[text[inside]], bucket[inside], part[inside], truth[members]))
    for _ in range(epochs):
        for rows, grams, shares, wanted in groups:
            per_gram = vectors.value @ softmax.value
            logits = np.stack([np.bincount(rows, shares * per_gram[grams, c], len(wanted)) for c in (0, 1)], 1) + bias.value
            odds = np.exp(logits - logits.max(1, keepdims=True))
            miss = ((odds / odds.sum(1, keepdims=True) - wanted) / len(wanted)).astype(np.float32)
            pull = np.bincount(grams, shares * miss[rows, 1], size).astype(np.float32)
            pull = np.stack([-pull, pull], 1)  # what one class gains the other loses
            softmax_gradient = vectors.value.T @ pull
            vectors.update(pull @ softmax.value.T + decay / len(labels) * vectors.value)
            softmax.update(softmax_gradient)
            bias.update(miss.sum(0))
    per_gram = vectors.value @ softmax.value
    offset = np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[common] = GAIN * (per_gram[:, 1] - per_gram[:, 0])
    return ToxicityModel(
        weights,
        float(bias.value[1] - bias.value[0] + offset),
    )


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` documents of each class."""
    sample, prior = labelled_sample(docs, labels, label, per_class)
    return train(sample["text"].tolist(), sample["label"].tolist(), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic.

    Null and empty texts get the model's score for no words. A column that is
    already called ``into`` is replaced; other columns, repeated rows and empty
    tables pass through as they are.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(held.value.score(batch.fillna("").tolist()))

    return docs.withColumn(into, score(F.col(text)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that learns from two of three labelled folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = id_fold("doc_id", 3) == 1
    model = fit(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
