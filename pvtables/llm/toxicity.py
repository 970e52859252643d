"""Toxicity of texts from the character n-grams of their words.

Every n-gram has a vector, a text is the average of its n-grams' vectors, and a
linear softmax turns the average into a probability.  Vectors and softmax are
trained together.  A misspelt word shares most n-grams with the right one and so
scores alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvtables.llm.batches import text_slices
from pvtables.llm.ngrams import ngram_buckets

SIZES = (3, 4, 5, 6)
BITS = 17
# Standard errors between the labels at which an n-gram counts half.
SURE_FROM = 5.0
DIMENSIONS = 8
# Neutral n-grams added to every text, so that a few n-grams don't decide a short one.
NEUTRAL = 400
SCALE = 100
STEPS = 300
BATCH = 64
RATE = 0.02
VECTOR_RATE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Each n-gram's part in the difference of the two logits, and the constant part."""

    weights: np.ndarray
    bias: float
    # Whether it has learnt from texts of both labels.
    tells_apart: bool

    def score(self, text: bytes | None) -> float:
        found = distinct_ngrams(text)
        logit = self.bias + SCALE * float(self.weights[found].sum()) / (len(found) + NEUTRAL)
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def distinct_ngrams(text: bytes | None) -> np.ndarray:
    found = np.zeros(1 << BITS, bool)
    for buckets in ngram_buckets(text, SIZES, BITS):
        found[buckets] = True
    return np.flatnonzero(found)


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of texts labelled 1 (toxic) or 0.

    The n-grams of each text are found on the executors and collected, so the
    caller bounds the sample.  Rows with a null label are ignored and null texts
    are empty.  Without any rows the model gives every text 0.5; with one label
    alone it learns little more than that label.
    """

    def find(batches):
        for batch in text_slices(batches, "text"):
            found = [distinct_ngrams(t).astype(np.int32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], names=["label", "ngrams"])

    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("binary").alias("text")
    )
    bags = sorted((r["label"], bytes(r["ngrams"])) for r in rows.mapInArrow(find, "label int, ngrams binary").collect())
    return train([np.frombuffer(b, np.int32) for _, b in bags], np.array([label for label, _ in bags], int))


def train(bags: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit vectors and softmax jointly by stochastic gradient descent.

    Every bucket has a vector, and a step moves those of the n-grams in its
    texts.  Each n-gram counts by how surely its share of texts differs
    between the labels, so that those seen in a few texts can't learn these by heart.
    """
    if not bags:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, False)
    trust = _trust(bags, labels)
    random = np.random.default_rng(seed)
    vectors = np.zeros((1 << BITS, DIMENSIONS), np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    first, second = [np.zeros_like(p) for p in (softmax, bias)], [np.zeros_like(p) for p in (softmax, bias)]
    wanted = np.eye(2, dtype=np.float32)[labels]
    order, spread = np.zeros(0, int), 0.0
    for step in range(1, STEPS + 1):
        while len(order) < BATCH:
            order = np.concatenate([order, random.permutation(len(bags))])
        at, order = order[:BATCH], order[BATCH:]
        sizes = np.array([len(bags[i]) for i in at])
        found, place = np.unique(np.concatenate([bags[i] for i in at]), return_inverse=True)
        # The share of each n-gram in each text.
        shares = np.zeros((BATCH, len(found)), np.float32)
        shares[np.repeat(np.arange(BATCH), sizes), place] = np.repeat(SCALE / (sizes + NEUTRAL), sizes)
        shares *= trust[found]
        mean = shares @ vectors[found]
        odds = mean @ softmax + bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - wanted[at]) / BATCH
        slope = shares.T @ (error @ softmax.T)
        # One step size for all vectors: n-grams that matter little then move little.
        spread += 0.01 * (float((slope**2).mean()) - spread) if len(found) else 0.0
        vectors[found] -= VECTOR_RATE * slope / (np.sqrt(spread / (1 - 0.99**step)) + 1e-12)
        for part, slope, m, v in zip((softmax, bias), (mean.T @ error, error.sum(axis=0)), first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            part -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights = trust * (vectors @ (softmax[:, 1] - softmax[:, 0]))
    return ToxicityModel(weights, float(bias[1] - bias[0]), len(np.unique(labels)) == 2)


def _trust(bags: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much each n-gram counts: near 0 up to a difference of few standard errors, near 1 far beyond."""
    n = np.bincount(labels, minlength=2) + 1
    texts = np.zeros((2, 1 << BITS))
    for bag, label in zip(bags, labels):
        texts[label, bag] += 1
    shares = (texts + 0.5) / n[:, None]
    overall = (texts.sum(axis=0) + 1) / (n.sum() + 1)
    error = np.sqrt(overall * (1 - np.minimum(overall, 1 - 1e-9)) * (1 / n).sum())
    surely = (np.abs(shares[1] - shares[0]) / error / SURE_FROM) ** 5
    return (surely / (1 + surely)).astype(np.float32)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, the probability that the text is toxic, for every row.

    Whole texts are scored.  Null and empty texts get the score of a text
    without known n-grams; rows may repeat or lack an id; an empty table gives
    an empty result; other columns are ignored.
    """

    def score(batches):
        for batch in text_slices(batches, "text"):
            found = [model.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
