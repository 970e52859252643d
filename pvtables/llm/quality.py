"""Quality of texts from how well they compress.

Two zstandard dictionaries are built, one from good and one from bad texts.  A
text that resembles the good ones compresses better with the first.  The
difference of the two sizes, relative to the text's length, is turned into a
probability by logistic regression, together with the relative size itself,
which is low for repetitive texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvtables.llm.batches import text_slices

DICTIONARY_BYTES = 112_640
# Texts are compressed in pieces, so that a long one is also measured against
# the dictionary and not mostly against its own beginning.
PIECE_BYTES = 4096
LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries of good and bad texts, and the calibration of their sizes."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstd.ZstdCompressor]:
        return [_compressor(d) for d in (self.good, self.bad)]

    def score(self, text: bytes | None) -> float:
        return float(_probability(self.inputs([text]), self.weights)[0])

    def inputs(self, texts: list[bytes | None]) -> np.ndarray:
        sizes = np.array([relative_sizes(t, self.compressors) for t in texts]).reshape(-1, 2)
        return _squares((sizes - self.centre) / self.spread)


def _compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    data = zstd.ZstdCompressionDict(dictionary)
    return zstd.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def pieces(text: bytes | None) -> list[bytes]:
    text = text or b""
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)] or [b""]


def relative_sizes(text: bytes | None, compressors: list[zstd.ZstdCompressor]) -> tuple[float, float]:
    """Difference of the sizes with the good and the bad dictionary, and the first, per byte."""
    good, bad = (sum(len(c.compress(p)) for p in pieces(text)) for c in compressors)
    length = len(text or b"") + 20
    return (good - bad) / length, good / length


def _squares(x: np.ndarray) -> np.ndarray:
    a, b = x[:, 0], x[:, 1]
    return np.stack([np.ones(len(x)), a, b, a * a, a * b, b * b], axis=1)


def _probability(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Train on a bounded sample of texts labelled 1 (good) or 0.

    Half of the texts make the dictionaries and the other half calibrates the
    score.  The texts are collected, so the caller bounds the sample.  Rows with
    a null label are ignored and null texts are empty.  Too few texts for a
    trained dictionary serve as one directly.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("int"), F.col(text_col).cast("binary")).collect()
    texts = {label: sorted(bytes(t or b"") for l, t in rows if l == label) for label in (0, 1)}
    good, bad = (_dictionary(texts[label][::2]) for label in (1, 0))
    rest = [(t, label) for label in (0, 1) for t in texts[label][1::2]]
    compressors = [_compressor(good), _compressor(bad)]
    sizes = np.array([relative_sizes(t, compressors) for t, _ in rest]).reshape(-1, 2)
    centre, spread = (sizes.mean(axis=0), sizes.std(axis=0) + 1e-6) if len(rest) else (np.zeros(2), np.ones(2))
    weights = _calibrate(_squares((sizes - centre) / spread), np.array([label for _, label in rest]))
    return QualityModel(good, bad, centre, spread, weights)


def _dictionary(texts: list[bytes]) -> bytes:
    parts = [p for t in texts for p in pieces(t) if p]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstd.ZstdError:
        return b" ".join(parts)[:DICTIONARY_BYTES] or b" " * 8


def _calibrate(inputs: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method, with halved steps where a full one overshoots."""
    weights = np.zeros(inputs.shape[1])

    def loss(w: np.ndarray) -> float:
        p = np.clip(_probability(inputs, w), 1e-12, 1 - 1e-12)
        return -np.log(np.where(labels == 1, p, 1 - p)).sum() + ridge / 2 * w @ w

    for _ in range(50):
        p = _probability(inputs, weights)
        slope = inputs.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(len(weights)), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, the probability that the text is good, for every row.

    Whole texts are scored.  Null texts count as empty ones, which get a score
    like any other text; rows may repeat or lack an id; an empty table gives an
    empty result; other columns are ignored.
    """

    def score(batches):
        for batch in text_slices(batches, "text"):
            found = [model.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
