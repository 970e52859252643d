"""Language of texts by the nearest centroid of character n-grams.

A text is a vector of n-gram counts, weighted by how rare each n-gram is among
all texts that may be learnt from, and scaled to length one.  Every language has
several centroids, so that different kinds of text need not share one.  A text
that is farther from all centroids than nearly all known texts is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvtables.llm.batches import text_slices
from pvtables.llm.ngrams import ngram_buckets
from pvtables.llm.samples import balanced_sample

UNDETERMINED = "und"
SIZES = (2, 3)
BITS = 11
CENTROIDS = 3
ROUNDS = 10
# Texts of each language from which its centroids are made.
TEXTS_PER_LANGUAGE = 500
# Share of known texts that the rejection distance accepts.
ACCEPTED = 0.995


@dataclass(frozen=True)
class LanguageModel:
    """Weights of n-grams, centroids with their languages, and rejection distances."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: dict[str, float]


def _counts(text: bytes | None) -> np.ndarray:
    counts = np.zeros(1 << BITS, np.float32)
    for buckets in ngram_buckets(text, SIZES, BITS):
        counts += np.bincount(buckets, minlength=len(counts))
    return counts


def _vectors(texts: list[bytes | None], weights: np.ndarray) -> np.ndarray:
    rows = np.array([_counts(t) for t in texts], np.float32).reshape(-1, 1 << BITS)
    rows = np.log1p(rows) * weights
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from texts with known languages.

    The rarity of n-grams is counted over all rows; centroids are made from
    about 500 texts of each language.  Rows without a text or language are
    ignored.  Without any rows the model knows no language.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )

    def count(batches):
        texts, n = np.zeros(1 << BITS, np.int64), 0
        for batch in text_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                texts += _counts(text) > 0
                n += 1
        buckets = np.arange(-1, len(texts))
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(np.append(n, texts))], names=["bucket", "n"])

    counted = dict(known.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    holding = np.array([counted.get(b, 0) for b in range(1 << BITS)])
    weights = np.log((1 + counted.get(-1, 0)) / (1 + holding)).astype(np.float32) + 1

    def describe(batches):
        for batch in text_slices(batches, "text"):
            rows = [v.tobytes() for v in _vectors(batch.column("text").to_pylist(), weights)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "vector"])

    sample = balanced_sample(known, "lang", "id", TEXTS_PER_LANGUAGE).select("lang", "text")
    rows = sorted((r["lang"], bytes(r["vector"])) for r in sample.mapInArrow(describe, "lang string, vector binary").collect())
    centroids, languages, limits = [], [], {}
    for language in sorted({lang for lang, _ in rows}):
        texts = np.array([np.frombuffer(v, np.float32) for lang, v in rows if lang == language])
        own = cluster(texts, CENTROIDS)
        centroids.append(own)
        languages += [language] * len(own)
        limits[language] = float(np.quantile(1 - (texts @ own.T).max(axis=1), ACCEPTED))
    return LanguageModel(weights, np.concatenate(centroids) if centroids else np.zeros((0, 1 << BITS), np.float32), languages, limits)


def cluster(rows: np.ndarray, n: int) -> np.ndarray:
    """Centroids of unit vectors by k-means on the sphere, started from vectors far apart."""
    centres = rows[:1]
    while len(centres) < min(n, len(rows)):
        centres = np.concatenate([centres, rows[[int((rows @ centres.T).max(axis=1).argmin())]]])
    for _ in range(ROUNDS):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.array([rows[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.maximum(np.sqrt((sums * sums).sum(axis=1, keepdims=True)), 1e-9)
    return centres


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every row's whole text.

    Returns the id column, ``nearest``, the most similar language, ``score``,
    the cosine with its nearest centroid, and ``language``, which is the same
    as ``nearest`` unless the text is too far away and rejected as ``und``.
    Null texts, texts without a letter, and all texts if the model knows no
    language, are ``und`` in both with score 0.  Rows may repeat or lack an id;
    an empty table gives an empty result; other columns are ignored.
    """

    def identify(batches):
        for batch in text_slices(batches, "text"):
            near = _vectors(batch.column("text").to_pylist(), model.weights) @ model.centroids.T
            best = near.argmax(axis=1)
            nearest = [model.languages[k] for k in best]
            scores = np.clip(near[np.arange(len(near)), best], 0, 1).astype(np.float64)
            accepted = [lang if 1 - s <= model.limits[lang] else UNDETERMINED for lang, s in zip(nearest, scores)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("has_letter"), pa.array(nearest, pa.string()), pa.array(scores), pa.array(accepted, pa.string())],
                names=["id", "has_letter", "nearest", "score", "language"],
            )

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), has_letter.alias("has_letter"))
    if not model.languages:
        und = F.lit(UNDETERMINED)
        return rows.select(F.col("id").alias(id_col), und.alias("nearest"), F.lit(0.0).alias("score"), und.alias("language"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(identify, f"id {id_type}, has_letter boolean, nearest string, score double, language string")
    return found.select(
        F.col("id").alias(id_col),
        *(F.when(F.col("has_letter"), F.col(c)).otherwise(F.lit(other)).alias(c) for c, other in (("nearest", UNDETERMINED), ("score", 0.0), ("language", UNDETERMINED))),
    )
