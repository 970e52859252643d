"""Removal of word passages that occur more than once in a collection.

A passage is a window of consecutive words.  The search starts with shorter
windows and doubles their length: only where a short window is repeated can a
longer one be, so windows that stand alone at one length are dropped before the
next.  The search ends at the full length, or when no candidates are left.

Below the full length, one short window stands for many: every full window is
represented by the short window inside it that has the smallest hash.  Equal
full windows choose equal representatives, so none is lost, and only about one
position in ten is counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvtables.llm.batches import row_key, text_slices

# An odd multiplier, invertible modulo 2^64, and the constants of a bit mixer.
BASE = 0x9E3779B97F4A7C15
MIX = 0xFF51AFD7ED558CCD


def levels(window_words: int, first_words: int) -> list[int]:
    """Window lengths from about ``first_words`` up to the full length, each at most twice the one before."""
    lengths = [window_words]
    while lengths[0] > first_words:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class PassageHasher:
    """Hashes of all windows of a text, at any length."""

    def __init__(self, words: list[bytes], window_words: int):
        self.window_words = window_words
        self.n_windows = max(0, len(words) - window_words + 1)
        if self.n_windows:
            powers = np.full(len(words), BASE, np.uint64)
            powers[0] = 1
            self.powers = np.cumprod(powers)
            self.undo = np.full(len(words), pow(BASE, -1, 2**64), np.uint64)
            self.undo[0] = 1
            self.undo = np.cumprod(self.undo)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers)])

    def representatives(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For every full window, the position of its representative; and the hashes by position."""
        hashes = (self.sums[length:] - self.sums[:-length]) * self.undo[: len(self.sums) - length]
        hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(MIX)
        hashes ^= hashes >> np.uint64(33)
        places = np.lib.stride_tricks.sliding_window_view(hashes, self.window_words - length + 1)
        return np.arange(self.n_windows) + places.argmin(axis=1), hashes

    def candidates(self, alone: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Whether each full window is still a candidate, given the hashes that stand alone at each length."""
        alive = np.ones(self.n_windows, bool)
        for length, single in alone:
            at, hashes = self.representatives(length)
            alive &= ~np.isin(hashes, single)[at]
        return alive


def remove_repeated(docs: DataFrame, window_words: int = 35, first_words: int = 18, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that a repeated window of ``window_words`` words covers.

    A window is repeated if the same words start anywhere else, in another row
    or in the same text; all its occurrences go.  Windows are judged on the
    input, not on what is left.  Words are separated by ASCII white space and
    compared unchanged.

    Returns one row per input row: the id column, ``n_words``, ``n_removed``
    and ``kept_text``, the other words joined by one space.  Null and empty
    texts have no words; texts shorter than a window are kept whole; repeated
    rows repeat each other's windows; rows may lack an id; an empty table gives
    an empty result; other columns are ignored.  Windows are compared by 64-bit
    hashes.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), row_key(docs, id_col, text_col).alias("key")
    )
    lengths = levels(window_words, first_words)
    # The texts are dealt by key once; every level reads the same shuffle.
    known = rows
    for level, length in enumerate(lengths):
        counted = known.mapInArrow(_windows(window_words, lengths[:level], length), "hash long, key long")
        # A hash that occurs once names its own row, so no join leads back to it.
        single = counted.groupBy("hash").agg(F.count("*").alias("n"), F.min("key").alias("key")).where("n = 1")
        known = known.join(single.groupBy("key").agg(F.collect_list("hash").alias(f"alone_{length}")), "key", "left")
    id_type = rows.schema["id"].dataType.simpleString()
    result = known.mapInArrow(_removal(window_words, lengths), f"id {id_type}, n_words long, n_removed long, kept_text binary")
    return result.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept_text").cast("string").alias("kept_text"))


def _texts(batches, window_words: int, lengths: list[int]):
    """Each row's place in its batch with its words, window hashes and remaining candidates."""
    for batch in text_slices(batches, "text"):
        alone = [(length, batch.column(f"alone_{length}")) for length in lengths]
        rows = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            words = (text or b"").split()
            hasher = PassageHasher(words, window_words)
            single = [(n, _hashes(column[i])) for n, column in alone] if hasher.n_windows else []
            rows.append((words, hasher, hasher.candidates(single)))
        yield batch, rows


def _hashes(scalar: pa.ListScalar) -> np.ndarray:
    return scalar.values.to_numpy().view(np.uint64) if scalar.is_valid else np.zeros(0, np.uint64)


def _windows(window_words: int, earlier: list[int], length: int):
    """The representatives of all candidates at one length, each position once."""

    def windows(batches):
        for batch, rows in _texts(batches, window_words, earlier):
            found = []
            for _, hasher, alive in rows:
                if alive.any():
                    at, hashes = hasher.representatives(length)
                    found.append(hashes[np.unique(at[alive])].view(np.int64))
                else:
                    found.append(np.zeros(0, np.int64))
            keys = np.repeat(batch.column("key").to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(keys)], names=["hash", "key"])

    return windows


def _removal(window_words: int, lengths: list[int]):
    def removal(batches):
        for batch, rows in _texts(batches, window_words, lengths):
            n_words, n_removed, kept = [], [], []
            for words, _, repeated in rows:
                steps = np.zeros(len(words) + 1, np.int64)
                starts = np.flatnonzero(repeated)
                steps[starts] += 1
                np.subtract.at(steps, starts + window_words, 1)
                covered = np.cumsum(steps[:-1]) > 0
                n_words.append(len(words))
                n_removed.append(int(covered.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~covered)] if n_removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["id", "n_words", "n_removed", "kept_text"],
            )

    return removal
