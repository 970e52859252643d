"""Byte-pair encoding of whole documents by tree concatenation.

A text is halved until its pieces are short, wherever the cut falls.  The
pieces are encoded side by side, and two neighbours are joined by encoding a
window around their seam anew.  The window grows until it agrees with the left
piece on one unit and with the right piece on another.  The tokens between the
two come from the window, all others from the pieces, so the result equals the
encoding of the whole text at once.
"""

from __future__ import annotations

import re
import sys
from array import array
from bisect import bisect_left
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pvtables.llm.batches import text_slices

LEAF_CHARS = 4096
FIRST_WINDOW_CHARS = 64
# Tokens so near to the start of a piece may differ from those of the whole
# text: the piece can begin inside a contraction or a special token.
MARGIN_CHARS = 16
# Longer words are joined token by token instead of as a whole.
MAX_WORD_CHARS = 256
# Twice as many are kept at most: about 160 MB in each Python worker.
MAX_CACHED_WORDS = 400_000
# The tokenizer's own results take much more room than the ids, so few are held at a time.
WORDS_AT_A_TIME = 5_000
SLICE_BYTES = 2 << 20
WORD = re.compile(r"[^ \t\n\r]+")


class TreeEncoder:
    """Encodes texts with a tokenizer that drops white space between words.

    An encoded piece is a list of units, which hold token ids as packed 32-bit
    integers, one unit for each word.  In a text with very long words, a unit
    may also be a single token of a word that is long or that the end of the
    piece may cut, and the piece has a list of their positions as well.
    """

    def __init__(self, definition: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = leaf_chars
        self.words: dict[str, bytes] = {}
        # Words seen before; those that occur again move back to the others.
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.words) > MAX_CACHED_WORDS:
            self.words, self.older = {}, self.words
        cuts = [self._cuts(len(text)) for text in texts]
        found = [[WORD.findall(text, lo, hi) for lo, hi in zip(c, c[1:])] for text, c in zip(texts, cuts)]
        self._learn({w for leaves in found for words in leaves for w in words})
        return [np.frombuffer(b"".join(self._units(*each)), np.int32) for each in zip(texts, cuts, found)]

    def decode(self, ids: list[np.ndarray]) -> pa.Array:
        """The text that each document's token ids stand for."""
        if self.tokenizer.decoder is not None:
            return pa.array(self.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False), pa.string())
        # Without a decoder of its own, a tokenizer puts a space between tokens.
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        tokens = self.vocabulary.take(pa.array(np.concatenate(ids)))
        return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The token of every id."""
        known = self.tokenizer.get_vocab(with_added_tokens=True)
        return pa.array(map(self.tokenizer.id_to_token, range(max(known.values()) + 1)), pa.string())

    def _cuts(self, length: int) -> list[int]:
        """Bounds of the leaves: halves of halves, all at the same depth."""
        cuts = [0, length]
        while cuts[1] > self.leaf_chars:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
        return cuts

    def _units(self, text: str, cuts: list[int], leaves: list[list[str]]) -> list[bytes]:
        by_token = any(len(w) > MAX_WORD_CHARS for words in leaves for w in words)
        if by_token:
            pieces = [self._encode(text, lo, hi, words) for lo, hi, words in zip(cuts, cuts[1:], leaves)]
        else:
            pieces = [[self.words[w] for w in words] for words in leaves]
        join = self._join if by_token else self._join_words
        while len(pieces) > 1:
            pieces = [join(text, *cuts[i : i + 3], *pieces[i : i + 2]) for i in range(0, len(pieces), 2)]
            cuts = cuts[::2]
        return pieces[0][1] if by_token else pieces[0]

    def _join_words(self, text: str, lo: int, seam: int, hi: int, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Join two pieces that have one unit for each word.

        Words are counted from the seam, so none needs a position.  The window may
        cut its first and last word; the words next to these must agree.
        """
        size = FIRST_WINDOW_CHARS
        while True:
            a, b = max(lo, seam - size), min(hi, seam + size)
            words = WORD.findall(text, a, b)
            self._learn(set(words))
            units = [self.words.get(w) or self._encode_word(w) for w in words]
            n_left, n_right = len(WORD.findall(text, a, seam)), len(WORD.findall(text, seam, b))
            i, k = (0, 0) if a == lo else (1, len(left) - n_left + 1)
            j, m = (len(units), len(right)) if b == hi else (len(units) - 1, n_right - 1)
            if (a == lo or n_left > 2 and units[i] == left[k]) and (b == hi or n_right > 2 and units[j - 1] == right[m - 1]):
                return left[:k] + units[i:j] + right[m:]
            size *= 2

    def _encode_word(self, word: str) -> bytes:
        return array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if len(w) <= MAX_WORD_CHARS and w not in self.words]
        self.words.update((w, self.older[w]) for w in new if w in self.older)
        new = [w for w in new if w not in self.words]
        for lo in range(0, len(new), WORDS_AT_A_TIME):
            part = new[lo : lo + WORDS_AT_A_TIME]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.words[word] = array("i", found.ids).tobytes()

    def _encode(self, text: str, lo: int, hi: int, words: list[str]) -> tuple[list[int], list[bytes]]:
        """Positions and units of one piece, whose words are given."""
        starts, units = [], []
        at = lo
        for word in words:
            at = text.index(word, at)
            end = at + len(word)
            if len(word) > MAX_WORD_CHARS or (at == lo > 0) or (end == hi < len(text)):
                found = self.tokenizer.encode(word, add_special_tokens=False)
                starts += [at + a for a, _ in found.offsets]
                units += [t.to_bytes(4, sys.byteorder) for t in found.ids]
            else:
                if word not in self.words:
                    self._learn({word})
                starts.append(at)
                units.append(self.words[word])
            at = end
        return starts, units

    def _join(self, text: str, lo: int, seam: int, hi: int, left: tuple, right: tuple) -> tuple[list[int], list[bytes]]:
        size = FIRST_WINDOW_CHARS
        while True:
            a, b = max(lo, seam - size), min(hi, seam + size)
            starts, units = self._encode(text, a, b, WORD.findall(text, a, b))
            first = (0, 0) if a == lo else self._meet(starts, units, left, a + MARGIN_CHARS, seam, False)
            last = (len(units), len(right[1])) if b == hi else self._meet(starts, units, right, seam + MARGIN_CHARS, b, True)
            if first and last:
                (i, k), (j, m) = first, last
                return left[0][:k] + starts[i:j] + right[0][m:], left[1][:k] + units[i:j] + right[1][m:]
            size *= 2

    @staticmethod
    def _meet(starts: list[int], units: list[bytes], piece: tuple, lo: int, hi: int, from_end: bool) -> tuple[int, int] | None:
        """Indexes in window and piece of a unit between ``lo`` and ``hi`` that both have."""
        places = range(bisect_left(starts, lo), bisect_left(starts, hi))
        for i in reversed(places) if from_end else places:
            k = bisect_left(piece[0], starts[i])
            alone = i == 0 or starts[i - 1] < starts[i]
            if alone and k < len(piece[0]) and piece[0][k] == starts[i] and piece[1][k] == units[i]:
                return i, k
        return None


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TreeEncoder:
    """The encoder of this Python worker, kept with its words between tasks."""
    return TreeEncoder(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the tokens again.

    Returns one row per input row: the id column, ``token_ids`` and
    ``decoded``, the text that the tokens stand for.  A null text counts as an
    empty one and gives no tokens; ids are passed on as they are, null or
    repeated; an empty table gives an empty result; other columns are ignored.
    The tokenizer file is read where this is called and sent to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches):
        encoder = worker_encoder(definition)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(ids, pa.list_(pa.int32())), encoder.decode(ids)],
                names=["id", "token_ids", "decoded"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)
