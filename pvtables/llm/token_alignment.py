"""Which tokens of two tokenizers stand for the same text, and how often.

Both tokenizers cut the same bytes.  Where a token of either ends at the same
byte, the two are linked, and the text between two such places is a group.

The first pass aligns all documents and counts the links of each pair of ids.
The distinct pairs get a minimal perfect hash, so that counts are dense vectors,
which are summed as a tree.  The second pass aligns the documents again and
looks the counts up.

Of two tokens that end together, the shorter is the end of the longer one.  There
are thus no more pairs than bytes in both vocabularies, about half a million for
usual ones, however large the collection is.  That bounds the vectors and all
that is sent to the executors.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pvtables.llm.batches import text_slices
from pvtables.llm.perfect_hash import PerfectHash
from pvtables.llm.saved import saved

# Stands for a space in pieces.
MARK = "▁"
# White space before a space: such a space does not start a new word.
# It begins with the space, since texts have few characters that a search for one stops at.
SPACE_RUN = re.compile(r" (?<=\s )")
WORD_START = re.compile(r"(?<=\S)(?= )")
# Words that a Python worker remembers, about 160 MB.
MAX_CACHED_WORDS = 800_000
WORDS_AT_A_TIME = 5_000
SLICE_BYTES = 4 << 20


def _visible_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Words:
    """Distinct words, each with the space before it, cut by both tokenizers.

    The tokens of all words stand in two arrays.  ``first_ends`` and ``second_ends``
    tell behind which tokens the groups end.
    """

    first: np.ndarray
    second: np.ndarray
    n_first: np.ndarray
    n_second: np.ndarray
    n_groups: np.ndarray
    first_ends: np.ndarray
    second_ends: np.ndarray

    @property
    def links(self) -> np.ndarray:
        """The pair of ids at the end of each group, as one number."""
        return self.first[self.first_ends - 1] << 32 | self.second[self.second_ends - 1]

    def groups(self) -> pa.Array:
        """The groups of each word as text: ids of the first tokenizer, a bar, those of the second, and semicolons between."""
        sides = [_joined(_texts(ids), ends, ",") for ids, ends in ((self.first, self.first_ends), (self.second, self.second_ends))]
        return _joined(pc.binary_join_element_wise(*sides, "|"), np.cumsum(self.n_groups), ";")


def _texts(ids: np.ndarray) -> pa.Array:
    """Ids as text, each different one written once."""
    known, places = np.unique(ids, return_inverse=True)
    return pa.array(known).cast(pa.string()).take(pa.array(places))


def _joined(texts: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """Stretches of texts, given by their ends, each put together."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), mark)


class Aligner:
    """Aligns a byte-level BPE tokenizer with a piece model that marks spaces.

    Neither lets a token reach over the start of a word, so every distinct word
    is aligned once and its groups are put together.  A vocabulary with pieces
    that reach further is aligned text by text.
    """

    def __init__(self, definition: str, model: bytes):
        self.first = Tokenizer.from_str(definition)
        self.first.no_truncation()
        self.first.no_padding()
        # Their strings in a text are then ordinary text.
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        visible = _visible_bytes()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_sizes = np.zeros(self.first.get_vocab_size() + 1, np.int64)
        for token, i in vocabulary.items():
            self.first_sizes[i] = len(token) if all(c in visible for c in token) else 0
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        self.second_sizes = np.array([len(p) for p in self.second_bytes], np.int64)
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
        # Ids of each word as packed 32-bit integers.
        self.words: dict[str, tuple[bytes, bytes]] = {}

    def cut(self, text: str) -> list[str]:
        """The words of a text, each without the space before it; the text counts as if it began with one."""
        if not text:
            return []
        if not self.by_word:
            return [text]
        if not SPACE_RUN.search(text) and text[0] != " ":
            return text.split(" ")
        return [word[1:] for word in WORD_START.split(" " + text)]

    def tokens(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        """Each word's ids from both tokenizers."""
        if len(self.words) > MAX_CACHED_WORDS:
            self.words = {}
        held = self.words
        new = [w for w in words if w not in held]
        for lo in range(0, len(new), WORDS_AT_A_TIME):
            part = new[lo : lo + WORDS_AT_A_TIME]
            firsts = self.first.encode_batch_fast([" " + w for w in part], add_special_tokens=False)
            for word, first, second in zip(part, firsts, self.second.encode(part, num_threads=1)):
                # A lone space at the end of a text is the only empty word.
                second = second if word else [self.second.piece_to_id(MARK)]
                held[word] = array("i", first.ids).tobytes(), array("i", second).tobytes()
        return [held[w] for w in words]

    def keeps(self, words: list[str], tokens: list[tuple[bytes, bytes]]) -> bool:
        """Whether both tokenizers keep the bytes of the words, whose tokens are given."""
        first, second = (np.frombuffer(b"".join(side), np.int32) for side in (zip(*tokens) if tokens else ((), ())))
        whole = "".join(f" {w}" for w in words).encode()
        return b"".join(map(self.second_bytes.__getitem__, second.tolist())) == whole and int(self.first_sizes[first].sum()) == len(whole)

    def align(self, tokens: list[tuple[bytes, bytes]]) -> Words:
        """Align words whose bytes are kept.  Laid end to end, both sides of all words have the same length."""
        firsts, seconds = zip(*tokens) if tokens else ((), ())
        first, second = (np.frombuffer(b"".join(side), np.int32).astype(np.int64) for side in (firsts, seconds))
        n_first, n_second = (np.array([len(ids) // 4 for ids in side], np.int64) for side in (firsts, seconds))
        ends, others = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        place = np.searchsorted(others, ends)
        together = others[np.minimum(place, len(others) - 1)] == ends if len(others) else np.zeros(0, bool)
        first_ends, second_ends = np.flatnonzero(together) + 1, place[together] + 1
        n_groups = np.diff(np.searchsorted(first_ends, np.concatenate([[0], np.cumsum(n_first)]), side="right"))
        return Words(first, second, n_first, n_second, n_groups, first_ends, second_ends)


@lru_cache(maxsize=1)
def worker_aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, kept with its words between tasks."""
    # A task has one core; more threads would take those of other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(definition, model)


@dataclass(frozen=True)
class LinkCounts:
    """How often each pair of ids is linked in the whole collection."""

    pairs: PerfectHash
    counts: np.ndarray
    # Whether no other id of the first tokenizer is linked more often with the pair's second id.
    highest: np.ndarray

    def look_up(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each link, 0 for unknown ones, and whether it is its second id's highest."""
        places = self.pairs.find(links)
        known = places >= 0
        counts, highest = np.zeros(len(links), np.int64), np.zeros(len(links), bool)
        counts[known], highest[known] = self.counts[places[known]], self.highest[places[known]]
        return counts, highest


@dataclass(frozen=True)
class Slice:
    """Some rows: the places of their texts' words among the distinct ones, and where each text ends."""

    rows: pa.RecordBatch
    places: np.ndarray
    ends: np.ndarray
    words: Words

    def sums(self, per_word: np.ndarray) -> pa.Array:
        """A number of each word added up for every text."""
        return pa.array(np.diff(_running(per_word[self.places])[np.concatenate([[0], self.ends])]))


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _aligned_slices(aligner: Aligner, batches: Iterable[pa.RecordBatch]) -> Iterator[Slice]:
    """Align the texts of a task, some at a time.  Those that a tokenizer changes have no words."""
    for batch in text_slices(batches, "text", SLICE_BYTES):
        # A new word gets the next number.
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        texts = [list(map(known.__getitem__, aligner.cut(text or ""))) for text in batch.column("text").to_pylist()]
        words = list(known)
        tokens = aligner.tokens(words)
        if not aligner.keeps(words, tokens):
            changed = {i for i, word in enumerate(words) if not aligner.keeps([word], [tokens[i]])}
            texts = [[] if changed.intersection(text) else text for text in texts]
            # The other words get new places.
            used = {i: place for place, i in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
            texts, tokens = [[used[i] for i in text] for text in texts], [tokens[i] for i in used]
        places = np.fromiter(chain.from_iterable(texts), np.int64)
        yield Slice(batch, places, np.cumsum([len(text) for text in texts]), aligner.align(tokens))


def count_links(rows: DataFrame, definition: str, model: bytes) -> LinkCounts:
    """Count the links of each pair of ids over all texts; ``rows`` has ``text``."""

    def count(batches):
        """Each task's own counts."""
        totals: dict[int, int] = {}
        for part in _aligned_slices(worker_aligner(definition, model), batches):
            times = np.repeat(np.bincount(part.places, minlength=len(part.words.n_groups)), part.words.n_groups)
            pairs, at = np.unique(part.words.links, return_inverse=True)
            for pair, n in zip(pairs.tolist(), np.bincount(at, times, len(pairs)).astype(np.int64).tolist()):
                totals[pair] = totals.get(pair, 0) + n
        yield pa.RecordBatch.from_pydict({"pair": pa.array(totals.keys(), pa.int64()), "n": pa.array(totals.values(), pa.int64())})

    partial = saved(rows.select("text").mapInArrow(count, "pair long, n long"), "links")
    pairs = PerfectHash(partial.select("pair").distinct().toArrow().column("pair").to_numpy())

    def add_up(batches):
        dense = np.zeros(len(pairs.keys), np.int64)
        for batch in batches:
            np.add.at(dense, pairs.find(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        yield pa.RecordBatch.from_pydict({"dense": pa.array([dense.tobytes()], pa.binary())})

    dense = partial.mapInArrow(add_up, "dense binary").rdd.map(lambda row: np.frombuffer(row.dense, np.int64))
    counts = dense.treeAggregate(np.zeros(len(pairs.keys), np.int64), np.add, np.add)
    second = pairs.keys & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, counts)
    return LinkCounts(pairs, counts, counts == most[second])


def align_documents(docs: DataFrame, tokenizer_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every text.

    ``tokenizer_file`` describes a byte-level BPE tokenizer, which gets the text
    with a space before it; ``piece_file`` is a piece model that adds this
    space itself.  Special tokens are neither added nor recognised.

    Returns one row per input row: the id column, ``n_first`` and ``n_second``
    (tokens), ``n_groups``, ``n_links``, ``n_best`` (links that are the most
    frequent ones of their second id in the whole collection, ties included),
    ``count_sum`` (the links' counts in the whole collection, added up) and
    ``groups``, such as ``12,7|40;9|3,5``: the ids of each group, first
    tokenizer first.

    A text that is null or empty, or that a tokenizer does not keep byte for
    byte, has no tokens: its numbers are 0 and its groups are empty.  Rows may
    repeat or lack an id; an empty table gives an empty result; other columns
    are ignored.
    """
    definition, model = Path(tokenizer_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = count_links(rows, definition, model)

    def align(batches):
        for part in _aligned_slices(worker_aligner(definition, model), batches):
            words, bounds = part.words, _running(part.words.n_groups)
            counts, highest = counted.look_up(words.links)
            n_groups = part.sums(words.n_groups)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": part.rows.column("id"),
                    "n_first": part.sums(words.n_first),
                    "n_second": part.sums(words.n_second),
                    "n_groups": n_groups,
                    # Both tokenizers have one token that ends where a group does.
                    "n_links": n_groups,
                    "n_best": part.sums(np.diff(_running(highest)[bounds])),
                    "count_sum": part.sums(np.diff(_running(counts)[bounds])),
                    "groups": _joined(words.groups().take(pa.array(part.places)), part.ends, ";"),
                }
            )

    numbers = ", ".join(f"{name} long" for name in ("n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(align, f"id {id_type}, {numbers}, groups string").withColumnRenamed("id", id_col)
