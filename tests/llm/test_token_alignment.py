"""Aligned tokens against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pvtables.llm.jobs import BYTE_TOKENIZER, PIECE_TOKENIZER, aligned_tokens, tokenizer_file
from pvtables.llm.perfect_hash import PerfectHash
from pvtables.llm.token_alignment import align_documents
from table_folders import data_dir

RANDOM = random.Random(5)


def plainly_aligned(texts):
    """Rows of numbers and groups, found byte by byte in whole texts."""
    first, second = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER)), SentencePieceProcessor(model_file=tokenizer_file(PIECE_TOKENIZER))
    first.encode_special_tokens = True
    byte_of = {c: b for b in range(256) for c in [chr(b)] if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    aligned = []
    for text in texts:
        whole = f" {text}".encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(p for _, p in tokens) != whole for tokens in (a, b)):
            aligned.append((0, 0, [], []))
            continue
        a_ends, b_ends = [dict(zip(np.cumsum([len(p) for _, p in t]).tolist(), range(1, len(t) + 1))) for t in (a, b)]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            i, j, left, right = a_ends[end], b_ends[end], a[i : a_ends[end]], b[j : b_ends[end]]
            groups.append(",".join(str(t) for t, _ in left) + "|" + ",".join(str(t) for t, _ in right))
            links.append((left[-1][0], right[-1][0]))
        aligned.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in aligned for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [
        (a, b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for a, b, groups, links in aligned
    ]


def test_words_align_like_whole_texts(spark):
    # Deliberately odd text, made up for the test: white space of all kinds, accents, emoji, special tokens.
    parts = ["the", "don't", "Straße", "é̈", "漢字", "😀", "12345", " ", "  ", "\n", "\t", " ", "　", "\r\n", "\x1c", "\x00", "!?", "▁"]
    parts += ["<|endoftext|>", "<s>", "<0x41>", "</s>", " a", "b ", "under_score", "'s", " 's"]
    texts = [None, "", " ", "  ", "a ", " a", "a  b", "x" * 5000, "a\n b", "word " * 3000]
    texts += ["".join(RANDOM.choices(parts[:17] + parts[18:], k=RANDOM.choice([2, 6, 60]))) for _ in range(300)]
    texts += ["".join(RANDOM.choices(parts, k=8)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, id int, groups string")
    got = align_documents(docs.repartition(5), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plainly_aligned(texts)
    empty = align_documents(docs.limit(0), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    assert empty.count() == 0
    unnamed = docs.where("doc_id IN (5, 9)").withColumn("doc_id", F.lit(None).cast("long")).unionByName(docs.where("doc_id = 9"))
    again = align_documents(unnamed, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER)).collect()
    assert sorted(r.n_first for r in again) == sorted(got[i].n_first for i in (5, 9, 9))


def test_aligned_documents_of_a_folder(spark):
    rows = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(spark, data_dir("odd")).collect()}
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda n, groups: hashlib.sha256(groups.encode()).hexdigest() if n else ""
    assert rows == {d.doc_id: (*want[:-1], digest(want[0], want[-1])) for d, want in zip(docs, plainly_aligned([d.text for d in docs]))}


def test_perfect_hash_fills_every_place_once():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(-(2**62), 2**62, n))
        found = PerfectHash(keys)
        assert sorted(found.find(keys).tolist()) == list(range(len(keys)))
        others = np.setdiff1d(np.arange(1000), keys)
        assert (found.find(others) == -1).all()
