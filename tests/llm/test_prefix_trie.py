"""The trie of shared conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from pvtables.llm import prefix_trie
from pvtables.llm.jobs import shared_beginnings
from pvtables.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, high long"


def plain_trie(conversations):
    """Node rows from conversations given as {id: [(role, text), ...]}."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return Counter(
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, m in members.items()
    )


def made_up_conversations(seed):
    """Conversations with few different turns, so that many begin alike; some are copies, one is long."""
    rng = random.Random(seed)
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "a", "bcé")]
    found = {i: [rng.choice(turns) for _ in range(rng.choice([1, 2, 3, 5, 9]))] for i in range(-5, 400)}
    found |= {1000 + i: [turns[1]] * 4 for i in range(300)}
    found |= {2000 + i: [turns[2]] * (30 + i % 3) for i in range(20)}
    return found


@pytest.mark.parametrize("turns_per_piece", [3, 4096])
def test_trie_equals_a_plain_one(spark, turns_per_piece, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_BLOCK", 7)
    monkeypatch.setattr(prefix_trie, "ROWS_AT_A_TIME", 11)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_PIECE", turns_per_piece)
    conversations = made_up_conversations(turns_per_piece)
    rows = [(c, t, role or None, text or None, "x", 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    silent = spark.createDataFrame([(-100,), (5000,), (5000,), (1,), (None,)], "conv_id long")
    got = shared_beginnings(spark.createDataFrame(rows, SCHEMA).repartition(6), silent)
    assert Counter(map(tuple, got.collect())) == plain_trie(conversations | {-100: [], 5000: []})


def test_odd_rows(spark):
    rows = [(1, None, "u", "first"), (1, 0, "u", None), (1, 0, None, "x"), (None, 0, "u", "left out"), (2, 5, "u", "first"), (2, 6, None, "x")]
    rows += [(3, 1, "u", "first"), (3, 1, "u", "first")]
    got = shared_beginnings(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    want = {1: [("u", "first"), ("", "x"), ("u", "")], 2: [("u", "first"), ("", "x")], 3: [("u", "first")] * 2}
    assert Counter(map(tuple, got.collect())) == plain_trie(want)
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert shared_beginnings(nothing).count() == 0
    names = spark.createDataFrame([("b", 1, "u", "t"), ("a", 1, "u", "t"), ("a", 2, "u", "t")], "conv_id string, turn long, role string, text string")
    assert {(r.conv_id, r.depth, r.parent) for r in build_trie(names).nodes.collect()} == {("a", 0, None), ("a", 1, "a"), ("a", 2, "a")}
