"""Operators on whole texts against plain versions of the same rules, with odd rows among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pvtables.llm.jobs import tokenizer_file
from pvtables.llm.repeated_passages import levels, remove_repeated
from pvtables.llm.secrets import RULES, Rule, scan_versions
from pvtables.llm.simhash import covering_masks, near_duplicates, simhash
from pvtables.llm.tree_bpe import TreeEncoder, encode_documents

RANDOM = random.Random(7)
VOCABULARY = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, id int, fingerprint string"


def words(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


def table(spark, texts):
    """Documents with ids from 0, and extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("leaf_chars", [20, 150, 700])
def test_joined_pieces_equal_the_whole_encoding(leaf_chars):
    with open(tokenizer_file(), encoding="utf-8") as fh:
        encoder = TreeEncoder(fh.read(), leaf_chars)
    whole = Tokenizer.from_file(tokenizer_file())
    # Deliberately odd text, made up for the test: contractions, accents, emoji, runs without spaces.
    letters = list("aab'sreltve  \n\té̈ÉßİΣ!?.,-<|>12345字漢😀") + ["the", "<|endoftext|>"]
    texts = ["", " ", "a" * 3000, "'s" * 500, "<|endoftext|>" * 60]
    texts += ["".join(RANDOM.choices(letters, k=RANDOM.choice([5, 60, 900]))) for _ in range(150)]
    texts += [t.replace(" ", "").replace("\n", "") for t in texts[-50:]]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_documents_are_encoded_and_decoded(spark):
    texts = [None, "", "Hello, it's me", words(9000), "Hello, it's me"]
    whole = Tokenizer.from_file(tokenizer_file())
    got = {r.doc_id: r for r in encode_documents(table(spark, texts), tokenizer_file()).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert (got[i].token_ids, got[i].decoded) == (ids, whole.decode(ids, skip_special_tokens=False))


def plainly_without_repeats(texts, window):
    seen = Counter(tuple(w[p : p + window]) for t in texts for w in [(t or "").split()] for p in range(len(w) - window + 1))
    out = []
    for text in texts:
        w = (text or "").split()
        gone = {q for p in range(len(w) - window + 1) if seen[tuple(w[p : p + window])] > 1 for q in range(p, p + window)}
        out.append((len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone)))
    return out


def test_repeated_passages_go_everywhere(spark):
    shared, edge = words(50), words(10)
    texts = [None, "", words(9), words(10), edge, edge, f"{words(30)} {shared} {words(5)}", f"{shared} {words(80)}", "same " * 60]
    texts += [words(300)] * 3 + [f"{words(20)} {shared[:60]} {words(20)}" for _ in range(5)]
    want = plainly_without_repeats(texts, 10)
    for first in (3, 5, 10):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated(table(spark, texts), 10, first).collect()}
        assert [got[i] for i in range(len(texts))] == want
    assert levels(35, 18) == [18, 35] and levels(35, 9) == [9, 18, 35]


def test_repeated_passages_of_rows_without_ids(spark):
    passage = words(40)
    rows = spark.createDataFrame([(None, passage, 0, ""), (None, words(40), 0, ""), (5, passage, 0, ""), (5, words(40), 0, "")], SCHEMA)
    assert sorted(r.n_removed for r in remove_repeated(rows).collect()) == [0, 0, 40, 40]


def test_secrets_are_found_at_their_places(spark):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 8
    texts = [
        None, "", "token=abc", f'Password: "hunter-22" {key}', "é😀 api_key = x1y2z3w4 " + "0af" * 8,
        'secret: "token"=abcdefgh', "AKIASHORT", "xxtoken=token=abcdef", f'Password: "hunter-22" {key}', "-----BEGIN RSA PRIVATE KEY-----",
    ]
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_versions(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        spans += [(m.start(), 3, "private_key", m.end()) for m in re.finditer("-----BEGIN RSA PRIVATE KEY-----", text or "")]
        assert found[i] == [(k, a, b) for a, _, k, b in sorted(spans)]


def test_ledger_scans_only_new_contents_and_rules(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = table(spark, ["token=madeup1", "nothing", "token=madeup1"])
    scan_versions(first, ledger).collect()
    assert spark.read.parquet(ledger).count() == 2
    scan_versions(first, ledger).collect()
    assert spark.read.parquet(ledger).count() == 2
    newer = (*RULES[:1], Rule("number", "[0-9]+", version=2))
    again = scan_versions(table(spark, ["token=madeup1", "new 7"]), ledger, newer).collect()
    rows = spark.read.parquet(ledger).where(F.array_contains("rules", "number@2")).collect()
    assert sorted(sorted(r.rules) for r in rows) == [["assign@1", "number@2"], ["number@2"]]
    assert {r.doc_id: [s.kind for s in r.spans] for r in again} == {0: ["assign", "number"], 1: ["number"]}


def test_ledger_follows_changes_of_its_rules(spark, tmp_path):
    docs = table(spark, ["token=madeup1 and 77", "a 5", "token=madeup1"])
    word, number = Rule("word", "[a-z]{5,}"), Rule("number", "[0-9]+")
    spans = lambda found: sorted((r.doc_id, r.spans) for r in found.collect())
    changes = [
        (word, number),
        # A newer version that finds nothing, fewer rules, another order, and the old version once more.
        (word, Rule("number", "#[0-9]+", version=2)),
        (word,),
        (number, word),
        (Rule("number", "[0-9]", version=3), number),
    ]
    for rules in changes:
        assert spans(scan_versions(docs, str(tmp_path / "ledger"), rules)) == spans(scan_versions(docs, rules=rules))


def test_masks_hide_any_two_bits():
    masks = covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_fingerprint_counts_repeated_shingles():
    text = "B a b A b a b a c"
    shingles = [" ".join(text.lower().split()[i : i + 3]) for i in range(7)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode(), 3) % 2**64 == want
    assert simhash(None, 3) == simhash(b" \n", 3) == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_near_duplicates_equal_comparing_all_pairs(spark, distance):
    base = words(300).split()
    texts = [None, "", "one", words(200), words(200)] + [" ".join(base)] * 3
    for _ in range(40):
        changed = list(base)
        changed[RANDOM.randrange(300)] = "new"
        texts.append(" ".join(changed))
    prints = [simhash((t or "").encode(), 3) % 2**64 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= distance) for p in prints]
    got = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts), max_distance=distance).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_rows_without_ids_link_their_neighbours(spark):
    base = words(300).split()
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 300, 6)]
    prints = {t: simhash(t.encode(), 3) % 2**64 for t in texts}
    apart = lambda a, b: (prints[a] ^ prints[b]).bit_count()
    first, between, last = next(
        (a, b, c) for a, b, c in permutations(texts, 3) if 0 < apart(a, b) <= 2 and 0 < apart(b, c) <= 2 and apart(a, c) > 2
    )
    rows = spark.createDataFrame([(4, first), (None, between), (9, last), (None, words(200))], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()]
    assert sorted(got, key=str) == [(4, 4), (9, 4), (None, 4), (None, None)]


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    for result in (encode_documents(empty, tokenizer_file()), remove_repeated(empty), scan_versions(empty), near_duplicates(empty)):
        assert result.collect() == []
    assert os.path.exists(tokenizer_file())
