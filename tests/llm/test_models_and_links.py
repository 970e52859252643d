"""Classifiers on held-out texts, vector links, benchmark leaks, dialogues and the pipeline."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pvtables.llm import jobs
from pvtables.llm.components import connected_components
from pvtables.llm.dialogues import rotate_perspectives
from pvtables.llm.languages import fit_languages, identify_languages
from pvtables.llm.leaks import find_leaks, seed_masks
from pvtables.llm.near_vectors import link_vectors
from pvtables.llm.quality import fit_quality, score_quality
from pvtables.llm.toxicity import distinct_ngrams, fit_toxicity, score_toxicity

RANDOM = random.Random(3)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_share(scores, labels, label):
    """Share of right answers among held-out rows of each label."""
    joined = scores.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("double")))
    return dict(joined.collect())


def test_held_out_accuracy(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    quality = held_out_share(jobs.document_quality(spark, folder), labels, "quality")
    assert quality[1] > 0.98 and quality[0] > 0.85
    toxic = held_out_share(jobs.document_toxicity(spark, folder), labels, "toxic")
    assert toxic[0] > 0.98 and toxic[1] > 0.7
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_classifiers_take_odd_rows(spark):
    rows = spark.createDataFrame(
        [(1, None, 1, "a"), (None, "", 0, "b"), (3, "123 !?", None, None), (4, "plain words here", 0, "a"), (4, "plain words here", 1, "b")],
        "doc_id long, text string, label int, score string",
    )
    for known in (rows, rows.limit(0)):
        toxic = score_toxicity(rows, fit_toxicity(known, label_col="label")).collect()
        good = score_quality(rows, fit_quality(known, label_col="label")).collect()
        assert len(toxic) == len(good) == 5 and all(0 <= r.score <= 1 for r in toxic + good)
        langs = identify_languages(rows, fit_languages(known, lang_col="score")).collect()
        assert [r.nearest for r in langs if r.doc_id in (1, 3)] == ["und", "und"]
    assert score_toxicity(rows.limit(0), fit_toxicity(rows, label_col="label")).collect() == []


def test_every_ngram_has_a_part_in_toxicity(spark):
    # Words made up for the test; the rare misspelling shares its n-grams with the usual spelling only.
    names = ["river", "boat", "garden", "window", "lantern", "meadow", "copper", "thunder"]
    plain = lambda: " ".join(RANDOM.choices(names, k=30))
    rows = [(f"{plain()} vrogglekin {plain()}", 1) for _ in range(150)] + [(plain(), 0) for _ in range(150)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    seen = np.unique(np.concatenate([distinct_ngrams(text.encode()) for text, _ in rows]))
    assert (model.weights[distinct_ngrams(b"vrogglekin")] > 0).mean() > 0.9 and np.count_nonzero(model.weights) > 0.9 * len(seen)
    same = plain()
    assert model.score(f"{same} vrogglkin".encode()) > model.score(f"{same} window".encode())


def test_dictionaries_know_the_ends_of_long_texts(spark):
    filler = lambda: " ".join(str(RANDOM.random()) for _ in range(2000))
    texts = [(f"{filler()} {'the lighthouse keeper rows home ' * 50}", 1) for _ in range(12)] + [(filler(), 0) for _ in range(12)]
    model = fit_quality(spark.createDataFrame(texts, "text string, quality int"))
    assert b"lighthouse keeper" in model.good and b"lighthouse keeper" not in model.bad


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(50, 50), (None, 3), (60, 61), (61, 60)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {60: 60, 61: 60}


def test_vector_links_equal_comparing_all_pairs(spark):
    random_state = np.random.default_rng(5)
    centres = random_state.normal(size=(60, 16))
    vectors = [(c + random_state.normal(size=16) * 0.12).tolist() for c in centres for _ in range(8)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    labels = [i % 2 if i % 50 else None for i in range(len(vectors))]
    rows = [(i, v, label, 0) for i, (v, label) in enumerate(zip(vectors, labels))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, number int")
    got = {r.vec_id: r for r in link_vectors(df).collect()}
    assert len(got) == len(vectors)
    units = np.array([np.array(v) / np.linalg.norm(v) if i < 485 else np.zeros(16) for i, v in enumerate(vectors)])
    near = units @ units.T >= 0.98
    near &= np.array([[a is not None and a == b for b in labels] for a in labels])
    np.fill_diagonal(near, False)
    counts = near.sum(axis=1)
    assert all(got[i].n_links <= counts[i] for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.9 * counts.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(485, 491))
    assert link_vectors(df.limit(0)).collect() == []


def test_leaks_survive_replaced_words(spark):
    vocabulary = [f"v{i}" for i in range(500)]
    item = RANDOM.choices(vocabulary, k=40)
    changed = [w if i % 8 else "other" for i, w in enumerate(item)]
    rest = lambda n: " ".join(RANDOM.choices(vocabulary, k=n))
    texts = [None, "", rest(300), f"{rest(50)} {' '.join(item).upper()}. {rest(9)}", f"{rest(7)} {' '.join(changed)}", " ".join(item[:25]), " ".join(item[:9]), " ".join(item[::2])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item int")
    benchmark = spark.createDataFrame([(1, " ".join(item), 0), (2, "too short", 0), (3, None, 0), (4, rest(30), 0)], "item_id long, text string, words int")
    for block in (10, 1000):
        found = {(r.doc_id, r.item_id): r.equal_words for r in find_leaks(docs, benchmark, block_words=block).collect()}
        assert found == {(3, 1): 40, (4, 1): 35, (5, 1): 25}
    assert find_leaks(docs.limit(0), benchmark).collect() == find_leaks(docs, benchmark.limit(0)).collect() == []


def test_short_items_are_compared_whole(spark):
    texts = ["What is the capital?", "what is  the capital", "So what is the capital?", "", None, "...", "What is the capital?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital?"), (2, ""), (3, None), (4, "the capital"), (5, " ".join(map(str, range(30))))], "item_id long, text string")
    for block in (3, 1000):
        assert sorted(tuple(r) for r in find_leaks(docs, benchmark, block_words=block).collect()) == [(i, 1, 4, 0) for i in (0, 1, 6)]


def test_leaks_are_found_wherever_the_changed_words_stand(spark):
    allowed = {12: 2, 13: 2, 14: 2, 15: 3, 16: 3, 17: 3, 18: 3, 19: 3, 20: 4}
    items = {width: [f"i{width}w{i}" for i in range(width)] for width in allowed}
    texts = [
        (width, " ".join("other" if i in changed else word for i, word in enumerate(items[width])))
        for width, most in allowed.items()
        for changed in combinations(range(width), most)
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(width, " ".join(item)) for width, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.equal_words for r in find_leaks(docs, benchmark).collect()}
    assert found == {(i, width): width - allowed[width] for i, (width, _) in enumerate(texts)}


@pytest.mark.parametrize(("window", "min_equal"), [(8, 0.7), (14, 0.6), (20, 0.75), (22, 0.8)])
def test_seeds_fit_under_other_rules(window, min_equal):
    masks = seed_masks(window, min_equal)
    for width in range(min(12, window), window + 1):
        most = max(n for n in range(width) if width - n >= width * min_equal)
        spans = [{at + i for i, bit in enumerate(m) if bit == "1"} for m in masks for at in range(width - len(m) + 1)]
        assert all(any(span.isdisjoint(changed) for span in spans) for changed in combinations(range(width), most))


def test_every_speaker_is_the_assistant_once(spark):
    # A made-up conversation of three people.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|end|>"), (1, 2, "Bo", "Hello"), (1, 3, None, None), (1, 4, "Ann", "Bye"), (2, 0, "system", "x"), (None, None, "Ann", "é😀")]
    got = {(r.conv_id, r.perspective): r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, "Ann"), (1, "Bo"), (1, "unknown"), (None, "Ann")}
    ann = got[1, "Ann"]
    assert ann.text == (
        "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user|>Bo:\nHello<|end|>\n"
        "<|user|>unknown:\n<|end|>\n<|assistant|>\nBye<|end|>\n"
    )
    assert [ann.text[a:b] for a, b in ann.trained] == ["Hi < |end|><|end|>\n", "Bye<|end|>\n"]
    assert [got[None, "Ann"].text[a:b] for a, b in got[None, "Ann"].trained] == ["é😀<|end|>\n"]


def test_dialogues_are_cut_by_their_number_of_messages(spark):
    # Made-up messages: without a conversation or turn, with the same turn, and all alike.
    rows = [(None, i % 8, "Ann", f"m{i}") for i in range(95)] + [(1, None, "Ann", f"m{i}") for i in range(30)] + [(2, 5, "Ann", "same")] * 40 + [(3, 900 * i, "Ann", f"m{i}") for i in range(10)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part): r for r in rotate_perspectives(messages, turns_per_sample=10).collect()}
    sizes = {key: r.n_messages for key, r in got.items()}
    assert sizes == {(None, p): 10 if p < 9 else 5 for p in range(10)} | {(1, p): 10 for p in range(3)} | {(2, p): 10 for p in range(4)} | {(3, 0): 10}
    in_order = sorted((turn, text) for conversation, turn, _, text in rows if conversation is None)
    whole = "".join(got[None, p].text for p in range(10))
    assert whole == "".join(f"<|assistant|>\n{text}<|end|>\n" for _, text in in_order)


@pytest.mark.parametrize("broadcast_rows", [0, 200_000])
def test_every_part_is_written_for_every_speaker(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("pvtables.llm.dialogues.BROADCAST_ROWS", broadcast_rows)
    # A made-up conversation: Cy speaks once at the start, and a second instruction comes late.
    roles = {0: "system", 3: "Cy", 25: "system"}
    rows = [(7, i, roles.get(i, ("Ann", "Bo")[i % 2]), f"m{i}") for i in range(40)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.part, r.perspective): r for r in rotate_perspectives(messages, turns_per_sample=10).collect()}
    assert set(got) == {(part, speaker) for part in range(4) for speaker in ("Ann", "Bo", "Cy")}
    for (part, speaker), r in got.items():
        shown = [i for i in range(10 * part + 10) if i >= 10 * part or roles.get(i) == "system"]
        assert [int(line[1:].removesuffix("<|end|>")) for line in r.text.split("\n")[1::2]] == shown
        own = [f"m{i}<|end|>\n" for i in shown if rows[i][2] == speaker]
        assert [r.text[a:b] for a, b in r.trained] == own and r.n_messages == len(shown)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(99, 1), (98, 0)]])
def test_documents_stay_without_labels_to_learn_from(spark, tmp_path, labels):
    docs = spark.createDataFrame([(1, "rivers and boats"), (2, "a quiet harbour"), (None, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = dict(corpus_pipeline.STAGES)["toxicity"](spark, docs, str(tmp_path))
    assert sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)


def test_pipeline_stages_keep_columns_and_clean_rows(spark, folder):
    passage = " ".join(spark.read.parquet(f"{folder}/benchmark.parquet").first().text.split())
    # The credential is made up for the test.
    rows = [(1, "clean words about rivers and boats"), (2, "clean words about rivers and boats"), (3, passage), (4, "here token=madeup99 ends"), (None, "no id at all here"), (6, None), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near_duplicates"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 6]
    assert 3 not in {r.doc_id for r in stages["benchmark_leaks"](spark, docs, folder).collect()}
    # Rows that share an id are judged apart.
    twice = docs.where("doc_id IN (1, 2, 3)").withColumn("doc_id", F.when(F.col("doc_id") == 3, 1).otherwise(F.col("doc_id")))
    assert sorted(r.text for r in stages["benchmark_leaks"](spark, twice, folder).collect()) == [rows[0][1]] * 2
    assert sorted(r.text for r in stages["near_duplicates"](spark, twice, folder).collect()) == sorted([rows[0][1], passage])
    blanked = {r.doc_id: r for r in stages["secrets"](spark, docs, folder).collect()}
    assert (blanked[4].text, blanked[4].n_chars, blanked[6].text) == ("here [assign] ends", 18, None)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == [], name
