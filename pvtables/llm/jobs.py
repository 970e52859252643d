"""The operators applied to the tables of a folder; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvtables.llm.dialogues import rotate_perspectives
from pvtables.llm.languages import fit_languages, identify_languages
from pvtables.llm.leaks import find_leaks
from pvtables.llm.near_vectors import link_vectors
from pvtables.llm.prefix_trie import build_trie, ending_digests
from pvtables.llm.quality import fit_quality, score_quality
from pvtables.llm.repeated_passages import remove_repeated
from pvtables.llm.samples import balanced_sample
from pvtables.llm.secrets import scan_versions
from pvtables.llm.simhash import near_duplicates
from pvtables.llm.token_alignment import align_documents
from pvtables.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pvtables.llm.tree_bpe import encode_documents
from pvtables.llm.web_archive import build_index, find_captures, read_records, write_archives
from pvtables.session import work_dir
from pvtables.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
# The two tokenizers that are aligned with each other.
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Kinds of secrets that are counted on their own, in order of rank.
BASE_SECRETS = ("assign", "access", "hex")
# Labelled texts of each class that a classifier learns from.
TEXTS_PER_LABEL = 2000
GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after passages of 35 words that occur elsewhere are removed."""
    kept = remove_repeated(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, access keys and other secrets in every document."""
    found = scan_versions(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SECRETS))
    counts = [_count_kind(kind).alias(f"n_{kind}") for kind in BASE_SECRETS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three words differ in two bits at most."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more; one of each group is kept."""
    links = link_vectors(read_table(spark, tables_dir, "embeddings"))
    return links.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation written out once for each participant."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def fold(n_folds: int) -> Column:
    """A document's fold, from 0 to ``n_folds`` - 1, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _labelled_texts(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """A balanced sample of labelled texts, without fold 0 of 5, which is held out."""
    labels = read_table(spark, tables_dir, "labels").where(fold(5) != 0).select("doc_id", label)
    sample = balanced_sample(labels, label, "doc_id", TEXTS_PER_LABEL)
    # At most about 2,000 rows of each label, so the broadcast is small.
    return read_table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    model = fit_quality(_labelled_texts(spark, tables_dir, "quality"))
    return _judged(score_quality(read_table(spark, tables_dir, "documents"), model), GOOD_FROM)


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """A model learnt from the labelled documents."""
    return fit_toxicity(_labelled_texts(spark, tables_dir, "toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    return _judged(score_toxicity(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir)), TOXIC_FROM)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from the others; fold 2 of 4 is held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(fold(4) != 2)))
    return found.select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("nearest").alias("lang_pred"), "score", (F.col("language") != F.col("nearest")).alias("rejected")
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    aligned = align_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    return aligned.select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.when(F.col("n_first") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read every one back through the capture index."""
    pages, folder = read_table(spark, tables_dir, "pages"), work_dir(spark, "archive")
    index = build_index(write_archives(pages, folder), folder)
    records = read_records(find_captures(pages, index), folder, payloads=False)
    return records.select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def shared_beginnings(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations share, and what is saved by keeping it once.

    ``conversations`` names those that have no messages.  Ids are whole numbers.
    """
    trie = build_trie(messages, conversations)
    nothing = F.sha2(F.lit(""), 256)
    return trie.nodes.join(ending_digests(trie.endings), ["high", "low"], "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", nothing).alias("ends_sha256"),
    )
