"""From raw documents to tokens for training a language model.

Documents pass five stages.  Toxic ones go, one document of each group of near
duplicates stays, documents that hold benchmark passages go, secrets are blanked
out, and the rest is encoded.  Each stage is written as a Parquet table in the
shared checkpoint folder and read again by the next.

Every stage takes ``(spark, docs, tables_dir)``, where ``docs`` has at least the
columns ``doc_id`` and ``text``.  Other columns are passed on unchanged, except
that ``n_chars`` follows the text.  Empty tables stay empty, null and empty texts
are judged like any other text, and ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvtables.llm.batches import row_key
from pvtables.llm.jobs import TOXIC_FROM, tokenizer_file, toxicity_model
from pvtables.llm.leaks import find_leaks
from pvtables.llm.saved import saved
from pvtables.llm.secrets import scan_versions
from pvtables.llm.simhash import near_duplicates
from pvtables.llm.toxicity import score_toxicity
from pvtables.llm.tree_bpe import encode_documents
from pvtables.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, does not reject.

    All documents stay if there are no labelled ones of both kinds to learn from.
    """
    model = toxicity_model(spark, tables_dir)
    if not model.tells_apart:
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    scores = score_toxicity(rows, model, id_col="row")
    return scores.where(F.col("score") < TOXIC_FROM).select("row.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key made of id and text, so that different texts with one id are judged apart."""
    key = F.struct(row_key(docs, "doc_id", "text").alias("id"), F.xxhash64("text").alias("content"))
    return docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints, the one with the smallest id.

    Of rows that are equal in id and text one stays.  A row without an id is
    known by its text instead.
    """
    rows = _keyed(docs)
    groups = near_duplicates(rows.select("key", "row.text"), id_col="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    rows = _keyed(docs)
    leaks = find_leaks(rows.select("key", "row.text"), read_table(spark, tables_dir, "benchmark"), id_col="key")
    return rows.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of each secret in brackets in its place."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = scan_versions(rows, id_col="row").select("row.*", "spans")
    text = F.when(F.size("spans") > 0, _blanked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def _blanked(text: Column, spans: Column) -> Column:
    """Text with every span replaced; overlapping spans leave one mark."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, span: F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(
                span["start"] >= done["at"],
                F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), span["kind"], F.lit("]")),
            ).otherwise(done["text"]).alias("text"),
        ),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return done


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokens = encode_documents(docs, tokenizer_file())
    return tokens.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of a tables folder through all stages; returns the last one's table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
