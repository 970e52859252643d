"""Preferred terms suggested from the investigator's own words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvtables.operators.quality import term_key
from pvtables.session import save_table

# Runs of letters and digits; everything else stands between words.
WORD = r"[\p{L}\p{N}]+"


def autocode(records: DataFrame, terms: DataFrame, text_col: str = "verbatim_term") -> DataFrame:
    """The longest dictionary term that stands in each record's text as whole words.

    Case doesn't count, all other characters do.  Of equally long terms the
    first in binary order is taken.  Terms without a letter or digit are
    never suggested.  Returns one row per record id with some text:
    ``record_id``, ``pt``, the text, ``suggested_pt`` (null if no term occurs)
    and ``agrees``, whether the coded term is the suggested one.

    Each distinct text is searched once.  A term is only looked for in texts
    that have its longest word, so texts and terms meet in a join on words.
    """
    coded = records.where(F.col(text_col).rlike(r"\S")).dropDuplicates(["record_id"]).select("record_id", "pt", text_col)
    texts = coded.select(F.lower(text_col).alias("text")).distinct()
    words = texts.select("text", F.explode(F.array_distinct(_words("text"))).alias("word"))
    # The sort puts the longest word first.
    rarest = F.array_sort(F.transform(_words("phrase"), lambda w: F.struct((-F.length(w)).alias("size"), w.alias("word"))))
    phrases = terms.select("pt", F.lower("pt").alias("phrase")).distinct()
    phrases = phrases.select("pt", "phrase", F.get(rarest, 0)["word"].alias("word")).where("word IS NOT NULL")
    found = words.join(phrases, "word").where(_stands_in(F.col("phrase"), F.col("text")))
    best = found.groupBy("text").agg(F.min(F.struct((-F.length("pt")).alias("size"), "pt"))["pt"].alias("suggested_pt"))
    # Some texts are very common.  Read from a saved table, they can be split among tasks.
    best = save_table(records.sparkSession, best, "suggestions")
    rows = coded.withColumn("text", F.lower(text_col)).join(best, "text", "left")
    return rows.select("record_id", "pt", text_col, "suggested_pt", (term_key("pt") == term_key("suggested_pt")).alias("agrees"))


def _words(column: str) -> Column:
    return F.regexp_extract_all(F.col(column), F.lit(WORD), F.lit(0))


def _stands_in(phrase: Column, text: Column) -> Column:
    """Whether a phrase occurs with no letter or digit right before or after it.

    The pieces of the text between the phrase's occurrences tell what stands
    next to each.  Overlapping occurrences are found as well, since the
    search is for the phrase within its borders.
    """
    quoted = F.concat(F.lit(r"\Q"), F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.contains(text, phrase) & F.rlike(text, F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])")))
