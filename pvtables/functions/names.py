"""Snake-case normalisation of column names.

Delivered files spell the same column many ways (``Subject ID``, ``subjectId``,
``Subject.ID``); every report addresses columns by their normalised name.  The
rule is written once, as a Spark column expression, so that it can run over the
header rows of any number of delivered files; :func:`clean_column_names`
applies the same expression to a DataFrame's own schema.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived by decomposition.

    Every letter of the Latin-1 Supplement and Latin Extended-A/B blocks whose
    canonical decomposition starts with an ASCII letter maps to that letter.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch)[:1]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, ACCENT_BASES = _accent_table()

# Letters without a decomposition that spell as two ASCII letters.
LIGATURES = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L"}

# Symbols that become words of their own.
SYMBOL_WORDS = {"%": "percent", "#": "number"}


def clean_name(raw: Column | str) -> Column:
    """Snake-case form of one name (no de-duplication).

    Accents are dropped, ``%`` and ``#`` become words, a lower-case letter or
    digit followed by an upper-case letter starts a new word, runs of other
    characters separate words, words are joined by ``_`` in lower case, and a
    name starting with a digit gets the prefix ``x``.  An empty result is ``x``.
    """
    s = F.col(raw) if isinstance(raw, str) else raw
    s = F.translate(s, ACCENTED, ACCENT_BASES)
    for letter, spelled in LIGATURES.items():
        s = F.regexp_replace(s, letter, spelled)
    for symbol, word in SYMBOL_WORDS.items():
        s = F.regexp_replace(s, symbol, f" {word} ")
    s = F.regexp_replace(s, r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(F.lower(s), r"[^a-z0-9]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return (
        F.when(s == "", F.lit("x"))
        .when(s.rlike(r"^[0-9]"), F.concat(F.lit("x"), s))
        .otherwise(s)
    )


def unique_names(names: Column) -> Column:
    """Array of names in which each that is already taken gets the suffix ``_2``, ``_3``, ..., the first that is free."""

    def free(taken: Column, name: Column) -> Column:
        others = F.transform(F.sequence(F.lit(2), F.size(taken) + 2), lambda n: F.concat(name, F.lit("_"), n.cast("string")))
        return F.get(F.filter(others, lambda other: ~F.array_contains(taken, other)), 0)

    return F.aggregate(
        names,
        F.array().cast("array<string>"),
        lambda taken, name: F.array_append(taken, F.when(F.array_contains(taken, name), free(taken, name)).otherwise(name)),
    )


def clean_names_of(spark: SparkSession, names: list[str]) -> list[str]:
    """Clean a list of names with the same Spark expression used for headers."""
    if not names:
        return []
    df = spark.createDataFrame([(names,)], "names array<string>")
    return df.select(unique_names(F.transform("names", clean_name))).first()[0]


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its unique snake-case name."""
    return df.toDF(*clean_names_of(df.sparkSession, df.columns))
