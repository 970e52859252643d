"""Benchmark passages that leaked into a collection, found by spaced seeds.

A seed mask looks at some words of a short span and ignores the others, so it
still matches where an ignored word was replaced.  The seeds of all benchmark
items are joined with those of the documents, and around each hit the two texts
are compared word by word.  All of it is built from DataFrame functions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that a seed compares (1) and ignores (0).  Wherever the changed words of a
# passage stand, one of these masks fits between them, as long as they are no more
# than CHANGED allows for the length of the passage: (words from, changed words).
MASKS = ("1101111", "1110010101", "11101000011")
CHANGED = ((20, 4), (15, 3), (12, 2))
# Words of the shortest items and texts in which passages are compared.
SHORTEST = 12
PUNCTUATION = ".,;:!?\"'()[]{}"
# Benchmark words that are broadcast at a time, about 50 MB.
BLOCK_WORDS = 330_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, without regard to case and punctuation."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), PUNCTUATION, "")
    return F.transform(F.array_remove(F.split(plain, r"\s+"), ""), lambda word: F.xxhash64(word))


def _using(value: Column, result) -> Column:
    """``result`` of a value that is computed once, however often the result refers to it."""
    return F.get(F.transform(F.array(value), result), 0)


def seed_masks(window_words: int, min_equal: float) -> tuple[str, ...]:
    """Masks of which one fits every passage that the rule of ``find_leaks`` allows."""
    widths = range(min(SHORTEST, window_words), window_words + 1)
    changed = {width: max((n for n in range(width) if width - n >= width * min_equal), default=0) for width in widths}
    if all(any(width >= words and n <= most for words, most in CHANGED) for width, n in changed.items()):
        return MASKS
    # n changed words leave n + 1 runs of unchanged ones, and the longest has at least the average length.
    return ("1" * min(ceil((width - n) / (n + 1)) for width, n in changed.items()),)


def _seeds(table: DataFrame, words: Column, masks: tuple[str, ...], *kept: str) -> DataFrame:
    """One row per span and mask of ``words``: where it is, and a hash of the words that the mask compares."""
    places = F.when(F.size("words") >= SHORTEST, F.sequence(F.lit(0), F.size("words") - min(map(len, masks))))
    spans = table.select(*kept, words.alias("words")).select(*kept, "words", F.explode(places).alias("at"))

    def seed(mask: str) -> Column:
        compared = [F.get("words", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]
        return F.when(F.col("at") + len(mask) <= F.size("words"), F.xxhash64(F.lit(int(mask, 2)), *compared))

    return spans.select(*kept, "at", F.explode(F.array(*map(seed, masks))).alias("seed")).where("seed IS NOT NULL")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 20,
    min_equal: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A document holds a passage if ``window_words`` consecutive words of the
    item, or all words of a shorter item, stand in it with at least the share
    ``min_equal`` of them unchanged and none inserted or left out.

    Returns one row per document id and item: the two id columns,
    ``equal_words``, the number of words that agree over the whole item in the
    best position, and ``start_word``, where the item would start in the
    document.  Case and punctuation do not count.  An item of fewer than 12
    words could stand in any ordinary text, so only a document that says the
    same and nothing else holds it.  Null texts and those without words give
    no rows.  Rows with the same id count as one document, and a
    null id is an id like any other.  Other columns are ignored.

    The benchmark is broadcast in blocks of at most ``block_words`` words, with
    one pass over the documents for each block.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("item_words")).where(
        F.size("item_words") > 0
    )
    is_short = F.size("item_words") < SHORTEST
    total, any_short = items.agg(F.coalesce(F.sum(F.size("item_words")), F.lit(0)), F.coalesce(F.bool_or(is_short), F.lit(False))).first()
    n_blocks = max(1, ceil(total / block_words))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item", "item_words"), F.lit(n_blocks)) == block)
        hits = _hits(texts, part.where(~is_short), window_words, min_equal)
        if any_short:
            hits = hits.unionByName(_same_texts(texts, part.where(is_short)))
        found = hits if found is None else found.unionByName(hits)
    best = found.groupBy("id", "item").agg(F.max(F.struct("equal_words", (-F.col("start")).alias("before"))).alias("best"))
    return best.select(
        F.col("id").alias(id_col),
        F.col("item").alias(item_col),
        F.col("best.equal_words").alias("equal_words"),
        (-F.col("best.before")).alias("start_word"),
    )


def _hits(texts: DataFrame, items: DataFrame, window_words: int, min_equal: float) -> DataFrame:
    """Verified places of items in documents; ``texts`` has ``id`` and ``text``."""
    masks = seed_masks(window_words, min_equal)
    wanted = _seeds(items, F.col("item_words"), masks, "item").select("item", F.col("at").alias("item_at"), "seed")
    hits = _seeds(texts, word_hashes(F.col("text")), masks, "id").join(F.broadcast(wanted), "seed")
    places = hits.select(F.col("id").alias("hit_id"), "item", (F.col("at") - F.col("item_at")).alias("start")).distinct()
    # Only documents with hits are split into words again.
    aligned = texts.join(places, F.col("id").eqNullSafe(F.col("hit_id"))).join(
        F.broadcast(items.withColumnRenamed("item", "own_item")), F.col("item").eqNullSafe(F.col("own_item"))
    )

    def equal(words: Column) -> Column:
        """Word by word: 1 where the document has the item's word in the same place."""
        place = lambda i: F.col("start") + i
        same = lambda word, i: (place(i) >= 0) & (F.get(words, F.greatest(F.lit(0), place(i))) == word)
        return F.transform("item_words", lambda word, i: F.when(same(word, i), 1).otherwise(0))

    def judge(equal: Column) -> Column:
        width = F.least(F.lit(window_words), F.size(equal))
        windows = F.sequence(F.lit(1), F.size(equal) - width + 1)
        holds = F.exists(windows, lambda first: _total(F.slice(equal, first, width)) >= width * F.lit(min_equal))
        return F.when(holds, _total(equal))

    judged = aligned.select("id", "item", "start", _using(_using(word_hashes(F.col("text")), equal), judge).alias("equal_words"))
    return judged.where("equal_words IS NOT NULL")


def _same_texts(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that consist of the words of a short item."""
    said = texts.select("id", word_hashes(F.col("text")).alias("item_words")).join(F.broadcast(items), "item_words")
    return said.select("id", "item", F.lit(0).alias("start"), F.size("item_words").alias("equal_words"))


def _total(ones: Column) -> Column:
    return F.aggregate(ones, F.lit(0), lambda total, one: total + one)
