"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Each text is reduced to a 64-bit fingerprint, and documents are linked when
their fingerprints differ in at most ``max_distance`` bits.  Comparing all
fingerprints is avoided with covering bit masks.  For a distance r there are
2^(r+1) - 1 masks, each keeping a little more than half of the bits, chosen so
that any r differing bits are all hidden by at least one mask.  Two linked
fingerprints therefore agree completely under some mask, and no link is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvtables.llm.batches import text_slices
from pvtables.llm.components import connected_components
from pvtables.llm.saved import saved

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for lo in range(0, n, BLOCK):
        part = words[lo : lo + BLOCK + shingle_words - 1]
        shingles = [b" ".join(part)] if n == 1 else map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint`` of every document."""

    def compute(batches):
        for batch in text_slices(batches, "text"):
            found = [simhash(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {id_type}, fingerprint long").withColumnRenamed("id", id_col)


def covering_masks(max_distance: int) -> list[int]:
    """Unsigned masks of kept bits such that any ``max_distance`` bits are all hidden by one of them."""
    groups = 2 ** (max_distance + 1) - 1
    kept = lambda mask, bit: ((1 + bit % groups) & mask).bit_count() % 2
    return [sum(1 << bit for bit in range(BITS) if kept(mask, bit)) for mask in range(1, groups + 1)]


def link_near(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between fingerprints that differ in at most ``max_distance`` bits (0, 1 or 2).

    ``prints`` has distinct values of ``fingerprint`` and a ``name`` for each.
    Returns ``a`` and ``b``, names of linked fingerprints.  Not every pair is
    listed, but all that are near each other are connected through the rows.

    Fingerprints that share a masked value with another one are compared
    through the points around them: two fingerprints are within 2 bits exactly
    if some value is within 1 bit of both.  All fingerprints around one value
    are linked to its smallest name, so a large group gives rows in proportion
    to its size, not to its square.  At most 65 fingerprints lie around a value.
    """
    if max_distance == 0:
        return prints.select(F.col("name").alias("a"), F.col("name").alias("b")).limit(0)
    masks = [(_signed(m), _signed(~m & (2**BITS - 1))) for m in covering_masks(max_distance)]
    tables = F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(keep)).alias("masked"), F.lit(hide).alias("hidden"))
        for i, (keep, hide) in enumerate(masks)
    ))
    entries = prints.select("fingerprint", "name", F.inline(tables))
    shared = saved(entries.groupBy("mask", "masked").count().where("count > 1").drop("count"), "shared")
    near = entries.join(shared, ["mask", "masked"]).groupBy("fingerprint").agg(F.min("name").alias("name"), F.bit_or("hidden").alias("hidden"))
    flips = F.array(*(F.lit(_signed(1 << bit)) for bit in range(BITS)))
    around = F.transform(F.filter(flips, lambda bit: F.col("hidden").bitwiseAND(bit) != 0), lambda bit: F.col("fingerprint").bitwiseXOR(bit))
    points = near.select("name", F.col("fingerprint").alias("point"), F.lit(True).alias("itself")).unionByName(
        near.select("name", F.explode(around).alias("point"), F.lit(False).alias("itself"))
    )
    if max_distance == 1:
        # Two neighbours of one value can differ in two bits; only the value itself is near to both.
        centre = F.min(F.when(F.col("itself"), F.col("name")))
    else:
        centre = F.min("name")
    groups = points.groupBy("point").agg(centre.alias("b"), F.collect_list("name").alias("members"))
    return groups.select(F.explode("members").alias("a"), "b").where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id column, ``fingerprint`` (long) and
    ``component_id``, the smallest id of the group.  Texts are split at ASCII
    white space after lower-casing A-Z.  A text of fewer words than a shingle
    counts as one shingle; null and empty texts have fingerprint zero and are
    linked like any other.  Rows without an id join their group but never name
    it; ``component_id`` is null if no row of the group has an id.
    Repeated rows are kept, and other columns are ignored.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    rows = saved(fingerprints(docs, shingle_words, id_col, text_col).withColumnRenamed(id_col, "id"), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("name")), "prints")
    # Fingerprints stand for themselves here, so that those of rows without an id link others too.
    groups = connected_components(link_near(prints.select("fingerprint", F.col("fingerprint").alias("name")), max_distance))
    members = saved(
        prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
            "fingerprint", "name", F.coalesce("component", "fingerprint").alias("group")
        ),
        "members",
    )
    names = saved(members.groupBy("group").agg(F.min("name").alias("component_id")), "names")
    classes = saved(members.join(names, "group").select("fingerprint", "component_id"), "classes")
    return rows.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value
