"""Near-duplicate vectors through a pivot-permutation index.

Reference vectors, the pivots, are spread over the data.  Each vector is
described by its nearest pivots in order of nearness, and entered into the list
of each of them.  Vectors that share enough pivots are compared exactly; all
others are too far apart.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvtables.llm.components import connected_components
from pvtables.llm.saved import saved

# Vectors from which pivots are chosen.
SAMPLE = 8192
MIN_PIVOTS, MAX_PIVOTS = 16, 4096
# Entries of a list that are compared with each other at a time.
BLOCK = 1024
# Vectors whose distances to all pivots are held at a time, 16 MB for 4,096 pivots.
DESCRIBED_AT_A_TIME = 500


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Unit vectors of the sample, each as far as possible from those before it."""
    chosen = [0]
    nearest = sample @ sample[0]
    while len(chosen) < min(n_pivots, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _unit(vectors: list, size: int) -> np.ndarray:
    """Vectors as rows of length one, in double precision, filled up with zeros to one size."""
    rows = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    # Dividing by the largest part first keeps very large and very small numbers in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def link_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    n_nearest: int = 8,
    min_shared: int = 2,
    n_pivots: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per input row: the id column, ``n_links``, the number of
    other rows linked directly, and ``component_id``, the smallest id reachable
    by links, the row's own included.  Rows with a null label, and vectors that
    are null, empty, zero or hold null or non-finite parts, link with nothing;
    neither do vectors of different sizes.  Equal vectors are compared once and
    counted as often as they occur.  A null id never names a component, and
    other columns are ignored.

    Pivots are chosen from at most 8,192 vectors; there are as many as the
    square root of the number of vectors, within 16 and 4,096, unless
    ``n_pivots`` says otherwise.  Every vector is indexed.  Two vectors are
    compared if ``min_shared`` pivots are among the ``n_nearest`` of both.  The
    index is approximate, but links found are exact.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = saved(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("name"), F.count("*").alias("copies"))
        .withColumn("number", F.xxhash64("label", "vector")),
        "vectors",
    )
    count, size = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    sample = [r[0] for r in classes.orderBy("number").limit(SAMPLE).select("vector").collect()]
    pivots = choose_pivots(_unit(sample, size), n_pivots or min(MAX_PIVOTS, max(MIN_PIVOTS, ceil(sqrt(count)))))
    described = _describe(classes, pivots, n_nearest)
    found = saved(_compare(described, size, len(pivots), min_shared, min_cosine), "vector_links")
    groups = connected_components(found.where("linked != number").select(F.col("number").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("number").agg(F.sum("n_links").alias("n_links"))
    grouped = classes.join(groups, classes["number"] == groups["node"], "left").withColumn("component", F.coalesce("component", "number"))
    names = grouped.groupBy("component").agg(F.min("name").alias("component_id"))
    result = saved(
        grouped.join(names, "component").join(links, "number", "left").select(
            "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
        ),
        "vector_classes",
    )
    linked = rows.where(usable).join(result, ["label", "vector"]).select("id", "n_links", "component_id")
    others = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(others).withColumnRenamed("id", id_col)


def _describe(classes: DataFrame, pivots: np.ndarray, n_nearest: int) -> DataFrame:
    """Add ``nearest``, the numbers of the nearest pivots in order."""
    n_nearest = min(n_nearest, len(pivots))

    def describe(batches):
        for batch in (b.slice(at, DESCRIBED_AT_A_TIME) for b in batches for at in range(0, b.num_rows, DESCRIBED_AT_A_TIME)):
            near = _unit(batch.column("vector").to_pylist(), pivots.shape[1]) @ pivots.T
            first = np.argsort(-near, axis=1, kind="stable")[:, :n_nearest].astype(np.int32)
            nearest = pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32) * n_nearest, first.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, nearest], names=[*batch.schema.names, "nearest"])

    kept = classes.select("label", "number", "copies", "vector")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(describe, f"{fields}, nearest array<int>")


def _compare(described: DataFrame, size: int, n_pivots: int, min_shared: int, min_cosine: float) -> DataFrame:
    """Rows of ``number``, ``n_links`` and ``linked``, a vector of the same component.

    Long lists are cut into blocks, and every two blocks meet in one task, so
    that no task holds more than two.  A pair that shares several pivots is
    compared in the list of the first.  Per task only sums and one link per
    vector are returned, not the pairs.
    """
    entries = saved(
        described.select("label", F.size("vector").alias("size"), "number", "copies", "vector", "nearest", F.explode("nearest").alias("pivot")),
        "pivot_lists",
    )
    blocks = saved(
        entries.groupBy("label", "size", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks")), "pivot_blocks"
    )
    own = F.pmod(F.xxhash64("number"), F.col("n_blocks")).cast("int")
    placed = entries.join(blocks, ["label", "size", "pivot"]).select(
        "label", "size", "pivot", "number", "copies", "vector", "nearest", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"),
    )
    placed = placed.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        pivot = table.column("pivot")[0].as_py()
        own, low, high = (table.column(c).to_numpy() for c in ("own", "low", "high"))
        units = _unit(table.column("vector").to_pylist(), size)
        numbers, copies = table.column("number").to_numpy(), table.column("copies").to_numpy()
        near = np.zeros((len(numbers), n_pivots), np.float32)
        near[np.arange(len(numbers))[:, None], np.array(table.column("nearest").to_pylist())] = 1
        candidate = (near @ near.T >= min_shared) & (near[:, :pivot] @ near[:, :pivot].T == 0)
        if low[0] != high[0]:
            candidate &= own[:, None] != own[None, :]
        np.fill_diagonal(candidate, False)
        linked = candidate & (units @ units.T >= min_cosine)
        touched = linked.any(axis=1)
        linked = linked[np.ix_(touched, touched)]
        group = _smallest_reachable(linked)
        return pa.table({
            "number": numbers[touched],
            "n_links": linked.astype(np.int64) @ copies[touched],
            "linked": numbers[touched][group],
        })

    return placed.groupBy("label", "size", "pivot", "low", "high").applyInArrow(compare, "number long, n_links long, linked long")


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest index reachable."""
    group = np.arange(len(linked))
    while len(group):
        lowest = np.minimum(group, np.where(linked, group[None, :], len(group)).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == group).all():
            break
        group = lowest
    return group
