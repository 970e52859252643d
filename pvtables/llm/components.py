"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvtables.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has the columns ``a`` and ``b`` of one orderable type, in any
    order; rows with a null and links of a node to itself are ignored.  Returns
    ``node`` and ``component``; nodes without links are absent, and an empty
    table gives an empty result.

    Links are rewired alternately to the smallest neighbour of each node among
    its larger and its smaller neighbours, until every component is a star
    around its smallest node.  The number of passes grows with the logarithm of
    the component size.  Every pass is saved, minima are combined before the
    shuffle, and no node's neighbours are gathered in one task.
    """
    stars = saved(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    while not _all_stars(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = saved(both.groupBy("a").agg(F.min("b").alias("low")), "lowest").withColumn("low", F.least("a", "low"))
        larger = saved(
            both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
            "links",
        )
        lowest = saved(larger.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        moved = larger.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = saved(moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _all_stars(links: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or both a smaller and a larger one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()
