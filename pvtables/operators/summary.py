"""Long-form summary tables: counts against cohort denominators.

A summary has one row per item and cohort, plus the 'All' margin and one
denominator row, with the schema

    item, cohort, cohort_label, n, denominator, pct, row_order

Items are terms or flags; the table is small (items x cohorts) whatever the
size of the AE table, because every count has already been aggregated.  The
margin and the ranking are window functions over those cells, so a summary is
one chain of operators with no second pass over its input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvtables.functions.cells import percent_tenth
from pvtables.functions.cohort import ALL_COHORT

SUMMARY_COLUMNS = ["item", "cohort", "cohort_label", "n", "denominator", "pct", "row_order"]


def complete_cohorts(counts: DataFrame, codes: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Give every item a row for every cohort code, absent counts as 0.

    The counts are pivoted on the known cohort codes and unpivoted again, which
    fills the grid in one aggregation without joining items to cohorts.
    """
    if not codes:
        return counts.select(*by, "item", "cohort", F.col("n").cast("long").alias("n")).limit(0)
    wide = counts.groupBy(*by, "item").pivot("cohort", list(codes)).agg(F.first("n"))
    long = wide.unpivot([*by, "item"], [F.col(f"`{c}`") for c in codes], "cohort", "n")
    return long.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def with_denominators(cells: DataFrame, denominators: DataFrame, total_item: str, by: Sequence[str] = ()) -> DataFrame:
    """Attach each cohort's denominator and add the denominator row.

    The inner join keeps only cohorts present in ``denominators`` (per ``by``)
    and brings their labels; ``denominators`` is one row per cohort, which
    adaptive execution broadcasts.
    """
    dens = denominators.select(*by, "cohort", "cohort_label", F.col("denominator").cast("long"))
    joined = cells.join(dens, [*by, "cohort"]).select(*by, "item", "cohort", "cohort_label", "n", "denominator")
    totals = dens.select(*by, F.lit(total_item).alias("item"), "cohort", "cohort_label", F.col("denominator").alias("n"), "denominator")
    return joined.unionByName(totals)


def finish_summary(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the 'All' margin, the shares and the item ranking.

    ``cells`` holds one row per item and present cohort (``by``, item, cohort,
    cohort_label, n, denominator).  'All' sums the cohorts, numerators and
    denominators alike; ``row_order`` ranks items by the 'All' count,
    descending, then by item in binary order.
    """
    per_item = Window.partitionBy(*by, "item")
    cells = cells.withColumns(
        {
            "_all_n": F.sum("n").over(per_item),
            "_all_d": F.sum("denominator").over(per_item),
            "_lead": F.row_number().over(per_item.orderBy("cohort")) == 1,
        }
    )
    rank = Window.partitionBy(*by).orderBy(F.col("_all_n").desc(), F.col("item").asc())
    cells = cells.withColumn("row_order", F.dense_rank().over(rank).cast("int"))
    own = F.struct("cohort", "cohort_label", "n", "denominator")
    margin = F.struct(
        F.lit(ALL_COHORT).alias("cohort"),
        F.lit(ALL_COHORT).alias("cohort_label"),
        F.col("_all_n").alias("n"),
        F.col("_all_d").alias("denominator"),
    )
    rows = F.when(F.col("_lead"), F.array(own, margin)).otherwise(F.array(own))
    out = cells.select(*by, "item", "row_order", F.explode(rows).alias("_r"))
    return out.select(
        *by,
        "item",
        F.col("_r.cohort").alias("cohort"),
        F.col("_r.cohort_label").alias("cohort_label"),
        F.col("_r.n").cast("long").alias("n"),
        F.col("_r.denominator").cast("long").alias("denominator"),
        percent_tenth("_r.n", "_r.denominator").alias("pct"),
        "row_order",
    )
