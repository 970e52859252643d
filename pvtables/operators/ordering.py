"""Global row numbers over sorted data without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted on the order keys; each
partition numbers its own rows and adds the row count of all partitions before
it.  Only one small row per partition is aggregated and broadcast.  The
sorted rows are saved to the shared checkpoint folder first (one write, no
recomputation), so that the counts and the numbered rows are read from one
saved copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvtables.session import work_dir


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_order", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``.

    ``order`` should be a total order (end with a unique key); rows that tie on
    every key must be identical for the numbering to be reproducible.  The
    partition count defaults to the larger of ``spark.sql.shuffle.partitions``
    and the input's partition count; it is set explicitly so that adaptive
    execution keeps the range partitions as they are, and it bounds the
    broadcast table of offsets.
    """
    spark = df.sparkSession
    # As many range partitions as the input has splits (at least the shuffle
    # setting), so partitions stay the size of input splits as data grows.
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # The tagged rows are written once to the shared checkpoint folder, so the
    # partition sizes and the rows they number come from the same saved data
    # even if a task is re-run elsewhere.
    saved = work_dir(spark, "row_numbers")
    ordered.withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}).write.parquet(saved)
    tagged = spark.read.parquet(saved)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    ).drop("_part", "_pos", "_first", "_offset")


def listing_order(pooled_placebo: bool, tiebreak: Sequence[str]) -> list[Column]:
    """Order keys of the event listing.

    Cohort code ascending, compared as text when some row was pooled into
    placebo (codes are then text: '10' sorts before '2') and as a number
    otherwise; then randomisation_id and start_date; nulls last in each; then
    the ``tiebreak`` columns, which stand in for the input order.
    """
    codes = [F.col("cohort")] if pooled_placebo else [F.col("cohort").try_cast("long"), F.col("cohort")]
    keys = [c.asc_nulls_last() for c in codes]
    keys += [F.col("randomisation_id").asc_nulls_last(), F.col("start_date").asc_nulls_last()]
    return keys + [F.col(c).asc_nulls_last() for c in tiebreak]
