"""Safety summaries kept up to date while AE records arrive.

The stream keeps one piece of state: the AE rows reduced to one row per
(cohort, subject, term) with row counts and flags, the same reduction the
batch report starts from.  It is a table, so it may outgrow the memory of the
executors.  Each micro-batch adds its own reduction as a partition and never
writes those of earlier ones again, then recomputes the summaries from the
table with the batch code and overwrites the result tables.  Spark's
checkpoint gives every row to one batch, and a batch that is run again after a
restart replaces its partition, so no row is counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvtables.functions.cohort import is_event
from pvtables.functions.timeparts import utc_date
from pvtables.operators.cohorts import collect_cohorts, pool_placebo
from pvtables.operators.counts import COHORT_KEYS, cohort_totals, merge_reduced, reduce_records
from pvtables.operators.profiles import late_arrivals
from pvtables.operators.quality import dedup_records
from pvtables.plans import report as rpt
from pvtables.session import work_dir

SUMMARIES: dict[str, Callable] = {
    "overview": rpt.overview,
    "subject_incidence": rpt.subject_incidence,
    "event_frequency": rpt.event_frequency,
}


# Files that a micro-batch takes in at most, by their size; one larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """AE rows of a Parquet folder (or file) as an unbounded stream, in file order.

    Every micro-batch brings the results up to date, at a cost that follows
    all rows so far.  A backlog is therefore cut by size, not file by file.
    """
    schema = spark.read.parquet(path).schema
    reader = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
    )
    if os.path.isfile(path):
        # A stream watches a folder; a single file is watched through its folder.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamRun:
        return cls(work_dir(spark, name))


def start_query(writer, run: StreamRun, until_done: bool = True):
    """Start a stream writer checkpointed under ``run``.

    With ``until_done`` it processes everything available, in as many
    micro-batches as the source allows, and returns when done.
    """
    query = writer.option("checkpointLocation", run.checkpoint)
    query = query.trigger(availableNow=True) if until_done else query
    handle = query.start()
    if until_done:
        handle.awaitTermination()
    return handle


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of a snapshot as its newest finished batch left it, or as it was before a batch; None if there are none.

    Every batch writes the buckets that it changes to a folder of its own and
    then names them in the table of versions.  A bucket is read from the last
    batch that names it, so a batch that was stopped halfway is not seen.
    """
    try:
        versions = spark.read.parquet(os.path.join(path, "versions"))
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    # One row per bucket.
    newest = versions.groupBy("batch_bucket").agg(F.max("batch").alias("batch")).collect()
    if not newest:
        return None
    of_batch: dict[int, list[int]] = {}
    for row in newest:
        of_batch.setdefault(row.batch, []).append(row.batch_bucket)
    current = reduce(or_, ((F.col("_batch") == batch) & F.col("_bucket").isin(held) for batch, held in of_batch.items()))
    return spark.read.parquet(os.path.join(path, "rows")).where(current).drop("_batch")


def merge_into_snapshot(
    spark: SparkSession,
    changed: DataFrame,
    path: str,
    key: list[str],
    buckets: int,
    batch: int,
    combine: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> list[int]:
    """Merge rows into a snapshot of hash buckets; see :func:`read_snapshot`.

    Only the buckets that ``changed`` touches are written anew.  A changed row
    replaces the old row of its key, unless ``combine``, which gets all rows and
    the columns to group by, makes one row of both.  Old rows are those of
    earlier batches, so a batch that is run again leaves the same snapshot.
    Nothing of earlier batches is overwritten.  Returns the touched buckets.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    changed = changed.withColumn("_bucket", bucket)
    touched = [r[0] for r in changed.select("_bucket").distinct().collect()]
    if not touched:
        return []
    held = read_snapshot(spark, path, before=batch)
    rows = changed
    if held is not None:
        held = held.where(F.col("_bucket").isin(touched))
    if held is not None and combine:
        rows = combine(held.unionByName(changed), ["_bucket", *key])
    elif held is not None:
        cond = [held[k].eqNullSafe(changed[k]) for k in key]
        rows = held.join(changed, cond, "left_anti").unionByName(changed.select(*held.columns))
    rows.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(os.path.join(path, "rows", f"_batch={batch}"))
    named = spark.createDataFrame([(batch, b) for b in touched], "batch long, batch_bucket int")
    named.coalesce(1).write.mode("append").parquet(os.path.join(path, "versions"))
    return touched


def summaries_stream(stream: DataFrame, run: StreamRun, names=tuple(SUMMARIES), until_done: bool = True):
    """Maintain the named summaries as tables under ``run``.

    Each micro-batch is reduced to (cohort, subject, term) rows, which it writes
    to a partition of its own.  The summaries are recomputed from the partitions
    so far and overwritten.
    """
    spark, held = stream.sparkSession, run.table("reduced")
    key = [*COHORT_KEYS, "subject_id", "pt"]

    def publish(arrived: DataFrame, batch_id: int) -> None:
        reduce_records(pool_placebo(arrived)).write.mode("overwrite").parquet(os.path.join(held, f"batch={batch_id}"))
        rows = spark.read.parquet(held).where(F.col("batch") <= batch_id).drop("batch")
        # A subject may report a term again in a later batch.
        reduced = merge_reduced(rows, key) if batch_id > 0 else rows
        # One row per cohort, read several times by the term summaries; the overview does without.
        totals = cohort_totals(rows, margin=False).persist()
        try:
            cohorts = collect_cohorts(rows if set(names) == {"overview"} else totals, validate=False)
            for name in names:
                summary = SUMMARIES[name](rows, cohorts) if name == "overview" else SUMMARIES[name](reduced, cohorts, totals=totals)
                summary.write.mode("overwrite").parquet(run.table(name))
        finally:
            totals.unpersist()

    return start_query(stream.writeStream.foreachBatch(publish), run, until_done)


def summary_from_stream(spark: SparkSession, path: str, name: str, run: StreamRun | None = None) -> DataFrame:
    """Run the summary stream over everything in ``path`` and read the result."""
    run = run or StreamRun.fresh(spark, f"{name}_stream")
    summaries_stream(read_stream(spark, path), run, names=(name,))
    return spark.read.parquet(run.table(name))


def listing_stream(stream: DataFrame, run: StreamRun, until_done: bool = True):
    """Append each arriving event to a listing table (no row numbers)."""
    events = pool_placebo(stream).where(is_event()).withColumn("group", F.col("cohort_label"))
    cols = [c for c in rpt.LISTING_COLUMNS if c != "row_order"]
    writer = events.select(*cols).writeStream.format("parquet").option("path", run.table("listing")).outputMode("append")
    return start_query(writer, run, until_done)


def dedup_stream(stream: DataFrame, run: StreamRun, until_done: bool = True):
    """Append only the first copy of every record to a deduplicated table.

    Copies may arrive in any later batch, so each batch is compared with the
    ids of the whole table so far.  A batch writes a partition of its own, which
    it replaces when it is run again.
    """
    spark, records = stream.sparkSession, run.table("records")

    def publish(arrived: DataFrame, batch_id: int) -> None:
        first = dedup_records(arrived)
        if batch_id > 0:
            held = spark.read.parquet(records).where(F.col("batch") < batch_id).select("record_id")
            first = first.join(held, first["record_id"].eqNullSafe(held["record_id"]), "left_anti")
        first.write.mode("overwrite").parquet(os.path.join(records, f"batch={batch_id}"))

    return start_query(stream.writeStream.foreachBatch(publish), run, until_done)


def daily_intake_stream(stream: DataFrame, run: StreamRun, until_done: bool = True):
    """Rows, events and distinct subjects per UTC day of arrival and cohort.

    The state is per (arrival window, cohort, subject), so distinct subjects
    stay exact.  There is no watermark: a late batch still updates its day,
    which is what the intake report asks for, at the price of state that
    keeps every day.
    """
    pooled = pool_placebo(stream)
    # One-day tumbling windows on arrival time; windows start at midnight UTC.
    state = pooled.groupBy(F.window("received_at", "1 day").alias("_window"), "cohort", "subject_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(is_event()).alias("_events")
    )

    def publish(per_subject: DataFrame, batch_id: int) -> None:
        per_subject.withColumn("day", utc_date("_window.start")).groupBy("day", "cohort").agg(
            F.sum("_rows").cast("long").alias("n_rows"),
            F.sum("_events").cast("long").alias("n_events"),
            F.count(F.lit(1)).alias("n_subjects"),
        ).write.mode("overwrite").parquet(run.table("daily_intake"))

    return start_query(state.writeStream.outputMode("complete").foreachBatch(publish), run, until_done)


def late_arrivals_stream(stream: DataFrame, run: StreamRun, until_done: bool = True):
    """Late reporting per cohort and onset month, updated with each batch."""
    state = late_arrivals(pool_placebo(stream))

    def publish(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(run.table("late_arrivals"))

    return start_query(state.writeStream.outputMode("complete").foreachBatch(publish), run, until_done)
