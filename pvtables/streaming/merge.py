"""Merging daily AE deliveries into a curated table keyed by record_id.

Each UTC day of ``received_at`` is one batch.  A batch inserts the records the
target does not hold yet (one copy each) and skips the others.  A log of
merged days lets a stopped run resume.  The last merged day is always looked at
again, because more of its records may have arrived since.

All pending days are merged in one set-based pass that only appends.  The
target is partitioned by month of receipt.  Copies of a record are identical,
``received_at`` included, so only the months of the pending days are searched
for records already held.  If a run stops at any point, the next one finds the
same days pending and adds just the records that are still missing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvtables.functions.timeparts import utc_date
from pvtables.operators.quality import dedup_records

DAY = "merge_day"
MONTH = "received_month"


def _log_path(target: str) -> str:
    return target.rstrip("/") + "_merged_days"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_merged_day(spark: SparkSession, target: str) -> dt.date | None:
    """The latest day already merged into ``target``."""
    log = _read_or_none(spark, _log_path(target))
    return None if log is None else log.agg(F.max(DAY)).first()[0]


def merge_days(spark: SparkSession, records: DataFrame, target: str, through: dt.date | None = None) -> list:
    """Merge every unmerged day of ``records`` (up to ``through``) into ``target``.

    Later arrivals of the last merged day are added as well.  Returns the days
    merged for the first time, in order.
    """
    batches = records.withColumn(DAY, utc_date("received_at"))
    last = last_merged_day(spark, target)
    pending = batches if last is None else batches.where(F.col(DAY) >= F.lit(last))
    if through is not None:
        pending = pending.where(F.col(DAY) <= F.lit(through))
    days = [r[0] for r in pending.select(DAY).distinct().orderBy(DAY).collect()]
    if not days:
        return []
    month = F.year(DAY) * 100 + F.month(DAY)
    fresh = dedup_records(pending).select(*records.columns, month.alias(MONTH))
    held = _read_or_none(spark, target)
    if held is not None:
        first, final = (d.year * 100 + d.month for d in (days[0], days[-1]))
        fresh = fresh.join(held.where(F.col(MONTH).between(first, final)).select("record_id"), "record_id", "left_anti")
    # Rebalancing gathers each month's rows, and splits a month that is too large for one task.
    rows = fresh.select(*records.columns, MONTH).hint("rebalance", MONTH)
    rows.write.mode("append").partitionBy(MONTH).parquet(target)
    new_days = [d for d in days if d != last]
    if new_days:
        log = spark.createDataFrame([(d,) for d in new_days], f"{DAY} date")
        log.write.mode("append").parquet(_log_path(target))
    return new_days


def merged_table(spark: SparkSession, target: str) -> DataFrame:
    """The curated table without its bookkeeping column."""
    return spark.read.parquet(target).drop(MONTH)


def target_in(root: str) -> str:
    """Location of the curated table inside a working folder."""
    return os.path.join(root, "curated_ae")
