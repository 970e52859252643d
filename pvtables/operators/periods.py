"""Subjects with events in any span of months, from one small summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvtables.functions.cohort import cohort_code, is_event
from pvtables.functions.timeparts import utc_date


def monthly_reporters(records: DataFrame) -> DataFrame:
    """Per cohort and month of receipt, the subjects with events by the month in which they last had one before.

    Months are counted from year 0; ``before`` is null for a first event.  Such a
    summary has at most one row for each earlier month, however many
    subjects there are, and a new month adds rows without changing the others.
    """
    month = F.year(utc_date("received_at")) * 12 + F.month(utc_date("received_at")) - 1
    active = records.where(is_event()).select(cohort_code().alias("cohort"), "subject_id", month.alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("cohort", "subject_id").orderBy("month"))
    return active.withColumn("before", before).groupBy("cohort", "month", "before").agg(F.count(F.lit(1)).alias("n"))


def period_subjects(monthly: DataFrame) -> DataFrame:
    """Distinct subjects of every span of months, from :func:`monthly_reporters` alone.

    A subject is counted in the first month of the span in which it has an event,
    which is the one whose month before lies outside the span.  The counts are therefore exact.
    """
    ends = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if ends["first"] is None:
        first = last = 0
    else:
        first, last = ends
    # Each count belongs to the spans that start after the month before.
    starts = F.explode(F.sequence(F.coalesce(F.col("before") + 1, F.lit(first)), "month")).alias("start")
    new = monthly.select("cohort", starts, "month", "n").groupBy("cohort", "start", "month").agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy("cohort", "start").orderBy("month")
    so_far = new.select("cohort", "start", "month", F.sum("n").over(in_order).alias("n"), F.lead("month").over(in_order).alias("until"))
    # Months without new subjects keep the count.
    spans = so_far.select("cohort", "start", F.explode(F.sequence("month", F.coalesce(F.col("until") - 1, F.lit(last)))).alias("end"), "n")

    def first_day(column: str):
        return F.make_date(F.floor(F.col(column) / 12).cast("int"), (F.col(column) % 12 + 1).cast("int"), F.lit(1))

    return spans.select("cohort", first_day("start").alias("from_month"), first_day("end").alias("to_month"), F.col("n").cast("double").alias("n_subjects_est"))
