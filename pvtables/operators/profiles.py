"""Further views of the pooled AE rows: subjects, severity, time and arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvtables.functions.cohort import ALL_COHORT, flag_match, is_event
from pvtables.functions.timeparts import after_days, utc_date

# Severity grades that count, mildest first.
SEVERITY_ORDER = ["Mild", "Moderate", "Severe"]

# Days after onset beyond which a report counts as late.
LATE_AFTER_DAYS = 30


def subject_summary(pooled: DataFrame) -> DataFrame:
    """Per subject and cohort: events, distinct terms, first/last onset, flags."""
    per_term = pooled.groupBy("subject_id", "cohort", "pt").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.when(is_event(), F.col("start_date"))).alias("_first"),
        F.max(F.when(is_event(), F.col("start_date"))).alias("_last"),
        F.bool_or(flag_match("any_sae")).alias("_sae"),
        F.bool_or(flag_match("any_ar")).alias("_ar"),
    )
    return per_term.groupBy("subject_id", "cohort").agg(
        F.coalesce(F.sum(F.when(is_event(), F.col("_rows"))), F.lit(0)).cast("long").alias("n_events"),
        F.count("pt").cast("long").alias("n_terms"),
        F.min("_first").alias("first_onset"),
        F.max("_last").alias("last_onset"),
        F.bool_or("_sae").alias("any_sae"),
        F.bool_or("_ar").alias("any_related"),
    )


def incidence_by_severity(pooled: DataFrame) -> DataFrame:
    """Subjects per term and cohort at the worst severity they reported."""
    rank = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity_label"))
    graded = pooled.where(is_event()).select("pt", "cohort", "subject_id", rank.alias("_rank")).where(F.col("_rank") > 0)
    worst = graded.groupBy("pt", "cohort", "subject_id").agg(F.max("_rank").alias("_rank"))
    per_cohort = worst.groupBy("pt", "cohort", "_rank").agg(F.count(F.lit(1)).alias("n_subjects"))
    margin = per_cohort.groupBy("pt", "_rank").agg(F.sum("n_subjects").alias("n_subjects")).select(
        "pt", F.lit(ALL_COHORT).alias("cohort"), "_rank", "n_subjects"
    )
    names = F.array(*[F.lit(s) for s in SEVERITY_ORDER])
    return per_cohort.unionByName(margin).select(
        "pt", "cohort", F.element_at(names, F.col("_rank").cast("int")).alias("severity"), F.col("n_subjects").cast("long")
    )


def top_terms_per_cohort(term_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms with most subjects in each cohort (ties by term).

    The window runs over term-level counts, one row per term and cohort.
    """
    w = Window.partitionBy("cohort").orderBy(F.col("n_subjects").desc(), F.col("pt").asc())
    ranked = term_counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("cohort", "rank", "pt", "n_subjects", "n_events")


def monthly_onsets(pooled: DataFrame) -> DataFrame:
    """Events and reporting subjects per cohort and month of onset."""
    month = F.trunc(F.col("start_date"), "month").alias("month")
    per_subject = pooled.where(is_event()).groupBy("cohort", month, "subject_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_subject.groupBy("cohort", "month").agg(
        F.sum("_rows").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_subjects")
    )


def late_arrivals(pooled: DataFrame) -> DataFrame:
    """Per cohort and onset month: events, late ones and the largest lag."""
    late = F.coalesce(after_days("received_at", "start_date", LATE_AFTER_DAYS), F.lit(False))
    lag = F.datediff(utc_date("received_at"), F.col("start_date"))
    events = pooled.where(is_event()).select(
        "cohort", F.trunc(F.col("start_date"), "month").alias("month"), late.alias("_late"), lag.alias("_lag")
    )
    return events.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if("_late").alias("n_late"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def daily_intake(pooled: DataFrame) -> DataFrame:
    """Rows, events and distinct subjects received per UTC day and cohort."""
    day = utc_date("received_at").alias("day")
    per_subject = pooled.groupBy(day, "cohort", "subject_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(is_event()).alias("_events")
    )
    return per_subject.groupBy("day", "cohort").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_events").cast("long").alias("n_events"),
        F.count(F.lit(1)).alias("n_subjects"),
    )


def arm_coverage(records: DataFrame, arms: DataFrame) -> DataFrame:
    """Cohort codes of the AE data against the planned arms, before pooling."""
    per_subject = records.groupBy("group_number", "subject_id").agg(F.count_if(is_event()).alias("_events"))
    counts = per_subject.groupBy("group_number").agg(
        F.count(F.lit(1)).alias("subjects"), F.sum("_events").cast("long").alias("events")
    )
    # Labels are gathered from distinct (code, label) pairs, so a code's list
    # holds each label once however many rows carry it.
    labels = (
        records.select("group_number", "group_label")
        .where(F.col("group_label").isNotNull())
        .distinct()
        .groupBy("group_number")
        .agg(F.array_sort(F.collect_list("group_label")).alias("labels_in_data"))
    )
    found = counts.join(labels, "group_number", "left")
    planned = arms.select("group_number", F.col("group_label").alias("planned_label"), F.lit(True).alias("planned"))
    both = found.join(planned, "group_number", "full")
    labels = F.coalesce(F.col("labels_in_data"), F.array().cast("array<string>"))
    matches = F.coalesce(labels == F.array(F.col("planned_label")), F.lit(False))
    return both.select(
        "group_number",
        F.coalesce(F.col("planned"), F.lit(False)).alias("planned"),
        "planned_label",
        labels.alias("labels_in_data"),
        (matches & F.col("planned_label").isNotNull()).alias("label_matches"),
        F.coalesce(F.col("subjects"), F.lit(0)).cast("long").alias("subjects"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
    )


def duration_quantiles(pooled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of event duration in days."""
    days = F.datediff(F.col("end_date"), F.col("start_date"))
    durations = pooled.where(is_event() & (F.col("end_date") >= F.col("start_date"))).select("cohort", days.alias("_d"))
    q = F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy)
    out = durations.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "cohort", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )
