"""Events over time: follow-up, exposure, episodes and the analysis table.

``subjects`` has one row per randomised subject with its dose and follow-up
dates; its events are those with the same randomisation number.  Events are
reduced to distinct days or terms of a subject before they are joined, so a
subject with very many rows costs no more than its number of days or terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvtables.functions.cohort import ALL_COHORT, cohort_code, is_event
from pvtables.functions.timeparts import utc_date
from pvtables.operators.quality import term_key
from pvtables.session import save_table

DAYS_PER_YEAR = 365.25
# Day number of an end that never comes, later than any date.
NEVER = 1 << 40


def time_to_first_event(records: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject, days from randomisation to the first event or to the end of follow-up.

    Events without a date or before randomisation are ignored.
    """
    days = records.where(is_event() & F.col("start_date").isNotNull()).select("randomisation_id", "start_date").distinct()
    people = subjects.select("randomisation_id", cohort_code().alias("cohort"), "randomised_on", "followed_until")
    later = people.join(days, "randomisation_id").where(F.col("start_date") >= F.col("randomised_on"))
    first = later.groupBy("randomisation_id").agg(F.min("start_date").alias("first"))
    return people.join(first, "randomisation_id", "left").select(
        "randomisation_id",
        "cohort",
        F.col("first").isNotNull().alias("had_event"),
        F.date_diff(F.coalesce("first", "followed_until"), "randomised_on").alias("days"),
    )


def first_event_curve(times: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of each cohort from :func:`time_to_first_event`.

    The windows run over one row per cohort and day, whatever the number of subjects.
    """
    per_day = times.groupBy("cohort", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("had_event").alias("n_events"))
    by_day = Window.partitionBy("cohort").orderBy("days")
    from_here = Window.partitionBy("cohort").orderBy(F.col("days").desc())
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(from_here)).where("n_events > 0")
    free = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(by_day)
    return at_risk.select("cohort", "days", "n_at_risk", "n_events", free.alias("event_free"))


def exposed_subjects(subjects: DataFrame) -> DataFrame:
    """Dosed subjects with their cohort and days of exposure."""
    dosed = subjects.where(F.col("last_dose_on") >= F.col("first_dose_on"))
    return dosed.select(
        "randomisation_id", cohort_code().alias("cohort"), (F.date_diff("last_dose_on", "first_dose_on") + 1).alias("days")
    )


def exposure_rates(cells: DataFrame, exposed: DataFrame) -> DataFrame:
    """Subjects per 100 subject-years from ``cells`` (item, cohort, n), with the 'All' rows."""
    exposure = exposed.groupBy("cohort").agg(F.sum("days").alias("days"))
    both = F.explode(F.array(F.col("cohort"), F.lit(ALL_COHORT)))
    rows = cells.join(exposure, "cohort").select(F.col("item").alias("pt"), both.alias("cohort"), "n", "days")
    sums = rows.groupBy("pt", "cohort").agg(F.sum("n").alias("n_subjects"), (F.sum("days") / DAYS_PER_YEAR).alias("subject_years"))
    return sums.withColumn("rate", F.col("n_subjects") * 100 / F.col("subject_years"))


def episodes(records: DataFrame) -> DataFrame:
    """Reports of one term by one subject joined while they overlap or follow on directly.

    A report without an end never ends; one that ends before it starts covers
    its first day.  Reports are first combined per starting day, so a window
    holds no more rows than the calendar has days.
    """
    start = F.unix_date("start_date").cast("long")
    last = F.greatest(F.unix_date("end_date").cast("long"), start)
    end = F.when(F.col("end_date").isNotNull(), last).otherwise(F.lit(NEVER))
    rows = records.where(is_event() & F.col("start_date").isNotNull()).dropDuplicates(["record_id"])
    days = rows.groupBy("subject_id", "pt", start.alias("start")).agg(F.max(end).alias("end"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("subject_id", "pt").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = days.withColumn("opens", F.coalesce(F.col("start") > reached + 1, F.lit(True)))
    numbered = marked.withColumn("episode", F.count_if("opens").over(in_order))
    found = numbered.groupBy("subject_id", "pt", "episode").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n_records")
    )
    return found.select("subject_id", "pt", _date("start").alias("episode_start"), _date("end").alias("episode_end"), "n_records")


def _date(day: str) -> Column:
    return F.date_from_unix_date(F.nullif(F.col(day), F.lit(NEVER)).cast("int"))


def periodic_summary(records: DataFrame) -> DataFrame:
    """Serious events per term, cohort and year of receipt, in the year and up to its end.

    A term stays listed until the last year in which any row was received.
    """
    year = F.year(utc_date("received_at"))
    last_year = records.agg(F.max(year)).scalar()
    serious = records.where(is_event() & (F.col("sae") == "Yes"))
    counts = serious.groupBy("pt", cohort_code().alias("cohort"), year.alias("year")).agg(F.count(F.lit(1)).alias("n"))
    terms = counts.groupBy("pt", "cohort").agg(
        F.min("year").alias("first"), F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("by_year")
    )
    years = terms.select("pt", "cohort", "by_year", F.explode(F.sequence("first", last_year)).alias("year"))
    interval = F.coalesce(F.try_element_at("by_year", F.col("year")), F.lit(0).cast("long"))
    so_far = Window.partitionBy("pt", "cohort").orderBy("year")
    rows = years.select("year", "pt", "cohort", interval.alias("n_interval"))
    return rows.withColumn("n_cumulative", F.sum("n_interval").over(so_far))


def analysis_dataset(records: DataFrame, subjects: DataFrame, term_classes: DataFrame) -> DataFrame:
    """Each reported event once, with organ classes, study day, duration and first occurrence.

    The first record of each subject and term is found by an aggregate, not by
    sorting the group, and marked by its id.
    """
    events = records.where(is_event()).dropDuplicates(["record_id"])
    order = F.struct(F.col("start_date").isNull(), "start_date", "record_id")
    first = events.groupBy("subject_id", "pt").agg(F.min(order)["record_id"].alias("record_id"))
    doses = subjects.select("randomisation_id", "first_dose_on")
    classes = term_classes.groupBy(term_key().alias("term")).agg(F.array_sort(F.collect_set("organ_class")).alias("classes"))
    rows = (
        events.withColumn("term", term_key())
        .join(doses, "randomisation_id", "left")
        .join(classes, "term", "left")
        .join(first.select("record_id", F.lit(True).alias("first")), "record_id", "left")
    )
    since_dose = F.date_diff("start_date", "first_dose_on")
    return rows.select(
        "record_id",
        "subject_id",
        cohort_code().alias("cohort"),
        "pt",
        F.coalesce("classes", F.array().cast("array<string>")).alias("organ_classes"),
        "start_date",
        (since_dose + (since_dose >= 0).cast("int")).alias("study_day"),
        (since_dose >= 0).alias("treatment_emergent"),
        F.when(F.col("end_date") >= F.col("start_date"), F.date_diff("end_date", "start_date") + 1).alias("duration_days"),
        F.coalesce("first", F.lit(False)).alias("first_of_term"),
    )


def cumulative_incidence(records: DataFrame, subjects: DataFrame, term_classes: DataFrame) -> DataFrame:
    """Per cohort and organ class, the probability of a first event by day, with death as a competing risk.

    A subject leaves a class's risk set with its first event of the class, with its
    death, or at the end of its follow-up, whichever of the first two comes first;
    events and deaths after the follow-up still count.  The curve is that of Aalen and
    Johansen, with one row for each day on which some subject had an event.

    Subjects are counted once for all classes by how they leave without any event.
    Those with an event of a class are then moved, so that no subject is
    repeated for classes it has no event of.
    """
    classes = term_classes.select(term_key().alias("term"), "organ_class").distinct()
    people = subjects.select("randomisation_id", cohort_code().alias("cohort"), "randomised_on", "followed_until")
    ended = F.coalesce("end_date", "start_date")
    deaths = records.where((F.col("outcome") == "Fatal") & ended.isNotNull()).select("randomisation_id", ended.alias("day")).distinct()
    died = people.join(deaths, "randomisation_id").where(F.col("day") >= F.col("randomised_on")).groupBy("randomisation_id").agg(F.min("day").alias("died_on"))
    left = people.join(died, "randomisation_id", "left").select(
        "randomisation_id",
        "cohort",
        "randomised_on",
        F.date_diff(F.coalesce("died_on", "followed_until"), "randomised_on").alias("leaves"),
        F.col("died_on").isNotNull().cast("long").alias("died"),
    )
    left = save_table(records.sparkSession, left, "leaving")
    starts = records.where(is_event() & F.col("start_date").isNotNull()).select("randomisation_id", term_key().alias("term"), "start_date").distinct()
    days = F.date_diff("start_date", "randomised_on")
    events = starts.join(classes, "term").join(left, "randomisation_id").where(days >= 0)
    events = events.groupBy("randomisation_id", "cohort", "organ_class", "leaves", "died").agg(F.min(days).alias("days"))
    events = save_table(records.sparkSession, events.where("died = 0 OR days <= leaves"), "first_events")

    gone = events.select("cohort", "organ_class", F.col("leaves").alias("days"), F.lit(-1).alias("n"), (-F.col("died")).alias("deaths"), F.lit(0).alias("events"))
    come = events.select("cohort", "organ_class", "days", F.lit(1).alias("n"), F.lit(0).alias("deaths"), F.lit(1).alias("events"))
    moved = gone.unionByName(come)
    usual = left.groupBy("cohort", F.col("leaves").alias("days")).agg(F.count(F.lit(1)).alias("n"), F.sum("died").alias("deaths"))
    usual = events.select("cohort", "organ_class").distinct().join(usual, "cohort").withColumn("events", F.lit(0))
    per_day = moved.unionByName(usual).groupBy("cohort", "organ_class", "days").agg(*(F.sum(c).alias(c) for c in ("n", "deaths", "events")))
    by_day = Window.partitionBy("cohort", "organ_class").orderBy("days")
    from_here = Window.partitionBy("cohort", "organ_class").orderBy(F.desc("days"))
    # Moving can leave a day without anyone.
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(from_here)).where("n > 0")
    free = F.product(1 - (F.col("events") + F.col("deaths")) / F.col("n_at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    rows = at_risk.withColumn("step", F.coalesce(free, F.lit(1.0)) * F.col("events") / F.col("n_at_risk"))
    rows = rows.withColumn("cumulative_incidence", F.sum("step").over(by_day))
    return rows.where("events > 0").select("cohort", "organ_class", "days", "n_at_risk", F.col("events").alias("n_events"), "cumulative_incidence")
