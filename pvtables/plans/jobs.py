"""Ready-to-run jobs over a folder of AE tables.

Each job takes a SparkSession and the folder that holds the Parquet tables
(``ae_records``, ``ae_csv_lines``, ``arms``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvtables.functions.cells import format_cell
from pvtables.functions.cohort import ALL_COHORT, FLAG_COLUMNS, SUBJECTS_ITEM, flag_match, is_event
from pvtables.operators import approx, counts, profiles, quality
from pvtables.operators import cohorts as cohort_ops
from pvtables.plans import report as rpt
from pvtables.sources import csvfiles
from pvtables.operators.summary import complete_cohorts, with_denominators
from pvtables.sources.tables import ARMS_TABLE, CSV_LINES_TABLE, ae_input, read_ae_records, read_table

# ---------------------------------------------------------------- the report


def _reduction(spark: SparkSession, tables_dir: str, by=(), validate: bool = False):
    """One row per cohort, subject and term, saved once, and the cohorts found in it.

    Totals, term counts and cohorts all come from the saved table, so a job
    reads the AE rows once.
    """
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    reduced = rpt.save_table(spark, counts.reduce_records(pooled, by), "reduced")
    return reduced, cohort_ops.collect_cohorts(reduced, validate=validate)


def subject_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, subjects with any AE, AR, AESI, SAE, fatal AE or discontinuation."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    return rpt.overview(counts.record_flags(pooled))


def subject_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per common term and cohort, subjects who reported it and their share."""
    reduced, cohorts = _reduction(spark, tables_dir)
    return rpt.subject_incidence(reduced, cohorts)


def event_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per common term and cohort, events and their share of cohort events."""
    reduced, cohorts = _reduction(spark, tables_dir)
    return rpt.event_frequency(reduced, cohorts)


def event_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event row in listing order, numbered."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    cohorts = cohort_ops.collect_cohorts(pooled, validate=False)
    return rpt.listing(pooled, cohorts)


def safety_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four report tables stacked as cells."""
    return rpt.stack_report(rpt.build_report(spark, read_ae_records(spark, tables_dir)))


def safety_report_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report after dropping repeated deliveries of the same record."""
    return rpt.stack_report(rpt.build_report(spark, read_ae_records(spark, tables_dir), dedup=True))


def overview_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject overview in the report's layout."""
    reduced, cohorts = _reduction(spark, tables_dir, validate=True)
    return rpt.wide_summary(rpt.overview(reduced), cohorts)


def subject_incidence_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject incidence of common terms in the report's layout."""
    reduced, cohorts = _reduction(spark, tables_dir, validate=True)
    return rpt.wide_summary(rpt.subject_incidence(reduced, cohorts), cohorts)


def event_frequency_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event frequency of common terms in the report's layout."""
    reduced, cohorts = _reduction(spark, tables_dir, validate=True)
    return rpt.wide_summary(rpt.event_frequency(reduced, cohorts), cohorts)


# ------------------------------------------------------- report building blocks


def pooled_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every AE row with its cohort after placebo pooling."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    return pooled.select("record_id", "subject_id", "group_number", "cohort", "cohort_label")


def cohort_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cohort code and label pairs with their subject counts."""
    return cohort_ops.cohort_dimension(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def cohort_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort code and label pairs that would make the report ambiguous."""
    return cohort_ops.cohort_conflicts(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def subject_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per subject and cohort with the six safety flags."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    flags = counts.subject_flags(counts.record_flags(pooled))
    return flags.select("subject_id", "cohort", "cohort_label", *FLAG_COLUMNS, "n_rows")


def flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed counts of flagged subjects per cohort, with the All row."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    return counts.flag_counts(counts.subject_flags(counts.record_flags(pooled)))


def cohort_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects and events per cohort with the All row."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    return counts.cohort_totals(counts.record_flags(pooled))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subjects and events per term and cohort."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    return counts.term_counts(counts.reduce_records(pooled)).select(
        "pt", "cohort", "cohort_label", "n_subjects", "n_events"
    )


def common_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms reported by at least two distinct subjects."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    return counts.common_terms(counts.record_flags(pooled))


# ----------------------------------------------------------- by study


def overview_by_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subject overview computed separately for each study."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    return rpt.overview(counts.record_flags(pooled, ["study_code"]), by=["study_code"])


def incidence_by_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject incidence of common terms computed separately for each study."""
    reduced, cohorts = _reduction(spark, tables_dir, ["study_code"])
    return rpt.subject_incidence(reduced, cohorts, ["study_code"])


def event_frequency_by_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event frequency of common terms computed separately for each study."""
    reduced, cohorts = _reduction(spark, tables_dir, ["study_code"])
    return rpt.event_frequency(reduced, cohorts, ["study_code"])


# ------------------------------------------------- incidence of flagged events


def _flagged_incidence(spark: SparkSession, tables_dir: str, flag: str) -> DataFrame:
    reduced, cohorts = _reduction(spark, tables_dir)
    totals = counts.cohort_totals(reduced, margin=False)
    return rpt.term_incidence(reduced.where(F.col(flag)), totals, cohorts)


def serious_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject incidence of every term among serious events."""
    return _flagged_incidence(spark, tables_dir, "any_sae")


def related_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject incidence of every term among treatment-related events."""
    return _flagged_incidence(spark, tables_dir, "any_ar")


def aesi_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject incidence of every term among events of special interest."""
    return _flagged_incidence(spark, tables_dir, "any_aesi")


# ------------------------------------------------------------- listings


def fatal_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal events in listing order."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    cohorts = cohort_ops.collect_cohorts(pooled, validate=False)
    return rpt.listing(pooled, cohorts, flag_match("any_death"), SHORT_LISTING)


def discontinuation_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that led to discontinuation, in listing order."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    cohorts = cohort_ops.collect_cohorts(pooled, validate=False)
    return rpt.listing(pooled, cohorts, flag_match("any_discontinuation"), SHORT_LISTING)


SHORT_LISTING = [
    "row_order",
    "record_id",
    "group",
    "subject_id",
    "randomisation_id",
    "pt",
    "start_date",
    "end_date",
    "outcome",
    "severity_label",
    "causality_coded",
]


# ------------------------------------------------------- data quality checks


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once."""
    return quality.duplicate_records(read_ae_records(spark, tables_dir))


def dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The AE table with one row per record."""
    return quality.dedup_records(read_ae_records(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every AE column."""
    return quality.column_profile(read_ae_records(spark, tables_dir))


def code_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values of the coded columns and whether the report recognises them."""
    return quality.code_values(read_ae_records(spark, tables_dir))


def date_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event records with missing or impossible dates."""
    return quality.date_checks(read_ae_records(spark, tables_dir))


def multi_cohort_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects found in more than one cohort after pooling."""
    return quality.multi_cohort_subjects(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def roster_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with both events and a no-event roster row."""
    return quality.roster_conflicts(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def uncoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with investigator text but no coded term."""
    return quality.uncoded_events(read_ae_records(spark, tables_dir))


def term_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms spelled several ways that differ only in case or spaces."""
    return quality.term_variants(read_ae_records(spark, tables_dir))


def incidence_clean_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject incidence after merging spellings of the same term."""
    records = read_ae_records(spark, tables_dir)
    key = quality.term_key("pt")
    keyed = records.withColumn("pt", F.when(key != "", key))
    pooled = rpt.prepare(spark, keyed)
    reduced = rpt.save_table(spark, counts.reduce_records(pooled), "reduced")
    return rpt.subject_incidence(reduced, cohort_ops.collect_cohorts(reduced, validate=False))


# ------------------------------------------------------------- exploration


def subject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and cohort, a profile of reported events."""
    return profiles.subject_summary(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def incidence_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects per term and cohort at their worst severity."""
    return profiles.incidence_by_severity(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def top_terms_per_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten terms with most subjects in each cohort."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    return profiles.top_terms_per_cohort(counts.term_counts(counts.reduce_records(pooled)))


def monthly_onsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and reporting subjects per cohort and month of onset."""
    return profiles.monthly_onsets(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def arm_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts of the AE data compared with the planned arms."""
    return profiles.arm_coverage(read_ae_records(spark, tables_dir), read_table(spark, tables_dir, ARMS_TABLE))


def duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of event duration per cohort."""
    return profiles.duration_quantiles(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def term_subjects_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subjects per term and cohort."""
    return approx.term_subjects_approx(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def subjects_per_cohort_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subjects per cohort."""
    return approx.subjects_per_cohort_approx(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def top_terms_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty terms with most event rows."""
    return approx.top_terms(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def late_arrivals_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late reporting per cohort and onset month, over the whole table at once."""
    return profiles.late_arrivals(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


def daily_intake_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, events and subjects received per UTC day and cohort, at once."""
    return profiles.daily_intake(rpt.prepare(spark, read_ae_records(spark, tables_dir)))


# ------------------------------------------------------ delivered CSV lines


def _csv_delivery(spark: SparkSession, tables_dir: str):
    return csvfiles.ingest_lines(read_table(spark, tables_dir, CSV_LINES_TABLE))


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed AE rows parsed from delivered CSV lines."""
    return _csv_delivery(spark, tables_dir).records


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV lines that cannot be parsed, with the reason."""
    return _csv_delivery(spark, tables_dir).quarantine


def csv_clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered header name with its snake-case form."""
    return _csv_delivery(spark, tables_dir).headers


def csv_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required AE columns missing from, or extra in, each delivered file."""
    return _csv_delivery(spark, tables_dir).schema


def csv_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, blanks, loaded rows, rejected lines, subjects."""
    return csvfiles.delivery_summary(_csv_delivery(spark, tables_dir))


# ----------------------------------------------- steps of the report on their own


def table_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The AE table as the report accepts it, required columns checked."""
    return ae_input(spark, read_ae_records(spark, tables_dir))


def event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled event rows: every row with a preferred term, repeats kept."""
    pooled = rpt.prepare(spark, read_ae_records(spark, tables_dir))
    return pooled.where(is_event()).select("record_id", "subject_id", "cohort", "cohort_label", "pt")


def listing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event listing under its display headers."""
    return rpt.listing_display(event_listing(spark, tables_dir))


def cohort_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column order and label of each cohort code in the report's layout."""
    reduced, _ = _reduction(spark, tables_dir, validate=True)
    pairs = reduced.select("cohort", F.col("cohort_label").alias("column_name")).distinct()
    pairs = pairs.unionByName(spark.range(1).select(F.lit(ALL_COHORT).alias("cohort"), F.lit(ALL_COHORT).alias("column_name")))
    order = Window.orderBy((F.col("cohort") == ALL_COHORT).asc(), F.col("cohort").asc())
    return pairs.select(F.row_number().over(order).cast("int").alias("position"), "cohort", "column_name")


def complete_term_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every common term against every cohort, absent counts filled with 0."""
    reduced, cohorts = _reduction(spark, tables_dir)
    common = counts.keep_common(counts.term_cohort_counts(reduced), reduced)
    subjects = complete_cohorts(common.select(F.col("pt").alias("item"), "cohort", F.col("n_subjects").alias("n")), cohorts.codes)
    events = complete_cohorts(common.select(F.col("pt").alias("item"), "cohort", F.col("n_events").alias("n")), cohorts.codes)
    return subjects.withColumnRenamed("n", "n_subjects").join(events.withColumnRenamed("n", "n_events"), ["item", "cohort"])


def attach_denominators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject-incidence cells with their cohort denominators, before the margin."""
    reduced, cohorts = _reduction(spark, tables_dir)
    common = counts.keep_common(counts.term_cohort_counts(reduced), reduced)
    cells = complete_cohorts(common.select(F.col("pt").alias("item"), "cohort", F.col("n_subjects").alias("n")), cohorts.codes)
    totals = counts.cohort_totals(reduced, margin=False)
    dens = totals.select("cohort", "cohort_label", F.col("subjects").alias("denominator"))
    return with_denominators(cells, dens, SUBJECTS_ITEM)


def _summary_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    reduced, cohorts = _reduction(spark, tables_dir)
    totals = counts.cohort_totals(reduced, margin=False)
    parts = [
        ("table_1", rpt.overview(reduced)),
        ("table_2", rpt.subject_incidence(reduced, cohorts, totals=totals)),
        ("table_3", rpt.event_frequency(reduced, cohorts, totals=totals)),
    ]
    out = None
    for name, table in parts:
        table = table.select(F.lit(name).alias("table_name"), *table.columns)
        out = table if out is None else out.unionByName(table)
    return out


def item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per summary table and item: the All count that orders the rows."""
    rows = _summary_tables(spark, tables_dir).where(F.col("cohort") == ALL_COHORT)
    return rows.select("table_name", "item", F.col("n").alias("all_n"), "row_order")


def all_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The All rows of the three summaries: sums of the cohort rows."""
    rows = _summary_tables(spark, tables_dir).where(F.col("cohort") == ALL_COHORT)
    return rows.select("table_name", "item", "n", "denominator", "pct")


def format_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every summary cell rendered as text, with its typed count and share."""
    rows = _summary_tables(spark, tables_dir)
    return rows.select("table_name", "item", "cohort", "n", "pct", format_cell("n", "pct").alias("value"))


def subjects_per_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subjects per cohort over all rows, with the All row."""
    return cohort_totals(spark, tables_dir).select("cohort", "cohort_label", "subjects")


def events_per_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows per cohort, with the All row."""
    return cohort_totals(spark, tables_dir).select("cohort", "cohort_label", "events")


def term_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subjects per term and cohort."""
    return term_counts(spark, tables_dir).select("pt", "cohort", "n_subjects")


def term_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows per term and cohort."""
    return term_counts(spark, tables_dir).select("pt", "cohort", "n_events")


def unpivot_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag counts per cohort turned into one row per cohort and flag."""
    per_cohort = flag_counts(spark, tables_dir)
    cols = ["subjects", *FLAG_COLUMNS]
    return per_cohort.unpivot(["cohort", "cohort_label"], cols, "flag", "n")
