"""The safety report: overview, incidence, frequency and listing.

``build_report`` prepares the AE input once (placebo pooling, one reduction to
cohort x subject x term) and derives the three summaries and the listing from
it.  The reduction is saved once to the shared checkpoint folder, so however
many of the tables are computed, in one action or several, the AE rows are
scanned and shuffled once for the summaries.  The cohort totals and each
finished summary are saved too (they are small), and the summaries and the
listing run as concurrent Spark jobs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvtables.functions.cells import format_cell
from pvtables.functions.cohort import ALL_COHORT, EVENTS_ITEM, FLAG_ITEMS, SUBJECTS_ITEM, is_event
from pvtables.operators.cohorts import Cohorts, collect_cohorts, pool_placebo
from pvtables.operators.counts import (
    cohort_totals,
    flag_counts,
    keep_common,
    reduce_records,
    subject_flags,
    term_cohort_counts,
    term_counts,
)
from pvtables.operators.ordering import listing_order, number_rows
from pvtables.operators.quality import dedup_records
from pvtables.operators.summary import complete_cohorts, finish_summary, with_denominators
from pvtables.session import save_table
from pvtables.sources.tables import ae_input, ae_source

# Listing columns: display header -> AE column.
LISTING_HEADERS = {
    "Group": "group",
    "Rnd. ID": "randomisation_id",
    "PT": "pt",
    "Start Date": "start_date",
    "Start Time": "start_time",
    "End Date": "end_date",
    "End Time": "end_time",
    "Outcome": "outcome",
    "Severity": "severity_label",
    "Causality": "causality_coded",
}

LISTING_COLUMNS = [
    "row_order",
    "record_id",
    "group",
    "randomisation_id",
    "pt",
    "start_date",
    "start_time",
    "end_date",
    "end_time",
    "outcome",
    "severity_label",
    "causality_coded",
]


def overview(rows: DataFrame, cohorts: Cohorts | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Subjects with each safety flag per cohort, against cohort subjects.

    ``rows`` is the reduced table or the per-row layout of
    :func:`~pvtables.operators.counts.record_flags`.
    """
    per_cohort = flag_counts(subject_flags(rows, by), by, margin=False)
    per_cohort = per_cohort.withColumn("denominator", F.col("subjects"))
    items = {**FLAG_ITEMS, "subjects": SUBJECTS_ITEM}
    cells = per_cohort.unpivot([*by, "cohort", "cohort_label", "denominator"], list(items), "flag", "n")
    label = F.create_map(*[F.lit(x) for kv in items.items() for x in kv])
    cells = cells.select(*by, label[F.col("flag")].alias("item"), "cohort", "cohort_label", "n", "denominator")
    return finish_summary(cells, by)


def term_summary(
    counts: DataFrame, totals: DataFrame, cohorts: Cohorts, measure: str, denominator: str, total_item: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summary of per-term counts against per-cohort totals.

    ``counts`` is per term and cohort, ``totals`` per cohort (see
    :func:`~pvtables.operators.counts.cohort_totals`); ``measure`` and
    ``denominator`` name the columns used from each.  A term named like the
    denominator row would merge with it, so it is a ``ValueError``.
    """
    if not counts.where(F.col("pt") == total_item).isEmpty():
        raise ValueError(f"preferred term {total_item!r} is the name of a denominator row")
    cells = complete_cohorts(counts.select(*by, F.col("pt").alias("item"), "cohort", F.col(measure).alias("n")), cohorts.codes, by)
    dens = totals.select(*by, "cohort", "cohort_label", F.col(denominator).alias("denominator"))
    return finish_summary(with_denominators(cells, dens, total_item, by), by)


def term_incidence(qualifying: DataFrame, totals: DataFrame, cohorts: Cohorts, by: Sequence[str] = ()) -> DataFrame:
    """Distinct subjects per term among ``qualifying`` rows, against all subjects.

    ``qualifying`` holds reduced event rows; ``totals`` the cohort totals over
    every row, roster included.
    """
    return term_summary(term_counts(qualifying, by), totals, cohorts, "n_subjects", "subjects", SUBJECTS_ITEM, by)


def subject_incidence(reduced: DataFrame, cohorts: Cohorts, by: Sequence[str] = (), min_subjects: int = 2, totals: DataFrame | None = None) -> DataFrame:
    """Subjects per common term and cohort, as a share of cohort subjects."""
    totals = cohort_totals(reduced, by, margin=False) if totals is None else totals
    common = keep_common(term_cohort_counts(reduced, by), reduced, by, min_subjects)
    return term_summary(common, totals, cohorts, "n_subjects", "subjects", SUBJECTS_ITEM, by)


def event_frequency(reduced: DataFrame, cohorts: Cohorts, by: Sequence[str] = (), min_subjects: int = 2, totals: DataFrame | None = None) -> DataFrame:
    """Events per common term and cohort, as a share of all cohort events.

    The denominators count every event of the cohort, common term or not, so
    the term rows need not add up to 100%; a cohort without events gets a
    null share.
    """
    totals = cohort_totals(reduced, by, margin=False) if totals is None else totals
    common = keep_common(term_cohort_counts(reduced, by), reduced, by, min_subjects)
    return term_summary(common, totals, cohorts, "n_events", "events", EVENTS_ITEM, by)


def listing_tiebreak(df: DataFrame) -> list[str]:
    """Columns that stand in for input order among rows tied on the keys."""
    if "record_id" in df.columns:
        return ["record_id"]
    if "file_name" in df.columns and "line_no" in df.columns:
        return ["file_name", "line_no"]
    return [c for c in LISTING_HEADERS.values() if c not in ("group", "randomisation_id", "start_date")]


def listing(pooled: DataFrame, cohorts: Cohorts, where=None, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Every event row (optionally filtered), numbered in listing order."""
    events = pooled.where(is_event())
    if where is not None:
        events = events.where(where)
    events = events.withColumn("group", F.col("cohort_label"))
    tiebreak = listing_tiebreak(events)
    # Only listed and ordering columns are shuffled and saved, not long texts.
    needed = dict.fromkeys([*columns, "cohort", "randomisation_id", "start_date", *tiebreak])
    events = events.select(*[c for c in needed if c in events.columns])
    numbered = number_rows(events, listing_order(cohorts.pooled_placebo, tiebreak))
    return numbered.select(*[c for c in columns if c in numbered.columns])


@dataclass
class SafetyReport:
    """The four tables of a safety report, in long (typed) form."""

    overview: DataFrame
    subject_incidence: DataFrame
    event_frequency: DataFrame
    listing: DataFrame
    cohorts: Cohorts
    reduced: DataFrame | None = None
    # Lines of CSV files that could not be read; None for other input.
    rejected: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "table_1": self.overview,
            "table_2": self.subject_incidence,
            "table_3": self.event_frequency,
            "table_4": self.listing,
        }


def prepare(spark: SparkSession, source, dedup: bool = False, source_format: str | None = None) -> DataFrame:
    """Pooled AE rows from any accepted input.

    With ``dedup`` the input is first cut to one row per record_id and that
    deduplicated table is written to the shared checkpoint folder, so the
    summaries and the listing read it instead of de-duplicating twice.
    """
    df = ae_input(spark, source, source_format)
    if dedup:
        df = save_table(spark, dedup_records(df), "dedup_records")
    return pool_placebo(df)


def build_report(
    spark: SparkSession,
    source,
    dedup: bool = False,
    min_subjects: int = 2,
    reduced: DataFrame | None = None,
    source_format: str | None = None,
) -> SafetyReport:
    """Build the report; cohort codes and labels are validated first.

    ``source`` is a DataFrame, a Parquet path or a folder of CSV deliveries.
    Anything else raises ``TypeError``; a missing required column or an
    ambiguous cohort raises ``ValueError`` before any table is computed.
    The shared reduction is written once to the shared checkpoint folder, so
    the AE rows are scanned and shuffled once for all summaries; the cohort
    totals and each finished summary (small tables: items x cohorts) are
    saved as well, so writing or stacking the tables later recomputes
    nothing.
    """
    records, rejected = ae_source(spark, source, source_format)
    pooled = prepare(spark, records, dedup)
    if reduced is None:
        reduced = save_table(spark, reduce_records(pooled), "reduced")
    cohorts = collect_cohorts(reduced, validate=True)
    totals = save_table(spark, cohort_totals(reduced, margin=False), "cohort_totals")
    # The four tables are independent Spark jobs; submitting them from
    # separate threads lets their small stages share the cluster.
    steps = {
        "overview": lambda: save_table(spark, overview(reduced, cohorts), "overview"),
        "subject_incidence": lambda: save_table(
            spark, subject_incidence(reduced, cohorts, min_subjects=min_subjects, totals=totals), "subject_incidence"
        ),
        "event_frequency": lambda: save_table(
            spark, event_frequency(reduced, cohorts, min_subjects=min_subjects, totals=totals), "event_frequency"
        ),
        "listing": lambda: listing(pooled, cohorts),
    }
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        tables = {name: f.result() for name, f in futures.items()}
    return SafetyReport(**tables, cohorts=cohorts, reduced=reduced, rejected=rejected)


def summary_cells(summary: DataFrame) -> DataFrame:
    """Summary rows as cells: column_name is the cohort label or 'All'."""
    return summary.select(
        "item",
        F.col("row_order").cast("long").alias("row_order"),
        F.col("cohort_label").alias("column_name"),
        format_cell("n", "pct").alias("value"),
    )


def listing_cells(listed: DataFrame) -> DataFrame:
    """Listing rows as cells under the display headers, values as text."""
    as_text = [F.col(c).cast("string").alias(h) for h, c in LISTING_HEADERS.items()]
    wide = listed.select(F.col("row_order").cast("long").alias("row_order"), *as_text)
    long = wide.unpivot(["row_order"], [F.col(f"`{h}`") for h in LISTING_HEADERS], "column_name", "value")
    return long.select(F.lit(None).cast("string").alias("item"), "row_order", "column_name", "value")


def stack_report(report: SafetyReport) -> DataFrame:
    """All four tables as one DataFrame of cells.

    Columns: table_name, item, row_order, column_name, value.
    """
    parts = []
    for name, table in report.tables().items():
        cells = listing_cells(table) if name == "table_4" else summary_cells(table)
        parts.append(cells.select(F.lit(name).alias("table_name"), "item", "row_order", "column_name", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wide_summary(summary: DataFrame, cohorts: Cohorts) -> DataFrame:
    """The report's layout: one row per item, one text column per cohort label.

    Columns are the cohort labels in text order of their codes, then 'All';
    rows come in ``row_order``.  The pivot is over the known codes, so no
    extra job discovers them.
    """
    cells = summary.select("item", "row_order", "cohort", format_cell("n", "pct").alias("value"))
    codes = [*cohorts.codes, ALL_COHORT]
    wide = cells.groupBy("item", "row_order").pivot("cohort", codes).agg(F.first("value"))
    labels = [F.col(f"`{c}`").alias(cohorts.label_of(c) if c != ALL_COHORT else ALL_COHORT) for c in codes]
    return wide.select("item", *labels, "row_order").orderBy("row_order")


def listing_display(listed: DataFrame) -> DataFrame:
    """The listing under its display headers, in listing order."""
    return listed.select("row_order", *[F.col(c).alias(h) for h, c in LISTING_HEADERS.items()]).orderBy("row_order")


def write_report(report: SafetyReport, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the four tables as separate outputs under ``out_dir``.

    The summaries are written in long form, the listing under its display
    headers (Group, Rnd. ID, PT, ...).  A report from CSV files also writes
    ``rejected_lines``: what could not be read, and why.
    """
    paths = {}
    rejected = {} if report.rejected is None else {"rejected_lines": report.rejected}
    for name, table in (report.tables() | rejected).items():
        path = os.path.join(out_dir, name)
        if name == "table_4":
            table = listing_display(table)
        table.write.mode("overwrite").format(fmt).save(path)
        paths[name] = path
    return paths
