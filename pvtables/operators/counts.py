"""Subject and event counts behind the safety summaries.

All summaries start from one reduction of the pooled AE rows to one row per
(cohort, subject, preferred term), carrying the number of rows and the five
flag rules.  Roster rows survive as the rows whose term is null, so the same
table yields the subject flags, the cohort denominators and the term counts.
Every step below is an algebraic aggregate (count, sum, min, max, bool_or),
so Spark combines it map-side before the shuffle: a term or cohort holding a
third of all rows costs no more than any other.

``by`` adds grouping keys in front of the cohort (for example ``study_code``),
which computes every count separately per value of those keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvtables.functions.cohort import ALL_COHORT, FLAG_COLUMNS, FLAG_RULES, flag_match, is_event, is_placebo

COHORT_KEYS = ["cohort", "cohort_label"]


def record_flags(pooled: DataFrame, by: Sequence[str] = (), term: str = "pt") -> DataFrame:
    """Pooled rows in the reduced layout, one input row per output row.

    Columns: ``by``, cohort, cohort_label, subject_id, pt, n_rows (1), the
    per-row flag rules and ``placebo`` (the row was pooled into placebo).  ``term`` names the column used as the preferred term.
    """
    return pooled.select(
        *by,
        *COHORT_KEYS,
        "subject_id",
        F.col(term).alias("pt"),
        F.lit(1).cast("long").alias("n_rows"),
        *[flag_match(f).alias(f) for f in FLAG_RULES],
        is_placebo().alias("placebo"),
    )


def reduce_records(pooled: DataFrame, by: Sequence[str] = (), term: str = "pt") -> DataFrame:
    """One row per (``by``, cohort, subject, term) with row count and flags."""
    return merge_reduced(record_flags(pooled, by, term), [*by, *COHORT_KEYS, "subject_id", "pt"])


def merge_reduced(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key from rows in the reduced layout, such as the reductions of several deliveries."""
    return rows.groupBy(*key).agg(
        F.sum("n_rows").alias("n_rows"),
        *[F.bool_or(f).alias(f) for f in FLAG_RULES],
        F.bool_or("placebo").alias("placebo"),
    )


def subject_flags(reduced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (``by``, subject, cohort) with the six safety flags.

    ``any_ae`` is true only when no row of the subject has a null term: a
    subject with both event rows and a roster row is not counted, a quirk of
    the report kept on purpose.  A null subject_id is one subject.
    """
    return reduced.groupBy(*by, *COHORT_KEYS, "subject_id").agg(
        F.bool_and(is_event()).alias("any_ae"),
        *[F.bool_or(f).alias(f) for f in FLAG_RULES],
        F.sum("n_rows").alias("n_rows"),
    )


def add_all_margin(df: DataFrame, by: Sequence[str], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Append the 'All' cohort: per ``by`` and ``keys``, the sum of the cohorts.

    Sums, not distinct counts: a subject in two cohorts counts twice.  Every row
    is given to its own cohort and to 'All', so ``df`` is computed once.
    """
    own = F.struct("cohort", "cohort_label")
    every = F.struct(F.lit(ALL_COHORT).alias("cohort"), F.lit(ALL_COHORT).alias("cohort_label"))
    rows = df.select(*by, *keys, *measures, F.inline(F.array(own, every)))
    return rows.groupBy(*by, *keys, *COHORT_KEYS).agg(*[F.sum(m).alias(m) for m in measures]).select(*df.columns)


def flag_counts(flags: DataFrame, by: Sequence[str] = (), margin: bool = True) -> DataFrame:
    """Per cohort, subjects and subjects with each flag, plus the 'All' row."""
    per_cohort = flags.groupBy(*by, *COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("subjects"),
        *[F.count_if(F.col(f)).alias(f) for f in FLAG_COLUMNS],
    )
    return add_all_margin(per_cohort, by, [], ["subjects", *FLAG_COLUMNS]) if margin else per_cohort


def cohort_totals(reduced: DataFrame, by: Sequence[str] = (), margin: bool = True) -> DataFrame:
    """Per cohort, distinct subjects over all rows and event rows.

    Roster-only cohorts keep a row with 0 events.  With ``margin`` the 'All'
    row sums the cohorts.
    """
    per_subject = reduced.groupBy(*by, *COHORT_KEYS, "subject_id").agg(
        F.sum(F.when(is_event(), F.col("n_rows")).otherwise(F.lit(0))).alias("events")
    )
    totals = per_subject.groupBy(*by, *COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("subjects"), F.sum("events").alias("events")
    )
    return add_all_margin(totals, by, [], ["subjects", "events"]) if margin else totals


def term_counts(reduced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per term and cohort: distinct subjects and event rows, common or not."""
    return (
        reduced.where(is_event())
        .groupBy(*by, "pt", *COHORT_KEYS)
        .agg(F.count(F.lit(1)).alias("n_subjects"), F.sum("n_rows").alias("n_events"))
    )


def common_terms(reduced: DataFrame, by: Sequence[str] = (), min_subjects: int = 2) -> DataFrame:
    """Terms with at least ``min_subjects`` distinct subjects over all cohorts.

    Returns ``by``, pt, n_subjects (distinct subjects, null as one) and
    n_events (event rows, repeats counted).
    """
    per_subject = (
        reduced.where(is_event())
        .groupBy(*by, "pt", "subject_id")
        .agg(F.sum("n_rows").alias("n_events"))
    )
    per_term = per_subject.groupBy(*by, "pt").agg(
        F.count(F.lit(1)).alias("n_subjects"), F.sum("n_events").alias("n_events")
    )
    return per_term.where(F.col("n_subjects") >= min_subjects)


def term_cohort_counts(reduced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per term and cohort: subjects, events and the subject id range.

    Besides the counts each row keeps the smallest and largest subject_id and
    whether a null id occurs, which is enough to tell over all cohorts whether
    a term has two distinct subjects (see :func:`keep_common`).
    """
    return (
        reduced.where(is_event())
        .groupBy(*by, "pt", *COHORT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_subjects"),
            F.sum("n_rows").alias("n_events"),
            F.min("subject_id").alias("_lo"),
            F.max("subject_id").alias("_hi"),
            F.bool_or(F.col("subject_id").isNull()).alias("_null"),
        )
    )


def keep_common(counts: DataFrame, reduced: DataFrame, by: Sequence[str] = (), min_subjects: int = 2) -> DataFrame:
    """Rows of :func:`term_cohort_counts` whose term is common.

    For the usual threshold of two subjects the id ranges of a term's cohorts
    are merged with a window over the term's rows (a handful per term), so no
    second pass over the AE rows is needed.  Other thresholds count distinct
    subjects per term exactly.
    """
    if min_subjects == 2:
        per_term = Window.partitionBy(*by, "pt")
        lo = F.min("_lo").over(per_term)
        hi = F.max("_hi").over(per_term)
        has_null = F.bool_or("_null").over(per_term)
        marked = counts.withColumn("_common", (lo < hi) | (has_null & lo.isNotNull()))
        return marked.where(F.col("_common")).drop("_common")
    terms = common_terms(reduced, by, min_subjects).select(*by, "pt")
    return counts.join(terms, [*by, "pt"], "left_semi")
