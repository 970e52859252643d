"""Fast approximate counts for exploring very large AE tables.

Distinct subjects are estimated with HyperLogLog sketches (Spark's
``hll_sketch_agg``), which merge map-side and need a few kilobytes per group
however many subjects it holds.  At small counts the sketch keeps the hashed
values themselves, so the estimate is the exact count; a null subject_id is
added back as one subject, as in the exact reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvtables.functions.cohort import ALL_COHORT, is_event

# Sketch sizes (log2 of registers): about 0.8% and 0.4% relative error.
TERM_SKETCH_LG_K = 14
COHORT_SKETCH_LG_K = 16


def approx_subjects(lg_k: int) -> Column:
    """Aggregate estimating the distinct subject_id count, null as one."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("subject_id"), lg_k))
    has_null = F.max(F.col("subject_id").isNull().cast("int"))
    return (sketch + has_null).cast("double")


def term_subjects_approx(pooled: DataFrame) -> DataFrame:
    """Per term and cohort: exact events and estimated distinct subjects."""
    return (
        pooled.where(is_event())
        .groupBy("pt", "cohort")
        .agg(F.count(F.lit(1)).alias("n_events"), approx_subjects(TERM_SKETCH_LG_K).alias("n_subjects_est"))
    )


def subjects_per_cohort_approx(pooled: DataFrame) -> DataFrame:
    """Estimated distinct subjects per cohort; 'All' sums the estimates."""
    per_cohort = pooled.groupBy("cohort").agg(approx_subjects(COHORT_SKETCH_LG_K).alias("subjects_est"))
    margin = per_cohort.agg(F.sum("subjects_est").alias("subjects_est")).select(
        F.lit(ALL_COHORT).alias("cohort"), "subjects_est"
    )
    return per_cohort.unionByName(margin)


def top_terms(pooled: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms with most event rows, ranked, ties by term.

    Term counts are combined map-side, so the count itself is exact at the
    cost of an approximate one; only ``k`` rows ever reach one task, through
    Spark's distributed top-k.
    """
    per_term = pooled.where(is_event()).groupBy("pt").agg(F.count(F.lit(1)).cast("double").alias("n_events_est"))
    top = per_term.orderBy(F.col("n_events_est").desc(), F.col("pt").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_events_est").desc(), F.col("pt").asc()))
    return top.select(rank.cast("int").alias("rank"), "pt", "n_events_est")
