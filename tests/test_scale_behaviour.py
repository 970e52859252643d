"""Row numbering, approximations and plan shape."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from pvtables.operators.ordering import number_rows
from pvtables.plans import jobs
from pvtables.session import checkpoint_root
from pvtables.streaming import jobs as stream_jobs
from table_folders import data_dir


def test_number_rows_matches_a_sorted_enumeration(spark):
    # Keys with heavy ties on the first columns and a unique last key.
    rows = [(i % 3, (i * 7) % 11 if i % 5 else None, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b int, k int")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("k").asc_nulls_last()]
    got = {r.k: r.row_order for r in number_rows(df, order, partitions=7).collect()}
    ranked = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(ranked)}


def test_approximate_subject_counts_stay_within_bounds(spark):
    folder = data_dir("sf0.01")
    approx = {(r.pt, r.cohort): r.n_subjects_est for r in jobs.term_subjects_approx(spark, folder).collect()}
    exact = {(r.pt, r.cohort): r.n_subjects for r in jobs.term_counts(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key
    cohorts = {r.cohort: r.subjects_est for r in jobs.subjects_per_cohort_approx(spark, folder).collect()}
    totals = {r.cohort: r.subjects for r in jobs.cohort_totals(spark, folder).collect()}
    for cohort, n in totals.items():
        if cohort != "All":
            assert abs(cohorts[cohort] - n) <= 0.02 * n
    assert cohorts["All"] == sum(v for c, v in cohorts.items() if c != "All")


def test_top_terms_and_quantiles(spark):
    folder = data_dir("sf0.01")
    top = jobs.top_terms_approx(spark, folder).orderBy("rank").collect()
    counts = {}
    for r in jobs.term_counts(spark, folder).collect():
        counts[r.pt] = counts.get(r.pt, 0) + r.n_events
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.pt, r.n_events_est) for r in top] == [(p, float(n)) for p, n in best]
    q = jobs.duration_quantiles(spark, folder).collect()
    assert all(r.p50 <= r.p90 <= r.p99 for r in q)


def test_summaries_stay_on_the_jvm(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.subject_overview, jobs.subject_incidence, jobs.event_frequency, jobs.event_listing):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "FlatMapGroupsInPandas" not in plan


def test_report_numbers_agree_across_tables(spark):
    folder = data_dir("sf0.01")
    inc = {(r.item, r.cohort): r for r in jobs.subject_incidence(spark, folder).collect()}
    freq = {(r.item, r.cohort): r for r in jobs.event_frequency(spark, folder).collect()}
    terms = {k for k in inc if k[0] != "Number of subjects"}
    assert terms == {k for k in freq if k[0] != "Number of adverse events"}
    for key in terms:
        assert inc[key].n <= freq[key].n
        assert inc[key].n <= inc[key].denominator
    events = jobs.event_listing(spark, folder).count()
    assert freq[("Number of adverse events", "All")].n == events
    for item in {k[0] for k in inc}:
        cohorts = [r.n for (i, c), r in inc.items() if i == item and c != "All"]
        assert sum(cohorts) == inc[(item, "All")].n


def test_input_partitioning_does_not_change_results(spark):
    from compare import canon

    from pvtables.operators import cohorts as cohort_ops
    from pvtables.operators import counts
    from pvtables.plans import report as rpt
    from pvtables.sources.tables import read_ae_records

    records = read_ae_records(spark, data_dir("sf0.01"))
    results = []
    for df in (records, records.repartition(13, "pt"), records.repartition(3)):
        pooled = rpt.prepare(spark, df)
        cohorts = cohort_ops.collect_cohorts(pooled, validate=False)
        reduced = counts.reduce_records(pooled)
        results.append(
            (
                canon(rpt.overview(reduced).collect()),
                canon(rpt.subject_incidence(reduced, cohorts).collect()),
                canon(rpt.listing(pooled, cohorts).collect()),
            )
        )
    assert results[0] == results[1] == results[2]


def test_summaries_read_the_ae_table_once(spark):
    folder = data_dir("sf0.001")
    for job, scans in ((jobs.cohort_totals, 1), (jobs.flag_counts, 1), (jobs.subject_incidence, 0), (jobs.event_frequency, 0), (jobs.format_cells, 0)):
        # Those with no scan left read the reduction that they saved, which took one.
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ae_records.parquet") == scans, job.__name__


def test_listing_saves_no_long_texts(spark):
    listed = jobs.event_listing(spark, data_dir("sf0.001"))
    assert "verbatim_term" not in listed._jdf.queryExecution().analyzed().toString()


def test_a_term_named_like_a_denominator_row_is_refused(spark):
    from pvtables.plans.report import build_report
    from pvtables.sources.tables import read_ae_records

    records = read_ae_records(spark, data_dir("sf0.001")).limit(50).withColumn("pt", F.lit("Number of subjects"))
    with pytest.raises(ValueError, match="Number of subjects"):
        build_report(spark, records)


def test_only_records_that_share_rare_values_are_listed(spark):
    from pvtables.operators.duplicates import possible_duplicates

    # Every date is shared, but no two records share both dates.
    rows = [(30 * a + b, f"2024-01-{a + 1:02}", f"2024-03-{b + 1:02}") for a in range(30) for b in range(30)]
    dates = spark.createDataFrame(rows, "record_id long, start_date string, end_date string")
    records = dates.select("*", F.lit("Rash").alias("pt"), *(F.lit(None).cast("string").alias(c) for c in ("subject_id", "start_time", "end_time")))
    before = _saved(spark, "listed")
    assert possible_duplicates(records, most_by_chance=2).count() == 0
    (listed,) = _saved(spark, "listed") - before
    assert spark.read.parquet(listed).count() == 0


def _saved(spark, name: str) -> set[str]:
    """Folders of the tables saved under a name so far."""
    return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/pvtables/{name}-*"))


def test_only_repeated_records_are_compared_whole(spark, monkeypatch):
    from pvtables.operators import quality

    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (None, "c"), (None, "c")], "record_id long, pt string")
    want = [(None, "c"), (1, "a"), (2, "b"), (3, None)]
    found = lambda: sorted(map(tuple, quality.dedup_records(rows).collect()), key=lambda r: r[0] or 0)
    before = _saved(spark, "repeated_ids")
    assert found() == want
    (repeated,) = _saved(spark, "repeated_ids") - before
    assert {r.record_id for r in spark.read.parquet(repeated).collect()} == {None, 1}
    monkeypatch.setattr(quality, "MOST_SENT_IDS", 0)
    assert found() == want


@pytest.mark.parametrize("job", [jobs.safety_report_dedup, stream_jobs.records_merge])
def test_jobs_look_up_repeated_records(spark, job):
    before = _saved(spark, "repeated_ids")
    job(spark, data_dir("sf0.001"))
    assert len(_saved(spark, "repeated_ids") - before) == 1
