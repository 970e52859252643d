"""The report's steps, run on their own, agree with the finished tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pvtables.plans import jobs
from pvtables.sources.tables import read_ae_records
from table_folders import data_dir


def test_grid_is_complete_and_zero_filled(spark):
    folder = data_dir("odd")
    grid = jobs.complete_term_grid(spark, folder)
    terms = jobs.common_terms(spark, folder).count()
    cohorts = jobs.cohort_dimension(spark, folder).count()
    assert grid.count() == terms * cohorts
    assert grid.where(F.col("n_subjects").isNull() | F.col("n_events").isNull()).count() == 0
    inc = {(r.item, r.cohort): r.n for r in jobs.subject_incidence(spark, folder).collect()}
    for r in grid.collect():
        assert inc[(r.item, r.cohort)] == r.n_subjects


def test_margins_and_orders_match_the_summaries(spark):
    folder = data_dir("odd")
    totals = {(r.table_name, r.item): (r.all_n, r.row_order) for r in jobs.item_totals(spark, folder).collect()}
    over = jobs.subject_overview(spark, folder).where(F.col("cohort") == "All").collect()
    for r in over:
        assert totals[("table_1", r.item)] == (r.n, r.row_order)
    labels = jobs.cohort_labels(spark, folder).orderBy("position").collect()
    assert labels[-1].cohort == "All"
    codes = [r.cohort for r in labels[:-1]]
    assert codes == sorted(codes, key=lambda c: c.encode())


def test_cohort_totals_split_views(spark):
    folder = data_dir("odd")
    both = {r.cohort: (r.subjects, r.events) for r in jobs.cohort_totals(spark, folder).collect()}
    subjects = {r.cohort: r.subjects for r in jobs.subjects_per_cohort(spark, folder).collect()}
    events = {r.cohort: r.events for r in jobs.events_per_cohort(spark, folder).collect()}
    assert {c: (subjects[c], events[c]) for c in both} == both


# A trial made up for the test: record, subject, planned cohort, assignment, term, related, serious.
TRIAL = [
    (1, "S1", 1, "Active", "Rash", "Related", "No"),
    (2, "S1", 1, "Active", "Rash", "Not related", "Yes"),
    (3, "S2", 1, "Active", "Rash", "Related", "No"),
    (3, "S2", 1, "Active", "Rash", "Related", "No"),
    (4, "S3", 1, "placebo", "Ache", None, None),
    (5, "S4", 2, "Active", None, None, None),
]


@pytest.fixture(scope="module")
def trial(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trial"))
    _write_trial(spark, folder, TRIAL)
    return folder


def _write_trial(spark, folder, rows):
    """A tables folder with these rows; the other columns are empty."""
    schema = read_ae_records(spark, data_dir("odd")).schema
    names = ("record_id", "subject_id", "group_number", "treatment_assignment", "pt", "causality_coded", "sae")
    full = [dict(zip(names, row)) | {"group_label": f"Arm {row[2]}", "randomisation_id": row[0]} for row in rows]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in full], schema).write.parquet(f"{folder}/ae_records.parquet")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_steps_of_a_small_trial(spark, trial):
    events = [(1, "S1", "1", "Arm 1", "Rash"), (2, "S1", "1", "Arm 1", "Rash"), *[(3, "S2", "1", "Arm 1", "Rash")] * 2, (4, "S3", "0", "Placebo", "Ache")]
    assert rows_of(jobs.event_rows(spark, trial)) == events
    listed = jobs.listing_columns(spark, trial)
    assert listed.columns[:4] == ["row_order", "Group", "Rnd. ID", "PT"]
    assert [tuple(r)[:4] for r in listed.collect()] == [
        (1, "Placebo", 4, "Ache"), (2, "Arm 1", 1, "Rash"), (3, "Arm 1", 2, "Rash"), (4, "Arm 1", 3, "Rash"), (5, "Arm 1", 3, "Rash"),
    ]
    cells = jobs.attach_denominators(spark, trial).select("item", "cohort", "cohort_label", "n", "denominator")
    sizes = {"0": ("Placebo", 1), "1": ("Arm 1", 2), "2": ("Arm 2", 1)}
    want = [("Number of subjects", c, label, n, n) for c, (label, n) in sizes.items()]
    assert rows_of(cells) == want + [("Rash", c, label, 2 if c == "1" else 0, n) for c, (label, n) in sizes.items()]
    margins = {(r.table_name, r.item): (r.n, r.denominator, r.pct) for r in jobs.all_margin(spark, trial).collect()}
    assert margins["table_1", "Any AE"] == (3, 4, 75.0) and margins["table_1", "Any SAE"] == (1, 4, 25.0)
    assert margins["table_2", "Rash"] == (2, 4, 50.0) and margins["table_3", "Rash"] == (4, 5, 80.0)
    assert margins["table_2", "Number of subjects"] == (4, 4, 100.0) and len(margins) == 7 + 2 + 2
    flags = {(r.cohort, r.flag): r.n for r in jobs.unpivot_flags(spark, trial).collect()}
    assert {c: flags[c, "any_ae"] for c in ("0", "1", "2", "All")} == {"0": 1, "1": 2, "2": 0, "All": 3}
    assert flags["1", "any_ar"] == 2 and flags["1", "any_sae"] == 1 and flags["All", "subjects"] == 4 and len(flags) == 4 * 7


def test_repeated_deliveries_change_event_counts_only(spark, trial):
    cells = {(r.table_name, r.item, r.column_name): r.value for r in jobs.safety_report_dedup(spark, trial).collect() if r.item}
    assert cells["table_3", "Rash", "Arm 1"] == " 3  (100%)" and cells["table_2", "Rash", "Arm 1"] == " 2  (100%)"
    profile = {r[0]: tuple(r)[1:] for r in jobs.column_profile(spark, trial).collect()}
    assert profile["pt"] == (6, 1, 2) and profile["record_id"] == (6, 0, 5)


def test_terms_named_like_a_denominator_are_refused(spark, tmp_path):
    rows = [(i, f"S{i}", 1, "Active", pt, None, None) for i, pt in enumerate(["Number of subjects", "Number of adverse events"] * 2)]
    _write_trial(spark, str(tmp_path), rows)
    for job in (jobs.subject_incidence, jobs.incidence_by_study, jobs.subject_incidence_wide):
        with pytest.raises(ValueError, match="'Number of subjects'"):
            job(spark, str(tmp_path))
    for job in (jobs.event_frequency, jobs.event_frequency_by_study):
        with pytest.raises(ValueError, match="'Number of adverse events'"):
            job(spark, str(tmp_path))
    with pytest.raises(ValueError, match="is the name of a denominator row"):
        jobs.safety_report(spark, str(tmp_path))
