"""A small invented trial whose four report tables were worked out by hand.

The rows are made up for the test.  They cover a repeated term, a subject
with no events, placebo pooled from two cohorts in any case, a cohort with no
events, a subject with both event and roster rows, and cohort code 10, which
sorts before 2 as text.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pvtables.plans.report import build_report, stack_report, wide_summary

TRIAL_CSV = """\
Subject ID,Randomisation ID,Group Number,Group Label,Treatment Assignment,PT,Causality Coded,AESI,SAE,Outcome,Discontinuation,Start Date,Start Time,End Date,End Time,Severity Label
S01,101,1,Low,Active,Headache,Related,No,No,Recovered,no,2020-03-02,14:00:00,2020-03-03,08:00:00,Mild
S01,101,1,Low,Active,Headache,Not related,No,No,Recovered,no,2020-03-02,09:00:00,2020-03-02,11:00:00,Mild
S01,101,1,Low,Active,Nausea,Related,No,No,Recovered,no,2020-03-01,10:00:00,2020-03-01,12:00:00,Moderate
S02,102,1,Low,Active,Headache,NA,No,Yes,Ongoing,Yes,NA,,,,Severe
S02,102,1,Low,Active,Nausea,Not related,No,No,Recovered,no,2020-03-05,07:00:00,2020-03-05,09:00:00,Mild
S03,103,1,Low,Active,,,,,,,,,,,
S04,104,1,Low,Placebo,,,,,,,,,,,
S05,201,2,Mid,Active,Rash,Related,Yes,No,Recovered,no,2020-04-01,08:00:00,2020-04-02,08:00:00,Mild
S05,201,2,Mid,Active,Rash,Related,Yes,No,Recovered,yes,2020-04-08,08:00:00,2020-04-10,08:00:00,Moderate
S06,202,2,Mid,Active,Sepsis,Not related,No,Yes,Fatal,no,2020-04-03,22:00:00,2020-04-06,03:00:00,Severe
S07,203,2,Mid,PLACEBO,,,,,,,,,,,
S08,301,10,High,,Headache,Not related,No,No,Recovered,no,2020-05-01,12:00:00,2020-05-01,18:00:00,Mild
S08,301,10,High,,,,,,,,,,,,
"""

TABLE_1 = """\
item|Placebo|Low|High|Mid|All
Number of subjects| 2  (100%)| 3  (100%)| 1  (100%)| 2  (100%)| 8  (100%)
Any AE| 0  (0.0%)| 2 (66.7%)| 0  (0.0%)| 2  (100%)| 4 (50.0%)
Any AR| 0  (0.0%)| 1 (33.3%)| 0  (0.0%)| 1 (50.0%)| 2 (25.0%)
Any SAE| 0  (0.0%)| 1 (33.3%)| 0  (0.0%)| 1 (50.0%)| 2 (25.0%)
Any AE leading to death| 0  (0.0%)| 0  (0.0%)| 0  (0.0%)| 1 (50.0%)| 1 (12.5%)
Any AE leading to discontinuation| 0  (0.0%)| 0  (0.0%)| 0  (0.0%)| 1 (50.0%)| 1 (12.5%)
Any AESI| 0  (0.0%)| 0  (0.0%)| 0  (0.0%)| 1 (50.0%)| 1 (12.5%)"""

TABLE_2 = """\
item|Placebo|Low|High|Mid|All
Number of subjects| 2  (100%)| 3  (100%)| 1  (100%)| 2  (100%)| 8  (100%)
Headache| 0  (0.0%)| 2 (66.7%)| 1  (100%)| 0  (0.0%)| 3 (37.5%)
Nausea| 0  (0.0%)| 2 (66.7%)| 0  (0.0%)| 0  (0.0%)| 2 (25.0%)"""

TABLE_3 = """\
item|Placebo|Low|High|Mid|All
Number of adverse events| 0   (NA%)| 5  (100%)| 1  (100%)| 3  (100%)| 9  (100%)
Headache| 0   (NA%)| 3 (60.0%)| 1  (100%)| 0  (0.0%)| 4 (44.4%)
Nausea| 0   (NA%)| 2 (40.0%)| 0  (0.0%)| 0  (0.0%)| 2 (22.2%)"""

TABLE_4 = """\
Low|101|Nausea|2020-03-01|10:00:00|2020-03-01|12:00:00|Recovered|Moderate|Related
Low|101|Headache|2020-03-02|14:00:00|2020-03-03|08:00:00|Recovered|Mild|Related
Low|101|Headache|2020-03-02|09:00:00|2020-03-02|11:00:00|Recovered|Mild|Not related
Low|102|Nausea|2020-03-05|07:00:00|2020-03-05|09:00:00|Recovered|Mild|Not related
Low|102|Headache|||||Ongoing|Severe|
High|301|Headache|2020-05-01|12:00:00|2020-05-01|18:00:00|Recovered|Mild|Not related
Mid|201|Rash|2020-04-01|08:00:00|2020-04-02|08:00:00|Recovered|Mild|Related
Mid|201|Rash|2020-04-08|08:00:00|2020-04-10|08:00:00|Recovered|Moderate|Related
Mid|202|Sepsis|2020-04-03|22:00:00|2020-04-06|03:00:00|Fatal|Severe|Not related"""


def _text(rows, columns) -> str:
    lines = ["|".join(columns)]
    for r in rows:
        lines.append("|".join("" if r[c] is None else str(r[c]) for c in columns))
    return "\n".join(lines)


@pytest.fixture(scope="module")
def trial_folder():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "trial.csv"), "w", encoding="utf-8") as fh:
        fh.write(TRIAL_CSV)
    return folder


@pytest.fixture(scope="module")
def report(spark, trial_folder):
    return build_report(spark, trial_folder)


@pytest.mark.parametrize("attr,expected", [("overview", TABLE_1), ("subject_incidence", TABLE_2), ("event_frequency", TABLE_3)])
def test_summary_tables_match_hand_worked_text(report, attr, expected):
    wide = wide_summary(getattr(report, attr), report.cohorts)
    cols = [c for c in wide.columns if c != "row_order"]
    assert _text(wide.collect(), cols) == expected


def test_listing_matches_hand_worked_order(report):
    rows = report.listing.orderBy("row_order").collect()
    cols = ["group", "randomisation_id", "pt", "start_date", "start_time", "end_date", "end_time", "outcome", "severity_label", "causality_coded"]
    assert _text(rows, cols).split("\n", 1)[1] == TABLE_4
    assert [r.row_order for r in rows] == list(range(1, 10))


def test_dataframe_input_gives_the_same_report(spark, report, trial_folder):
    from pvtables.sources.csvfiles import read_csv_deliveries

    records = read_csv_deliveries(spark, trial_folder).records
    again = stack_report(build_report(spark, records))
    assert sorted(again.collect()) == sorted(stack_report(report).collect())


def test_stacked_report_carries_listing_as_text(report):
    cells = stack_report(report).where(F.col("table_name") == "table_4")
    row = {r.column_name: r.value for r in cells.where(F.col("row_order") == 5).collect()}
    assert row["Group"] == "Low" and row["Rnd. ID"] == "102" and row["Start Date"] is None
    assert cells.where(F.col("item").isNotNull()).count() == 0


def test_other_input_is_a_type_error(spark):
    with pytest.raises(TypeError):
        build_report(spark, 42)


def test_missing_column_is_named(spark, report):
    records = report.listing.sparkSession.createDataFrame([("S1", 1)], "subject_id string, group_number int")
    with pytest.raises(ValueError, match="randomisation_id"):
        build_report(spark, records)


def test_code_with_two_labels_fails_before_output(spark, trial_folder):
    from pvtables.sources.csvfiles import read_csv_deliveries

    records = read_csv_deliveries(spark, trial_folder).records
    clash = records.withColumn(
        "group_label", F.when(F.col("subject_id") == "S02", F.lit("Low dose")).otherwise(F.col("group_label"))
    )
    with pytest.raises(ValueError, match="several labels"):
        build_report(spark, clash)


def test_without_placebo_cohorts_sort_as_numbers(spark, trial_folder):
    from pvtables.sources.csvfiles import read_csv_deliveries

    records = read_csv_deliveries(spark, trial_folder).records.where(~F.col("subject_id").isin("S04", "S07"))
    listed = build_report(spark, records).listing.orderBy("row_order").collect()
    groups = []
    for r in listed:
        if not groups or groups[-1] != r.group:
            groups.append(r.group)
    assert groups == ["Low", "Mid", "High"]


def test_only_denominator_row_without_common_terms(spark, trial_folder):
    from pvtables.sources.csvfiles import read_csv_deliveries

    records = read_csv_deliveries(spark, trial_folder).records.where(F.col("subject_id").isin("S01", "S05"))
    rep = build_report(spark, records)
    items = {r.item for r in rep.subject_incidence.collect()}
    assert items == {"Number of subjects"}
    first = rep.overview.where(F.col("row_order") == 1).select("item").distinct().collect()
    assert [r.item for r in first] == ["Any AE"]


def test_null_subject_counts_as_one_subject(spark, trial_folder):
    from pvtables.sources.csvfiles import read_csv_deliveries

    records = read_csv_deliveries(spark, trial_folder).records
    extra = records.where(F.col("subject_id") == "S05").limit(1).withColumn("subject_id", F.lit(None).cast("string"))
    rep = build_report(spark, records.unionByName(extra))
    mid = {r.item: r.n for r in rep.subject_incidence.where(F.col("cohort") == "2").collect()}
    assert mid["Number of subjects"] == 3
    assert "Rash" in mid


def test_dataframe_with_delivered_headers_is_normalised(spark, report, trial_folder):
    from pvtables.sources.csvfiles import read_csv_deliveries

    records = read_csv_deliveries(spark, trial_folder).records.drop("file_name", "line_no")
    spelled = records.toDF(*[("Subject ID" if c == "subject_id" else "startDate" if c == "start_date" else c.upper()) for c in records.columns])
    again = build_report(spark, spelled)
    assert sorted(again.overview.collect()) == sorted(report.overview.collect())
