"""Loading delivered CSV files: line numbers, headers, quarantine, typing."""

from __future__ import annotations

import bz2
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pvtables.functions.csvtext import has_unclosed_quote, split_fields
from pvtables.plans.report import build_report, write_report
from pvtables.sources.csvfiles import ingest_lines, number_lines, read_csv_deliveries
from pvtables.sources.tables import REQUIRED_COLUMNS, ae_input

# Two made-up deliveries with different header spellings and column orders.
HEADER_A = ",".join(REQUIRED_COLUMNS)
HEADER_B = "Severity Label,subjectId,Randomisation ID,Group.Number,GROUP LABEL,Treatment Assignment,PT,Causality Coded,AESI,SAE,OUTCOME,Discontinuation,startDate,Start.Time,End.Date,endTime,Site Comment"


def _row_a(i: int) -> str:
    return f"S{i:03d},{1000 + i},{1 + i % 3},Arm {1 + i % 3},Active,Headache,Related,No,No,Recovered,no,2021-01-{1 + i % 28:02d},10:00,NA,,Mild"


def _row_b(i: int) -> str:
    return f"Mild,T{i:03d},{2000 + i},2,Arm 2, Placebo ,\"Rash, local\",Not related,Yes,No,Recovered,no,2021-02-01,,2021-02-03,NA,\"said \"\"ok\"\"\""


def _write(folder: str) -> dict[str, list[str]]:
    files = {
        "a.csv": [HEADER_A] + [_row_a(i) for i in range(400)] + ["", "S999,1,1,Arm 1,Active,Cut"],
        "b.csv": [HEADER_B] + [_row_b(i) for i in range(300)] + ['T777,"unclosed'],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return files


def test_line_numbers_survive_split_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _write(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = {(r.file_name, r.line_no): r.line for r in number_lines(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(name, i + 1): text for name, ls in files.items() for i, text in enumerate(ls)}
    assert lines == want


def test_rows_are_matched_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder)
    delivery = read_csv_deliveries(spark, folder)
    recs = delivery.records
    assert recs.count() == 700
    b = recs.where(F.col("file_name") == "b.csv").orderBy("line_no").first()
    assert (b.subject_id, b.randomisation_id, b.group_number) == ("T000", 2000, 2)
    assert b.treatment_assignment == "Placebo" and b.pt == "Rash, local" and b.end_time is None
    assert str(b.end_date) == "2021-02-03" and b.start_time is None
    reasons = {(r.file_name, r.reason) for r in delivery.quarantine.collect()}
    assert reasons == {("a.csv", "field_count"), ("b.csv", "unclosed_quote")}
    checks = {r.file_name: (r.ok, r.extra_columns) for r in delivery.schema.collect()}
    assert checks == {"a.csv": (True, []), "b.csv": (True, ["site_comment"])}


def test_file_missing_a_column_is_not_loaded(spark):
    lines = spark.createDataFrame(
        [("c.csv", 1, "subject_id,pt"), ("c.csv", 2, "S1,Headache")], "file_name string, line_no long, line string"
    )
    delivery = ingest_lines(lines)
    assert delivery.records.count() == 0 and delivery.quarantine.count() == 0
    check = delivery.schema.first()
    assert not check.ok and "randomisation_id" in check.missing_columns


def test_folder_watch_loads_each_file_once(spark):
    from pvtables.streaming.csvstream import csv_ingest_stream
    from pvtables.streaming.reports import StreamRun

    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _write(staging)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name in files:
        os.link(os.path.join(staging, name), os.path.join(inbox, name))
        csv_ingest_stream(spark, inbox, run)
    csv_ingest_stream(spark, inbox, run)
    loaded = spark.read.parquet(run.table("records"))
    assert loaded.count() == 700
    assert loaded.select("file_name", "line_no").distinct().count() == 700
    assert spark.read.parquet(run.table("quarantine")).count() == 2


def test_folder_watch_loads_a_backlog_of_small_files_in_one_batch(spark):
    from pvtables.streaming.csvstream import csv_ingest_stream
    from pvtables.streaming.reports import StreamRun

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(20):
        with open(os.path.join(folder, f"site{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write(f"{HEADER_A}\n{_row_a(i)}\n")
    run = StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    csv_ingest_stream(spark, folder, run)
    assert spark.read.parquet(run.table("records")).select("file_name").distinct().count() == 20
    assert [n for n in os.listdir(os.path.join(run.checkpoint, "commits")) if n.isdigit()] == ["0"]


def test_fields_are_split_at_every_comma_outside_quotes(spark):
    long_text = "x" * 100_000
    lines = [",b,c", ",b,c,d", f'a,"{long_text}",c', '"a, ""b""",c', 'a,"open', "a,b,", ""]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    fields = df.select("i", split_fields("line").alias("f")).withColumn("open", has_unclosed_quote(F.col("f")))
    got = {r.i: (list(r.f), r.open) for r in fields.collect()}
    assert got == {
        0: (["", "b", "c"], False),
        1: (["", "b", "c", "d"], False),
        2: (["a", f'"{long_text}"', "c"], False),
        3: (['"a, ""b"""', "c"], False),
        4: (["a", '"open'], True),
        5: (["a", "b", ""], False),
        6: ([""], False),
    }


def test_report_names_a_file_without_a_required_column(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder)
    with open(os.path.join(folder, "short.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER_A.replace(",pt,", ",") + "\n")
    with pytest.raises(ValueError, match="short.csv lacks pt"):
        ae_input(spark, folder)


def test_folder_watch_lists_unusable_files(spark):
    from pvtables.streaming.csvstream import csv_ingest_stream
    from pvtables.streaming.reports import StreamRun

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder)
    with open(os.path.join(folder, "short.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER_A.replace(",pt,", ",") + "\n")
    run = StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    csv_ingest_stream(spark, folder, run)
    (row,) = spark.read.parquet(run.table("unusable_files")).collect()
    assert (row.file_name, row.missing_columns) == ("short.csv", ["pt"])


def test_files_of_one_name_in_two_folders_keep_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for sub, header, row in (("x", HEADER_A, _row_a(1)), ("y", HEADER_B, _row_b(1))):
        os.mkdir(os.path.join(folder, sub))
        with open(os.path.join(folder, sub, "ae.csv"), "w", encoding="utf-8") as fh:
            fh.write(f"{header}\n{row}\n")
    delivery = read_csv_deliveries(spark, os.path.join(folder, "*"))
    assert sorted(r.subject_id for r in delivery.records.collect()) == ["S001", "T001"]
    assert delivery.quarantine.isEmpty()


def test_a_report_reads_the_files_twice_and_keeps_what_it_rejects(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with bz2.open(os.path.join(folder, "a.csv.bz2"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join([HEADER_A, *map(_row_a, range(1, 30)), "cut,short"]) + "\n")
    delivery = read_csv_deliveries(spark, folder)
    # What is asked of a delivery reads the saved lines, no longer the files.
    for table in (delivery.records, delivery.quarantine, delivery.schema):
        assert not any(folder in name for name in table.inputFiles())
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = build_report(spark, folder)
    paths = write_report(report, out)
    assert sorted(paths) == ["rejected_lines", "table_1", "table_2", "table_3", "table_4"]
    rejected = spark.read.parquet(paths["rejected_lines"]).collect()
    assert [(r.file_name, r.line_no, r.line, r.reason) for r in rejected] == [("a.csv.bz2", 31, "cut,short", "field_count")]
    for name, table in report.tables().items():
        assert spark.read.parquet(paths[name]).count() == table.count() > 0
