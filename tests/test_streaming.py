"""Streaming jobs: results equal the batch jobs, and restarts count nothing twice."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from compare import canon
from pyspark.sql import functions as F

from pvtables.operators.cohorts import collect_cohorts, pool_placebo
from pvtables.operators.counts import reduce_records
from pvtables.plans import jobs
from pvtables.plans import report as rpt
from pvtables.session import checkpoint_root
from pvtables.sources.tables import read_ae_records
from pvtables.streaming import jobs as stream_jobs
from pvtables.streaming import merge
from pvtables.streaming import reports as st
from table_folders import data_dir


def _split_into_files(spark, parts: int) -> tuple[str, list[str]]:
    """Copy the AE table into several Parquet folders, delivered one by one."""
    records = read_ae_records(spark, data_dir("sf0.001"))
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = []
    for i in range(parts):
        path = os.path.join(staging, f"part{i}")
        records.where(F.pmod(F.col("record_id"), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        pieces.append(path)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return inbox, pieces


def _deliver(piece: str, inbox: str, i: int) -> None:
    for name in os.listdir(piece):
        if name.endswith(".parquet"):
            os.link(os.path.join(piece, name), os.path.join(inbox, f"batch{i:02d}.parquet"))


def test_summary_stream_survives_restart(spark):
    inbox, pieces = _split_into_files(spark, 3)
    run = st.StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    schema = read_ae_records(spark, data_dir("sf0.001")).schema
    for i, piece in enumerate(pieces):
        _deliver(piece, inbox, i)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        st.summaries_stream(stream, run)
        if i == 0:
            # A second run with nothing new must not change the counts.
            st.summaries_stream(spark.readStream.schema(schema).parquet(inbox), run)
    for name, job in (("overview", jobs.subject_overview), ("subject_incidence", jobs.subject_incidence)):
        got = spark.read.parquet(run.table(name))
        assert canon(got.collect()) == canon(job(spark, data_dir("sf0.001")).collect())


def test_dedup_and_listing_streams_survive_restart(spark):
    inbox, pieces = _split_into_files(spark, 2)
    run = st.StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    listing_run = st.StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    schema = read_ae_records(spark, data_dir("sf0.001")).schema
    for i, piece in enumerate(pieces):
        _deliver(piece, inbox, i)
        st.dedup_stream(spark.readStream.schema(schema).parquet(inbox), run)
        st.listing_stream(spark.readStream.schema(schema).parquet(inbox), listing_run)
    deduped = spark.read.parquet(run.table("records"))
    assert deduped.count() == deduped.select("record_id").distinct().count()
    assert deduped.count() == jobs.dedup_records(spark, data_dir("sf0.001")).count()
    assert spark.read.parquet(listing_run.table("listing")).count() == jobs.event_listing(spark, data_dir("sf0.001")).count()


def test_daily_merge_is_idempotent_and_resumable(spark):
    records = read_ae_records(spark, data_dir("sf0.001"))
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "curated")
    days = sorted(r[0] for r in records.select(F.to_date("received_at")).distinct().collect())
    cut = days[len(days) // 2]
    first = merge.merge_days(spark, records, target, through=cut)
    assert first and max(first) <= cut
    assert merge.merge_days(spark, records, target, through=cut) == []
    rest = merge.merge_days(spark, records, target)
    assert rest and min(rest) > cut
    assert merge.merge_days(spark, records, target) == []
    merged = merge.merged_table(spark, target)
    assert merged.count() == merged.select("record_id").distinct().count()
    assert canon(merged.select(*records.columns).collect()) == canon(records.dropDuplicates(["record_id"]).collect())


def test_merge_adds_later_arrivals_and_resumes_after_a_stop(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "curated")
    arrivals = [(1, "2024-03-01 08:00:00"), (1, "2024-03-01 08:00:00"), (2, "2024-03-01 17:00:00"), (3, "2024-04-02 09:00:00")]
    table = lambda rows: spark.createDataFrame(rows, "record_id long, at string").select("record_id", F.to_timestamp("at").alias("received_at"))
    ids = lambda: sorted(r.record_id for r in merge.merged_table(spark, target).collect())
    assert len(merge.merge_days(spark, table(arrivals[:2]), target)) == 1
    assert merge.merge_days(spark, table(arrivals[:3]), target) == []
    assert ids() == [1, 2]
    # A run that stopped before it wrote its log leaves rows that the log does not know.
    table(arrivals[3:]).withColumn(merge.MONTH, F.lit(202404)).write.mode("append").partitionBy(merge.MONTH).parquet(target)
    assert len(merge.merge_days(spark, table(arrivals), target)) == 1
    assert ids() == [1, 2, 3]


def test_a_stopped_batch_loses_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = lambda *pairs: spark.createDataFrame(pairs, "name string, n long")
    held = lambda: {r.name: r.n for r in st.read_snapshot(spark, path).collect()}
    st.merge_into_snapshot(spark, rows(("a", 1), ("b", 1), (None, 1)), path, ["name"], 2, 0)
    with monkeypatch.context() as stopped:
        # The run ends after the rows are written and before they are named.
        stopped.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
        change = spark.sql("SELECT 'a' AS name, 2L AS n")
        with pytest.raises(ZeroDivisionError):
            st.merge_into_snapshot(spark, change, path, ["name"], 2, 1)
    assert held() == {"a": 1, "b": 1, None: 1}
    for _ in range(2):
        st.merge_into_snapshot(spark, change, path, ["name"], 2, 1)
        assert held() == {"a": 2, "b": 1, None: 1}


@pytest.mark.parametrize("name", ["daily_intake", "dedup_stream", "subject_incidence_stream", "event_frequency_stream", "overview_stream", "late_arrivals"])
def test_a_backlog_of_small_files_is_one_batch(spark, name):
    inbox, pieces = _split_into_files(spark, 3)
    os.mkdir(f"{inbox}/ae_records.parquet")
    for i, piece in enumerate(pieces):
        _deliver(piece, f"{inbox}/ae_records.parquet", i)
    runs = lambda: set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/pvtables/{name}-*/checkpoint/commits"))
    before = runs()
    job = getattr(stream_jobs, name if name.endswith("_stream") else f"{name}_stream")
    assert canon(job(spark, inbox).collect()) == canon(job(spark, data_dir("sf0.001")).collect())
    for commits in runs() - before:
        assert [n for n in os.listdir(commits) if n.isdigit()] == ["0"]


@pytest.mark.parametrize("name", ["overview", "subject_incidence", "event_frequency"])
def test_summary_stream_adds_up_batches_without_a_state_store(spark, name):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = st.StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    schema = "subject_id string, pt string, sae string, group_number int, group_label string, treatment_assignment string"
    schema += ", causality_coded string, aesi string, outcome string, discontinuation string"
    # Made-up subjects.
    for arrived in ([("A", "Rash", None), ("B", "Cough", None)], [("A", "Rash", "Yes"), ("C", "Rash", None), ("B", None, None)]):
        rows = [(*row, 1, "Low dose", "Active", None, None, None, None) for row in arrived]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        st.summaries_stream(spark.readStream.schema(schema).parquet(inbox), run, names=(name,))
    reduced = reduce_records(pool_placebo(spark.read.parquet(inbox)))
    expected = st.SUMMARIES[name](reduced, collect_cohorts(reduced))
    assert canon(spark.read.parquet(run.table(name)).collect()) == canon(expected.collect())
    # A state store would hold every subject and term in the executors' memory.
    assert not os.path.exists(os.path.join(run.checkpoint, "state"))


def test_summary_stream_writes_only_what_arrived(spark):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = st.StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up subjects, 300 in each delivery.
    for first in (0, 300):
        subjects = spark.range(first, first + 300, 1, 1).selectExpr(
            "string(id) AS subject_id", "'Rash' AS pt", "1 AS group_number", "'Low dose' AS group_label", "'Active' AS treatment_assignment",
            *[f"string(null) AS {c}" for c in ("causality_coded", "aesi", "sae", "outcome", "discontinuation")],
        )
        subjects.write.mode("append").parquet(inbox)
        st.summaries_stream(spark.readStream.schema(subjects.schema).parquet(inbox), run, names=("subject_incidence",))
    result = spark.read.parquet(run.table("subject_incidence")).where("item = 'Rash' AND cohort = '1'")
    assert [(r.n, r.denominator) for r in result.collect()] == [(600, 600)]
    # Rows of the first delivery are not written again with the second.
    written = spark.read.schema("subject_id string").option("recursiveFileLookup", True).parquet(run.table("reduced"))
    assert written.where("subject_id IS NOT NULL").count() == 600


def test_frequency_stream_counts_each_cohort_once(spark, monkeypatch):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = st.StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    saved = []

    def frequency(reduced, cohorts, totals=None):
        saved.append(totals is not None and totals.is_cached)
        return rpt.event_frequency(reduced, cohorts, totals=totals)

    monkeypatch.setitem(st.SUMMARIES, "event_frequency", frequency)
    # Made-up subjects; the second delivery repeats the first.
    events = spark.range(0, 3, 1, 1).selectExpr(
        "string(id) AS subject_id", "'Rash' AS pt", "1 AS group_number", "'Low dose' AS group_label", "'Active' AS treatment_assignment",
        *[f"string(null) AS {c}" for c in ("causality_coded", "aesi", "sae", "outcome", "discontinuation")],
    )
    for _ in range(2):
        events.write.mode("append").parquet(inbox)
        st.summaries_stream(spark.readStream.schema(events.schema).parquet(inbox), run, names=("event_frequency",))
    result = spark.read.parquet(run.table("event_frequency")).where("item = 'Rash' AND cohort = '1'")
    assert [(r.n, r.denominator) for r in result.collect()] == [(6, 6)]
    assert saved == [True, True]


def test_dedup_stream_finds_copies_of_earlier_batches_without_a_state_store(spark):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = st.StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    schema = "record_id long, pt string"
    for arrived in ([(1, "Rash"), (1, "Rash"), (None, None)], [(2, "Cough"), (1, "Rash"), (None, None), (2, "Cough")]):
        spark.createDataFrame(arrived, schema).coalesce(1).write.mode("append").parquet(inbox)
        st.dedup_stream(spark.readStream.schema(schema).parquet(inbox), run)
    held = spark.read.parquet(run.table("records")).select("record_id", "pt").collect()
    assert canon(held) == canon([(1, "Rash"), (2, "Cough"), (None, None)])
    assert not os.path.exists(os.path.join(run.checkpoint, "state"))
