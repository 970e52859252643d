"""Ready-to-run streaming jobs over a folder of AE tables.

Each job streams the AE table through its query until everything available
has been processed, keeping its checkpoint and output under a fresh folder
inside the session's shared checkpoint folder, and returns the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvtables.sources.tables import AE_TABLE, read_ae_records, table_path
from pvtables.streaming import merge
from pvtables.streaming import reports as st

# Columns shown of the deduplicated / merged AE table.
RECORD_VIEW = ["record_id", "subject_id", "group_number", "pt", "received_at"]


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.read_stream(spark, table_path(tables_dir, AE_TABLE))


def overview_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subject overview maintained while AE records arrive."""
    return st.summary_from_stream(spark, table_path(tables_dir, AE_TABLE), "overview")


def subject_incidence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject incidence of common terms maintained while records arrive."""
    return st.summary_from_stream(spark, table_path(tables_dir, AE_TABLE), "subject_incidence")


def event_frequency_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event frequency of common terms maintained while records arrive."""
    return st.summary_from_stream(spark, table_path(tables_dir, AE_TABLE), "event_frequency")


def listing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing table that arriving events are appended to."""
    run = st.StreamRun.fresh(spark, "listing_stream")
    st.listing_stream(_stream(spark, tables_dir), run)
    return spark.read.parquet(run.table("listing"))


def dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated table fed by the arriving records."""
    run = st.StreamRun.fresh(spark, "dedup_stream")
    st.dedup_stream(_stream(spark, tables_dir), run)
    return spark.read.parquet(run.table("records")).select(*RECORD_VIEW)


def daily_intake_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, events and subjects received per UTC day and cohort."""
    run = st.StreamRun.fresh(spark, "daily_intake")
    st.daily_intake_stream(_stream(spark, tables_dir), run)
    return spark.read.parquet(run.table("daily_intake"))


def late_arrivals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late reporting per cohort and onset month."""
    run = st.StreamRun.fresh(spark, "late_arrivals")
    st.late_arrivals_stream(_stream(spark, tables_dir), run)
    return spark.read.parquet(run.table("late_arrivals"))


def records_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every day's deliveries into a fresh curated table."""
    run = st.StreamRun.fresh(spark, "records_merge")
    target = merge.target_in(run.root)
    merge.merge_days(spark, read_ae_records(spark, tables_dir), target)
    return merge.merged_table(spark, target).select(*RECORD_VIEW)
