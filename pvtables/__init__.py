"""Safety reporting of clinical-trial adverse events on Apache Spark.

From a table of adverse-event records, given as any Spark DataFrame, a Parquet
table or a folder of delivered CSV files, the library pools placebo subjects
into one cohort and builds the safety report: an overview of subjects with
each kind of event, subject incidence and event frequency of terms reported by
at least two subjects, and an ordered listing of every event.
"""

from pvtables.plans.report import SafetyReport, build_report, stack_report, wide_summary, write_report

__all__ = ["SafetyReport", "build_report", "stack_report", "wide_summary", "write_report"]
