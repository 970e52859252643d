"""Reading the AE table and the planned arms.

The AE table holds one row per reported adverse event plus roster rows with a
null preferred term.  Reports accept it either as any Spark DataFrame or as a
path: a Parquet table, or a folder of delivered CSV files (see
:mod:`pvtables.sources.csvfiles`).
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

# Columns every report needs, by their snake-case names.
REQUIRED_COLUMNS = [
    "subject_id",
    "randomisation_id",
    "group_number",
    "group_label",
    "treatment_assignment",
    "pt",
    "causality_coded",
    "aesi",
    "sae",
    "outcome",
    "discontinuation",
    "start_date",
    "start_time",
    "end_date",
    "end_time",
    "severity_label",
]

CSV_ENDINGS = (".csv", ".csv.gz", ".csv.bz2")

AE_TABLE = "ae_records"
CSV_LINES_TABLE = "ae_csv_lines"
ARMS_TABLE = "arms"
SUBJECTS_TABLE = "subjects"
TERM_CLASSES_TABLE = "term_classes"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ae_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed AE table of a tables folder."""
    return read_table(spark, tables_dir, AE_TABLE)


def require_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail with a message naming every required column the table lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"AE table lacks required column(s): {', '.join(missing)}")
    return df


def ae_input(spark: SparkSession, source, source_format: str | None = None) -> DataFrame:
    """The AE rows of a report's input; see :func:`ae_source`."""
    return ae_source(spark, source, source_format)[0]


def ae_source(spark: SparkSession, source, source_format: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Resolve a report's input: a DataFrame, a Parquet path or a CSV folder.

    Returns the AE rows and, for CSV files, the lines that could not be read.
    Anything else is a ``TypeError``.  ``source_format`` ("csv" or "parquet")
    says how to read a path; without it a path ending in ``.csv``, ``.csv.gz`` or
    ``.csv.bz2``, or a folder holding such files, is read as delivered CSV files, each with its
    own header, and any other path as Parquet.
    """
    if isinstance(source, DataFrame):
        return require_columns(_snake_case_columns(source)), None
    if isinstance(source, (str, os.PathLike)):
        path = os.fspath(source)
        is_csv = _is_csv_path(spark, path) if source_format is None else source_format.lower() == "csv"
        if is_csv:
            from pvtables.sources.csvfiles import read_csv_deliveries

            delivery = read_csv_deliveries(spark, path)
            unusable = delivery.schema.where("NOT ok").orderBy("file_name").collect()
            if unusable:
                named = "; ".join(f"{r.file_name} lacks {', '.join(r.missing_columns)}" for r in unusable)
                raise ValueError(f"delivered files lack required column(s): {named}")
            return require_columns(delivery.records), delivery.quarantine
        return require_columns(_snake_case_columns(spark.read.parquet(path))), None
    raise TypeError(
        f"AE input must be a DataFrame or a path to AE data, not {type(source).__name__}"
    )


SNAKE_CASE = re.compile(r"^[a-z][a-z0-9]*(_[a-z0-9]+)*$")


def _snake_case_columns(df: DataFrame) -> DataFrame:
    """Normalise column names to snake case, as for delivered files.

    Tables whose names are already snake case are returned as they are.
    """
    if all(SNAKE_CASE.match(c) for c in df.columns) and len(set(df.columns)) == len(df.columns):
        return df
    from pvtables.functions.names import clean_column_names

    return clean_column_names(df)


def _is_csv_path(spark: SparkSession, path: str) -> bool:
    """Whether a path is, or holds, CSV files; Spark lists them, so any of its file systems will do."""
    if path.lower().endswith(CSV_ENDINGS):
        return True
    # Only the names are used; no file is read.
    return any(name.lower().endswith(CSV_ENDINGS) for name in spark.read.format("binaryFile").load(path).inputFiles())
