"""Delivered CSV files: each file with its own header, matched by name.

Sites deliver AE extracts as CSV files whose headers are spelled differently
and whose columns come in different orders.  Spark's CSV reader takes one
schema for all files, so the files are read as text lines instead, numbered
within their file, and each line is split and matched to its own file's
header by normalised column name.

Lines that cannot be split into the header's fields are set aside in a
quarantine with the reason, never dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvtables.functions.csvtext import field_value, has_unclosed_quote, header_names, split_fields
from pvtables.functions.names import clean_name, unique_names
from pvtables.session import save_table
from pvtables.sources.tables import REQUIRED_COLUMNS

# Typed columns of a loaded CSV row; others keep their text.
INTEGER_COLUMNS = {"randomisation_id": "bigint", "group_number": "int"}
DATE_COLUMNS = ("start_date", "end_date")
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path`` as (file_name, line_no, line)."""
    return _numbered_lines(spark, path)[0]


def _numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All lines with their numbers, and the first line of each file.

    Files are split across tasks as usual.  Within a split the scan yields
    lines in order, so a line's number is its position in the split plus the
    lines of the earlier splits of the same file.  These are counted in a first
    pass, which also finds the headers; its result, one row per split, is saved.
    Compressed files are read like plain ones.  Files of
    the same name in different folders go by their whole path instead.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_path", "_block", "file_name").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"), F.min_by("line", "_pos").alias("_first_line")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    same_name = Window.partitionBy("file_name")
    unique = F.min("_path").over(same_name) == F.max("_path").over(same_name)
    offsets = splits.select(
        "_path",
        "_block",
        "_first",
        "_first_line",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.when(unique, F.col("file_name")).otherwise(F.col("_path")).alias("_file"),
    )
    offsets = save_table(spark, offsets, "file_splits")
    numbered = raw.join(offsets.drop("_first_line"), ["_path", "_block"])
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    lines = numbered.select(F.col("_file").alias("file_name"), line_no.alias("line_no"), "line")
    first = offsets.where("_offset = 0").select(F.col("_file").alias("file_name"), F.lit(1).cast("long").alias("line_no"), F.col("_first_line").alias("line"))
    return lines, first


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per file and header field: position, raw name, clean name."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", header_names(split_fields("line")).alias("raw"))
    names = F.arrays_zip(F.col("raw").alias("raw_name"), unique_names(F.transform("raw", clean_name)).alias("clean_name"))
    fields = headers.select("file_name", F.posexplode(names).alias("position", "field"))
    return fields.select("file_name", (F.col("position") + 1).cast("int").alias("position"), "field.raw_name", "field.clean_name")


def schema_check(headers: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: header width, required columns missing, extra columns, ok."""
    need = F.array(*[F.lit(c) for c in required])
    per_file = headers.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"), F.collect_set("clean_name").alias("_names")
    )
    missing = F.array_sort(F.array_except(need, F.col("_names")))
    extra = F.array_sort(F.array_except(F.col("_names"), need))
    return per_file.select(
        "file_name", "n_columns", missing.alias("missing_columns"), extra.alias("extra_columns"), (F.size(missing) == 0).alias("ok")
    )


@dataclass
class CsvDelivery:
    """The outcome of loading delivered CSV files."""

    records: DataFrame
    quarantine: DataFrame
    headers: DataFrame
    schema: DataFrame
    lines: DataFrame


def _typed(name: str, raw):
    value = field_value(raw)
    if name in INTEGER_COLUMNS:
        return F.when(value.rlike(INTEGER_TEXT), value.try_cast(INTEGER_COLUMNS[name]))
    if name in DATE_COLUMNS:
        return F.when(value.rlike(DATE_TEXT), F.try_to_date(value, "yyyy-MM-dd"))
    return value


def ingest_lines(lines: DataFrame, required: list[str] = REQUIRED_COLUMNS, first_lines: DataFrame | None = None) -> CsvDelivery:
    """Parse numbered CSV lines into typed AE rows and a quarantine.

    Line 1 of each file is its header.  Blank lines are skipped.  A line with
    an unclosed quote, or with another number of fields than its header, goes
    to the quarantine; files lacking a required column are not loaded (see
    ``schema``).  Every other line becomes one row, repeats kept.

    The headers, taken from ``first_lines`` where these are known already, are
    saved, so that the join with them is planned by their size.
    """
    headers = save_table(lines.sparkSession, header_columns(lines if first_lines is None else first_lines), "headers")
    schema = schema_check(headers, required)
    layout = headers.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "clean_name"))).alias("_cols")
    ).select("file_name", F.col("_cols.clean_name").alias("_names"))
    layout = layout.join(schema.select("file_name", "n_columns", "ok"), "file_name")

    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    data = data.withColumn("_fields", split_fields("line")).join(layout, "file_name")
    reason = (
        F.when(has_unclosed_quote(F.col("_fields")), F.lit("unclosed_quote"))
        .when(F.size("_fields") != F.col("n_columns"), F.lit("field_count"))
    )
    checked = data.where(F.col("ok")).withColumn("reason", reason)
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    good = checked.where(F.col("reason").isNull())
    fields = {c: F.get(F.col("_fields"), F.array_position(F.col("_names"), c).cast("int") - 1) for c in required}
    records = good.select("file_name", "line_no", *[_typed(c, raw).alias(c) for c, raw in fields.items()])
    return CsvDelivery(records=records, quarantine=quarantine, headers=headers, schema=schema, lines=lines)


def read_csv_deliveries(spark: SparkSession, path: str) -> CsvDelivery:
    """Load a folder (or glob) of delivered CSV files.

    The files are read twice: once to number their lines, and once for the
    numbered lines, which are saved for whatever is asked of them.
    """
    lines, first_lines = _numbered_lines(spark, path)
    return ingest_lines(save_table(spark, lines, "csv_lines"), first_lines=first_lines)


def delivery_summary(delivery: CsvDelivery, delivered_at: DataFrame | None = None) -> DataFrame:
    """Per file: lines, blank lines, loaded rows, rejected lines, subjects."""
    lines = delivery.lines
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") == "")).alias("n_blank"),
        *([F.max("delivered_at").alias("delivered_at")] if "delivered_at" in lines.columns else []),
    )
    loaded = delivery.records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("subject_id").alias("n_subjects")
    )
    rejected = delivery.quarantine.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rejected"))
    out = per_file.join(loaded, "file_name", "left").join(rejected, "file_name", "left")
    zero = F.lit(0).cast("long")
    cols = ["file_name"] + (["delivered_at"] if "delivered_at" in lines.columns else [])
    return out.select(
        *cols,
        "n_lines",
        "n_blank",
        F.coalesce(F.col("n_rows"), zero).alias("n_rows"),
        F.coalesce(F.col("n_rejected"), zero).alias("n_rejected"),
        F.coalesce(F.col("n_subjects"), zero).alias("n_subjects"),
    )


def write_delivery(delivery: CsvDelivery, records_path: str, quarantine_path: str) -> list[str]:
    """Write the typed rows and the quarantine; return files that were not loaded.

    Both tables are partitioned by file and overwritten file by file, so
    loading a file again replaces its rows instead of adding them.
    """
    for df, path in ((delivery.records, records_path), (delivery.quarantine, quarantine_path)):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(path)
        )
    return [r.file_name for r in delivery.schema.where(~F.col("ok")).select("file_name").collect()]


def load_deliveries(spark: SparkSession, path: str, records_path: str, quarantine_path: str) -> None:
    """Load delivered files; raise naming every file whose header is unusable."""
    bad = write_delivery(read_csv_deliveries(spark, path), records_path, quarantine_path)
    if bad:
        raise ValueError(f"files lacking required AE columns were not loaded: {', '.join(sorted(bad))}")
