"""Loading CSV deliveries as they arrive, each file exactly once.

A file stream over the delivery folder yields only the paths of new files
(Spark's binary-file source reads no content when only the path is used).
Each micro-batch loads its files with the batch CSV reader and writes typed
rows and quarantined lines into tables partitioned by file, replacing a
file's partition whole.  Spark's source log hands every file to exactly one
committed batch, and a batch re-run after a failure rewrites the same
partitions, so no file is ever loaded twice.  Files that lack a required column
are listed with the missing columns in the table ``unusable_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvtables.sources.csvfiles import read_csv_deliveries, write_delivery
from pvtables.streaming.reports import BATCH_BYTES, StreamRun, start_query

# Columns of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def csv_ingest_stream(spark: SparkSession, folder: str, run: StreamRun, until_done: bool = True, files_per_trigger: int | None = None):
    """Watch ``folder`` for CSV files and load each new file once.

    Every micro-batch runs all steps of the reader, however few files it has.  A
    backlog is therefore cut by size, unless ``files_per_trigger`` is given.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option(*limit)
        .load(folder)
        .select("path")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if paths:
            delivery = read_csv_deliveries(spark, paths)
            write_delivery(delivery, run.table("records"), run.table("quarantine"))
            unusable = delivery.schema.where("NOT ok").withColumn("batch", F.lit(batch_id))
            unusable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
                run.table("unusable_files")
            )

    return start_query(files.writeStream.foreachBatch(load), run, until_done)
