"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pvtables.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table of the shared folder and read it back.

    The plan behind ``df`` then runs once, a lost executor costs no more than
    one stage, and a later join shuffles both of its sides, so that adaptive
    execution can split a hot key.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
