"""Where jobs keep checkpoints, stream state and intermediate tables.

Jobs never invent a local folder: on a cluster every executor must see the
same path.  The shared folder is the one the cluster names in
``spark.checkpoint.dir`` (or the one already given to ``setCheckpointDir``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; an error when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return _parent(current)
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder that every executor can reach before running this job"
        )
    return configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return os.path.join(checkpoint_root(spark), "pvtables", f"{name}-{uuid.uuid4().hex}")


def save_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The saved table cuts the lineage: later steps read it instead of
    recomputing it, and a lost executor only costs re-reading files.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _parent(checkpoint_dir: str) -> str:
    # setCheckpointDir appends a per-application sub-folder; use its parent.
    return checkpoint_dir.rstrip("/").rsplit("/", 1)[0]
