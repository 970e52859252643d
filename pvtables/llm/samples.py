"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def balanced_sample(labelled: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all if there are fewer.

    The choice depends only on ids, so it is the same in every run.  Rows
    without a label are left out.  Labels must be few: their counts are
    collected.
    """
    labelled = labelled.where(F.col(label_col).isNotNull())
    share = F.lit(0)
    for label, count in labelled.groupBy(label_col).count().orderBy(label_col).collect():
        share = F.when(F.col(label_col) == F.lit(label), int(STEPS * min(1, per_label / count))).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(STEPS)) < share)
