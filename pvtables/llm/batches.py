"""Helpers shared by operators that run Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes that a Python task works on at a time.
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def row_key(df: DataFrame, id_col: str, text_col: str) -> Column:
    """A key that is never null and equal for equal ids; rows without an id get one from their text."""
    text_hash = F.xxhash64(F.col(text_col))
    if dict(df.dtypes)[id_col] in ("bigint", "int", "smallint", "tinyint"):
        return F.coalesce(F.col(id_col).cast("long"), text_hash)
    return F.when(F.col(id_col).isNull(), text_hash).otherwise(F.xxhash64(F.col(id_col)))
