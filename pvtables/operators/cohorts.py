"""Placebo pooling and the cohort dimension.

The cohort dimension is the set of distinct (cohort code, label) pairs after
pooling.  It is tiny (one row per planned arm plus placebo), and it is the one
thing the reports bring to the driver: its codes become the summary columns.
Its size is checked against a cap before it is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvtables.functions.cohort import (
    ALL_COHORT,
    PLACEBO_CODE,
    PLACEBO_LABEL,
    cohort_code,
    cohort_label,
    is_placebo,
)

# Most cohorts a report accepts: each becomes a column of the wide tables.
MAX_COHORTS = 10_000

# Labels that would collide with the wide tables' own columns.
RESERVED_LABELS = (ALL_COHORT.lower(), "item")


def pool_placebo(df: DataFrame) -> DataFrame:
    """Add ``cohort`` (text code) and ``cohort_label`` after placebo pooling.

    Pooling is decided row by row: a subject whose rows disagree on the
    treatment assignment can end up in two cohorts.
    """
    placebo = is_placebo()
    return df.withColumns({"cohort": cohort_code(placebo), "cohort_label": cohort_label(placebo)})


def cohort_dimension(pooled: DataFrame) -> DataFrame:
    """Distinct (cohort, cohort_label) pairs with their distinct subjects.

    A null subject_id counts as one subject.
    """
    per_subject = pooled.select("cohort", "cohort_label", "subject_id").distinct()
    return per_subject.groupBy("cohort", "cohort_label").agg(F.count(F.lit(1)).alias("n_subjects"))


def cohort_conflicts(pooled: DataFrame) -> DataFrame:
    """Code and label pairs that would make the cohort columns ambiguous.

    Each problem pair is named by the first rule that applies: a null code or
    label, a code with several labels, a label with several codes, or a label
    equal to a reserved column name (ignoring case).
    """
    pairs = pooled.select("cohort", "cohort_label").distinct()
    by_code = Window.partitionBy("cohort")
    by_label = Window.partitionBy("cohort_label")
    labels_of_code = F.count(F.lit(1)).over(by_code)
    codes_of_label = F.count(F.lit(1)).over(by_label)
    problem = (
        F.when(F.col("cohort").isNull() | F.col("cohort_label").isNull(), F.lit("null_code_or_label"))
        .when(labels_of_code > 1, F.lit("code_with_many_labels"))
        .when(codes_of_label > 1, F.lit("label_with_many_codes"))
        .when(F.lower(F.col("cohort_label")).isin(*RESERVED_LABELS), F.lit("reserved_label"))
    )
    return pairs.withColumn("problem", problem).where(F.col("problem").isNotNull())


@dataclass(frozen=True)
class Cohorts:
    """The collected cohort dimension of one AE table."""

    codes: list[str]
    labels: dict[str, str]
    pooled_placebo: bool

    def label_of(self, code: str) -> str:
        return self.labels[code]


def collect_cohorts(
    pooled: DataFrame, validate: bool = True, max_cohorts: int = MAX_COHORTS, placebo_from_code: bool = False
) -> Cohorts:
    """Bring the cohort dimension to the driver, checked and capped.

    With ``validate`` the run stops with a ``ValueError`` naming the cohort when
    a code or label is null, a code has two labels, a label two codes, a label
    is reserved, or two labels differ only in case (Spark resolves column
    names without regard to case).  Codes come back in text order.

    ``pooled`` may be the pooled rows or any table derived from them that
    keeps the cohort columns, such as the reduced table, whose ``placebo``
    column tells whether rows were pooled.  ``placebo_from_code`` reads the
    pooling from the placebo code itself, for tables that carry neither.
    """
    if "placebo" in pooled.columns:
        pooled_row = F.col("placebo")
    elif placebo_from_code or "treatment_assignment" not in pooled.columns:
        pooled_row = (F.col("cohort") == PLACEBO_CODE) & (F.col("cohort_label") == PLACEBO_LABEL)
    else:
        pooled_row = is_placebo()
    pairs = (
        pooled.groupBy("cohort", "cohort_label")
        .agg(F.max(F.coalesce(pooled_row, F.lit(False)).cast("int")).alias("pooled"))
        .limit(max_cohorts + 1)
        .collect()
    )
    if len(pairs) > max_cohorts:
        raise ValueError(f"more than {max_cohorts} cohort code/label pairs; not a cohort column")
    labels: dict[str, str] = {}
    if validate:
        _validate_pairs([(r.cohort, r.cohort_label) for r in pairs])
    for r in pairs:
        labels.setdefault(r.cohort, r.cohort_label)
    codes = sorted(labels, key=lambda c: (c is None, c.encode("utf-8") if c is not None else b""))
    return Cohorts(codes=codes, labels=labels, pooled_placebo=any(r.pooled for r in pairs))


def _validate_pairs(pairs: list[tuple[str, str]]) -> None:
    by_code: dict[str, set] = {}
    by_label: dict[str, set] = {}
    by_folded: dict[str, set] = {}
    for code, label in pairs:
        if code is None or label is None:
            raise ValueError(f"cohort has a null code or label: code={code!r}, label={label!r}")
        if label.lower() in RESERVED_LABELS:
            raise ValueError(f"cohort {code!r} uses the reserved label {label!r}")
        by_code.setdefault(code, set()).add(label)
        by_label.setdefault(label, set()).add(code)
        by_folded.setdefault(label.lower(), set()).add(label)
    for code, labels in by_code.items():
        if len(labels) > 1:
            raise ValueError(f"cohort code {code!r} has several labels: {sorted(labels)}")
    for label, codes in by_label.items():
        if len(codes) > 1:
            raise ValueError(f"cohort label {label!r} belongs to several codes: {sorted(codes)}")
    for folded, labels in by_folded.items():
        if len(labels) > 1:
            raise ValueError(f"cohort labels differ only in case: {sorted(labels)}")
