"""Column expressions for cohorts and the safety flags.

Every report groups subjects by cohort.  A row belongs to the pooled placebo
cohort when its treatment assignment, lower-cased, is exactly ``placebo``
(a leading space or a null keeps the row in its planned cohort); otherwise the
row keeps its planned ``group_number`` (as text) and ``group_label``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code, label and matching value of the pooled placebo cohort.
PLACEBO_CODE = "0"
PLACEBO_LABEL = "Placebo"
PLACEBO_VALUE = "placebo"

# Label of the margin that sums the cohorts.
ALL_COHORT = "All"

# Safety flags of the subject overview: flag column -> (source column, value
# that sets the flag).  Comparisons are exact and case-sensitive; null never
# matches.  The seventh overview item, "Any AE", is special: it is true when no
# row of the subject has a null preferred term.
FLAG_RULES = {
    "any_ar": ("causality_coded", "Related"),
    "any_aesi": ("aesi", "Yes"),
    "any_sae": ("sae", "Yes"),
    "any_death": ("outcome", "Fatal"),
    "any_discontinuation": ("discontinuation", "yes"),
}

# Overview row labels, per flag column.
FLAG_ITEMS = {
    "any_ae": "Any AE",
    "any_ar": "Any AR",
    "any_aesi": "Any AESI",
    "any_sae": "Any SAE",
    "any_death": "Any AE leading to death",
    "any_discontinuation": "Any AE leading to discontinuation",
}
FLAG_COLUMNS = list(FLAG_ITEMS)

# Denominator rows of the three summaries.
SUBJECTS_ITEM = "Number of subjects"
EVENTS_ITEM = "Number of adverse events"


def is_placebo(column: str = "treatment_assignment", value: str = PLACEBO_VALUE) -> Column:
    """True when the row is pooled into the placebo cohort; never null."""
    return F.coalesce(F.lower(F.col(column)) == F.lit(value), F.lit(False))


def cohort_code(placebo: Column | None = None) -> Column:
    """Cohort code as text: '0' for pooled placebo rows, else group_number."""
    placebo = is_placebo() if placebo is None else placebo
    return F.when(placebo, F.lit(PLACEBO_CODE)).otherwise(F.col("group_number").cast("string"))


def cohort_label(placebo: Column | None = None) -> Column:
    """Cohort display label: 'Placebo' for pooled rows, else group_label."""
    placebo = is_placebo() if placebo is None else placebo
    return F.when(placebo, F.lit(PLACEBO_LABEL)).otherwise(F.col("group_label"))


def flag_match(flag: str) -> Column:
    """Per-row test of one flag rule, null-safe (null rows give false)."""
    source, value = FLAG_RULES[flag]
    return F.col(source).eqNullSafe(F.lit(value))


def is_event() -> Column:
    """An event row has a preferred term; a null term marks a roster row."""
    return F.col("pt").isNotNull()
