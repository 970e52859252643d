"""Checks of the delivered AE table: copies, dirt in codes, terms and dates.

Every check is one or two aggregations keyed on the thing it reports, so it
scales with the table and never gathers rows of a key in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvtables.functions.cohort import FLAG_RULES, PLACEBO_VALUE, is_event, is_placebo
from pvtables.functions.timeparts import utc_date
from pvtables.session import save_table

# Coded columns and the value each report rule recognises in them
# (treatment_assignment is matched after lower-casing; severity has no rule).
CODED_COLUMNS = {
    "treatment_assignment": PLACEBO_VALUE,
    **{source: value for source, value in FLAG_RULES.values()},
    "severity_label": None,
}


def duplicate_records(df: DataFrame) -> DataFrame:
    """record_id values delivered in two or more rows, with their copy count."""
    return df.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


# Repeated ids that are sent to every task at most (16 bytes each).
MOST_SENT_IDS = 4_000_000


def dedup_records(df: DataFrame) -> DataFrame:
    """One row per record_id; copies of a record are identical.

    Few records are delivered more than once, so the ids are counted first, and
    only rows with a repeated id are shuffled whole.  Where too many ids are
    repeated to send them to every task, all rows are shuffled.
    """
    repeated = save_table(df.sparkSession, duplicate_records(df).select("record_id", F.lit(True).alias("_repeated")), "repeated_ids")
    if repeated.count() > MOST_SENT_IDS:
        return df.dropDuplicates(["record_id"])
    marked = df.join(F.broadcast(repeated), "record_id", "left")
    is_copy = F.col("_repeated").isNotNull() | F.col("record_id").isNull()
    copies = marked.where(is_copy).dropDuplicates(["record_id"])
    return marked.where(~is_copy).unionByName(copies).select(*df.columns)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and exact distinct non-null values.

    Row and null counts come from one pass.  Distinct values are counted from
    the table unpivoted to (column, value-as-text) pairs and de-duplicated with
    map-side combining, rather than one distinct aggregate per column, which
    Spark would run by copying every row once per column.
    """
    cols = df.columns
    nulls = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_{i}") for i, c in enumerate(cols)],
    )
    stacked = nulls.unpivot(["n_rows"], [f"null_{i}" for i in range(len(cols))], "_slot", "n_null")
    names = F.create_map(*[F.lit(x) for i, c in enumerate(cols) for x in (f"null_{i}", c)])
    counts = stacked.select(names[F.col("_slot")].alias("column_name"), "n_rows", "n_null")
    # Values are compared as text; timestamps by their microsecond count, so
    # that no two instants share a text in a local time zone.
    timestamps = {f.name for f in df.schema.fields if f.dataType.typeName().startswith("timestamp")}
    as_text = df.select(
        *[
            (F.unix_micros(F.col(f"`{c}`")) if c in timestamps else F.col(f"`{c}`")).cast("string").alias(c)
            for c in cols
        ]
    )
    values = as_text.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    distinct = values.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return counts.join(distinct, "column_name", "left").select(
        "column_name",
        F.col("n_rows").cast("long"),
        F.col("n_null").cast("long"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
    )


def code_values(df: DataFrame) -> DataFrame:
    """Frequency of each raw value of the coded columns and whether rules use it."""
    cols = list(CODED_COLUMNS)
    values = df.select(*cols).unpivot([], cols, "column_name", "value")
    freq = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    rule = None
    for column, expected in CODED_COLUMNS.items():
        if expected is None:
            test = F.lit(None).cast("boolean")
        elif column == "treatment_assignment":
            test = F.coalesce(F.lower(F.col("value")) == F.lit(expected), F.lit(False))
        else:
            test = F.coalesce(F.col("value") == F.lit(expected), F.lit(False))
        cond = F.col("column_name") == F.lit(column)
        rule = F.when(cond, test) if rule is None else rule.when(cond, test)
    return freq.withColumn("recognised", rule)


def date_checks(df: DataFrame) -> DataFrame:
    """Event records whose dates are missing or impossible, first problem only."""
    received = utc_date("received_at")
    problem = (
        F.when(F.col("start_date").isNull(), F.lit("start_missing"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
        .when(F.col("start_date") > received, F.lit("start_after_received"))
    )
    checked = df.where(is_event()).select("record_id", "start_date", "end_date", problem.alias("problem"))
    return checked.where(F.col("problem").isNotNull()).dropDuplicates(["record_id"])


def multi_cohort_subjects(pooled: DataFrame) -> DataFrame:
    """Subjects whose rows fall into two or more cohorts after pooling."""
    per_cohort = pooled.where(F.col("subject_id").isNotNull()).groupBy("subject_id", "cohort").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    per_subject = per_cohort.groupBy("subject_id").agg(
        F.array_sort(F.collect_list("cohort")).alias("cohorts"), F.sum("n_rows").alias("n_rows")
    )
    return per_subject.where(F.size("cohorts") >= 2)


def roster_conflicts(pooled: DataFrame) -> DataFrame:
    """Subjects with both event rows and a roster row in one cohort."""
    per_subject = pooled.groupBy("subject_id", "cohort").agg(
        F.count_if(is_event()).alias("n_events"), F.count_if(~is_event()).alias("n_roster")
    )
    return per_subject.where((F.col("n_events") > 0) & (F.col("n_roster") > 0))


def uncoded_events(df: DataFrame) -> DataFrame:
    """Records with investigator text but no coded term."""
    text = F.regexp_replace(F.col("verbatim_term"), r"^\s+|\s+$", "")
    rows = df.where(F.col("pt").isNull() & F.col("verbatim_term").isNotNull() & (text != ""))
    return rows.select("record_id", "subject_id", "group_number", "verbatim_term").dropDuplicates(["record_id"])


def term_key(column: str = "pt"):
    """Term compared without case and surrounding white space."""
    return F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))


def term_variants(df: DataFrame) -> DataFrame:
    """Exact terms that share a case- and space-insensitive key with another."""
    per_term = df.where(is_event()).groupBy("pt").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = per_term.withColumn("term_key", term_key())
    shared = keyed.groupBy("term_key").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") >= 2)
    return keyed.join(shared, "term_key", "left_semi").select("term_key", "pt", "n_rows")


# Records that one task compares with the subjects, so that its memory does not follow the size of the table.
RECORDS_PER_TASK = 200_000


def subject_reconciliation(records: DataFrame, subjects: DataFrame) -> DataFrame:
    """Where the AE table and the randomised subjects contradict each other.

    One row per randomisation number and finding, with the distinct records that
    show it: 'no AE rows' (0 records), 'not in subjects' (all of the subject's),
    and for those in both 'subject id', 'cohort', 'assignment', 'before
    randomisation' and 'after follow-up'.  Records without a randomisation number are left out.
    """
    parts = records.count() // RECORDS_PER_TASK + 1
    own = subjects.repartition(parts, "randomisation_id").select(
        "randomisation_id",
        F.col("subject_id").alias("own_id"),
        F.col("group_number").alias("own_group"),
        is_placebo().alias("own_placebo"),
        "randomised_on",
        "followed_until",
    )
    compared = ["randomisation_id", "record_id", "subject_id", "group_number", "treatment_assignment", "pt", "start_date"]
    numbered = records.where("randomisation_id IS NOT NULL").select(*compared).repartition(parts, "randomisation_id")
    found = numbered.join(own.withColumn("known", F.lit(True)), "randomisation_id", "left")
    findings = {
        "not in subjects": F.col("known").isNull(),
        "subject id": F.col("known") & ~F.col("subject_id").eqNullSafe(F.col("own_id")),
        "cohort": F.col("known") & ~F.col("group_number").eqNullSafe(F.col("own_group")),
        "assignment": F.col("known") & (is_placebo() != F.col("own_placebo")),
        "before randomisation": is_event() & (F.col("start_date") < F.col("randomised_on")),
        "after follow-up": is_event() & (F.col("start_date") > F.col("followed_until")),
    }
    shown = F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in findings.items())))
    rows = found.select("randomisation_id", "record_id", F.explode(shown).alias("finding")).distinct()
    counts = rows.groupBy("randomisation_id", "finding").agg(F.count(F.lit(1)).alias("n_records"))
    absent = own.join(records.select("randomisation_id").distinct(), "randomisation_id", "left_anti")
    return counts.unionByName(absent.select("randomisation_id", F.lit("no AE rows").alias("finding"), F.lit(0).cast("long").alias("n_records")))
