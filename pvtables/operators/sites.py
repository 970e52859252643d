"""Study sites that report fewer adverse events than their number of subjects lets expect.

A site is held against groups of as many subjects, drawn at random from its
study.  Subjects with equal numbers of events and days can stand in for each
other, so a large group is drawn by how many of each kind it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvtables.functions.cohort import is_event
from pvtables.session import save_table

DRAWS = 2000
# Numbers held for a site at a time while its groups are drawn.
AT_A_TIME = 1_000_000
SITE = r"(?s)^((.*)-[^-]*)-[^-]*$"


def site_reporting(records: DataFrame, subjects: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Events of each site's subjects beside what their follow-up lets expect.

    A subject id reads STUDY-SITE-NUMBER; subjects with fewer than two hyphens
    in theirs are left out.  Returns ``study``, ``site``, ``n_subjects``,
    ``n_events`` (distinct records with a term), ``follow_up_days`` (at least one
    for each subject, also where a date is missing), ``expected`` events at the
    rate of the whole study, and ``p_low``: the share of draws in which as many
    subjects of the study have as few events per day, or fewer.  The draws are the
    same in every run, and repeated rows change nothing.

    Every site is given the kinds of subjects in its study, so the work for a site
    follows its subjects or these kinds, whichever are fewer.
    """
    spark = subjects.sparkSession
    days = F.greatest(F.lit(1), F.date_diff("followed_until", "randomised_on") + 1).cast("long")
    part = lambda group: F.regexp_extract("subject_id", SITE, group)
    people = subjects.where(F.col("subject_id").rlike(SITE)).select(
        part(2).alias("study"), part(1).alias("site"), "subject_id", "randomisation_id", days.alias("days")
    )
    reported = records.where(is_event()).select("randomisation_id", "record_id").distinct()
    reported = reported.groupBy("randomisation_id").agg(F.count(F.lit(1)).alias("events"))
    people = people.distinct().join(reported, "randomisation_id", "left").fillna(0, ["events"])
    people = save_table(spark, people, "site_subjects")

    sites = people.groupBy("study", "site").agg(F.count(F.lit(1)).alias("n_subjects"), *_totals("n_events", "follow_up_days"))
    sites = save_table(spark, sites.join(people.groupBy("study").agg(*_totals("all_events", "all_days")), "study"), "sites")
    kinds = save_table(spark, people.groupBy("study", "events", "days").agg(F.count(F.lit(1)).alias("n")), "kinds")
    low = _count_low(sites.select("study", "site", "n_subjects", "n_events", "follow_up_days").join(kinds, "study"), draws)
    return sites.join(low, "site").select(
        "study",
        "site",
        "n_subjects",
        "n_events",
        "follow_up_days",
        (F.col("follow_up_days") * F.col("all_events") / F.col("all_days")).alias("expected"),
        (F.col("n_low") / draws).alias("p_low"),
    )


def _totals(events: str, days: str) -> list[Column]:
    return [F.sum("events").alias(events), F.sum("days").alias(days)]


def _count_low(kinds: DataFrame, draws: int) -> DataFrame:
    """Draws of each site with as few events per day as the site itself has, or fewer."""

    def count(table: pa.Table) -> pa.Table:
        n_subjects, own_events, own_days = (table.column(name)[0].as_py() for name in ("n_subjects", "n_events", "follow_up_days"))
        table = table.sort_by([("events", "ascending"), ("days", "ascending")])
        events, days, n = (table.column(name).to_numpy() for name in ("events", "days", "n"))
        # Above zero for subjects with more events per day than the site.
        excess = events * own_days - own_events * days
        n_low = int((drawn_sums(excess, n, n_subjects, draws) <= 0).sum())
        return pa.table({"site": table.column("site")[:1], "n_low": pa.array([n_low], pa.int64())})

    # The rows are few for the work they cause; a fixed number keeps Spark from gathering them in a few tasks.
    tasks = int(kinds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return kinds.repartition(tasks, "site").groupBy("site").applyInArrow(count, "site string, n_low long")


def drawn_sums(values: np.ndarray, n: np.ndarray, size: int, draws: int) -> np.ndarray:
    """Sums over ``size`` different things, drawn at random again and again, where ``n`` things hold each value."""
    random, ends = np.random.default_rng(1), np.cumsum(n)
    left_out = int(ends[-1]) - size
    if left_out < size:
        # What is left out is drawn at random as well, and is less.
        return int(n @ values) - (drawn_sums(values, n, left_out, draws) if left_out else np.zeros(draws, np.int64))
    sums, step = np.zeros(draws, np.int64), max(1, AT_A_TIME // min(size, len(n)))
    for first in range(0, draws, step):
        part = sums[first : first + step]
        if size < 3 * len(n):
            # Few things for so many values: each is drawn by its place among all, which is faster.
            part += values[np.searchsorted(ends, _different(random, int(ends[-1]), (len(part), size)), "right")].sum(axis=1)
        else:
            part += random.multivariate_hypergeometric(n, size, len(part), method="marginals") @ values
    return sums


def _different(random: np.random.Generator, among: int, shape: tuple[int, int]) -> np.ndarray:
    """Random numbers below ``among``, all different within a row; repeated ones are drawn again until none is left."""
    numbers = np.sort(random.integers(0, among, shape, np.int32 if among < 2**31 else np.int64), axis=1)
    rows = np.arange(shape[0])
    while len(rows):
        found = numbers[rows]
        again = np.zeros(found.shape, bool)
        again[:, 1:] = found[:, 1:] == found[:, :-1]
        found[again] = random.integers(0, among, int(again.sum()), found.dtype)
        changed = again.any(axis=1)
        rows = rows[changed]
        numbers[rows] = np.sort(found[changed], axis=1)
    return numbers
