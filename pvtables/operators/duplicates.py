"""Events that were probably reported twice under different record ids."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvtables.operators.quality import term_key
from pvtables.session import save_table

# What two records are compared by, besides the term.
FIELDS = ("subject_id", "start_date", "start_time", "end_date", "end_time")
MOST_BY_CHANCE = 0.0001


def possible_duplicates(records: DataFrame, most_by_chance: float = MOST_BY_CHANCE) -> DataFrame:
    """Pairs of records of one term that agree in more than chance explains.

    A value's share is the part of all records that hold it.  ``by_chance`` is
    the number of records times the shares of all values in which the two agree: how
    many records would agree so far with a given one if fields were independent.  Pairs
    below ``most_by_chance`` are returned, the lower id first, with
    ``same_subject``.  A null agrees with nothing.

    Agreeing in more can only lower ``by_chance``.  Each record is therefore
    listed under every smallest set of its values that is rare enough alone, and
    all records listed under the same values are pairs.  No other pair is formed.

    A record has up to ten such sets.  They are counted as 64-bit hashes alone, and
    only the few that two records share are looked up again with their records.
    """
    spark = records.sparkSession
    names = ["term", *FIELDS]
    fields = [term_key().alias("value_0"), *(F.col(c).cast("string").alias(f"value_{i}") for i, c in enumerate(FIELDS, 1))]
    named = records.where(F.col("pt").rlike(r"\S")).select("record_id", *fields).dropDuplicates(["record_id"])
    rows = save_table(spark, named, "reports")
    total = rows.count()
    found = rows
    for i in range(len(names)):
        found = _with_share(found, rows, i, total)
    found = save_table(spark, found.where("value_0 IS NOT NULL"), "shares")
    keys = F.array_compact(F.array(*(_key(chosen, total, most_by_chance) for n in range(len(names)) for chosen in combinations(range(1, len(names)), n))))
    listed = found.select("record_id", F.explode(keys).alias("key"))
    shared = save_table(spark, listed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "shared")
    members = save_table(spark, listed.join(shared, "key"), "listed")
    other = members.select("key", F.col("record_id").alias("other_record_id"))
    pairs = members.join(other, "key").where("record_id < other_record_id").select("record_id", "other_record_id").distinct()

    involved = save_table(spark, found.join(members.select("record_id").distinct(), "record_id", "left_semi"), "involved")
    others = involved.select(F.col("record_id").alias("other_record_id"), *(F.col(f"value_{i}").alias(f"other_{i}") for i in range(len(names))))
    pairs = pairs.join(involved, "record_id").join(others, "other_record_id")
    agree = [F.coalesce(F.col(f"value_{i}") == F.col(f"other_{i}"), F.lit(False)) for i in range(len(names))]
    by_chance = reduce(mul, (F.when(same, F.col(f"share_{i}")).otherwise(1.0) for i, same in enumerate(agree)), F.lit(float(total)))
    pairs = pairs.where(agree[0]).select("record_id", "other_record_id", agree[1].alias("same_subject"), by_chance.alias("by_chance"))
    return pairs.where(F.col("by_chance") < most_by_chance)


def _with_share(found: DataFrame, rows: DataFrame, i: int, total: int) -> DataFrame:
    """Add the share of the records that hold the same value of a field.

    A value that no other record holds can't agree with any, and becomes null.
    """
    value = f"value_{i}"
    counts = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Saved, so that the join is planned by the number of different values.
    shares = save_table(rows.sparkSession, counts.select(F.col(value).alias("held"), (F.col("n") / F.lit(float(max(total, 1)))).alias(f"share_{i}")), "values")
    joined = found.join(shares, F.col(value) == F.col("held"), "left")
    return joined.withColumn(value, F.col("held")).drop("held")


def _key(chosen: tuple[int, ...], total: int, limit: float) -> Column:
    """Hash of the term and the chosen values, if they are rare enough together but not without one of them."""

    def expected(fields) -> Column:
        return reduce(mul, (F.col(f"share_{i}") for i in (0, *fields)), F.lit(float(total)))

    smallest = [expected(c for c in chosen if c != left_out) >= limit for left_out in chosen]
    rare = reduce(lambda a, b: a & b, smallest, expected(chosen) < limit)
    return F.when(rare, F.xxhash64(F.lit(",".join(map(str, chosen))), *(F.col(f"value_{i}") for i in (0, *chosen))))
