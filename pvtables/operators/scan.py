"""A scan of organ classes and their terms for events of treated subjects.

So many lines are compared that some stand out by chance.  The treated places
are therefore dealt out to the subjects again and again, and each line is held
against the highest value that any line reaches in such a deal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvtables.functions.cohort import is_event, is_placebo
from pvtables.operators.ordering import number_rows
from pvtables.operators.quality import term_key
from pvtables.session import save_table

DEALS = 2000
ROUNDS = 8
# Subjects whose places are dealt at a time; a byte for each of them and each deal.
BLOCK = 8192


def _scattered(values: np.ndarray) -> np.ndarray:
    """Values spread over all 64 bits."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ values >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


def shuffled(numbers: np.ndarray, size: int, deals: int) -> np.ndarray:
    """The places of some of ``size`` numbered things in each of several shuffles, one row per thing.

    A shuffle is a keyed network over the bits of a number, repeated where it
    leads outside, so every task finds the places of its own things, and
    no two things ever share one.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    # Every round of every shuffle has a key of its own; related keys would favour some places among few.
    keys = _scattered(np.arange(1, ROUNDS * deals + 1, dtype=np.uint64)).reshape(ROUNDS, deals)

    def mix(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        for key in keys:
            right = values & low
            values = right << np.uint64(half) | values >> np.uint64(half) ^ _scattered(right ^ key) >> np.uint64(32) & low
        return values

    places = mix(np.repeat(numbers.astype(np.uint64)[:, None], deals, axis=1), keys)
    while (outside := places >= size).any():
        places[outside] = mix(places[outside], keys[:, np.nonzero(outside)[1]])
    return places


def _treated_of_block(block: int, size: int, treated: int, deals: int) -> int | np.ndarray:
    """How many of the treated places fall to one block of subjects in each deal.

    The subjects are halved again and again until only the block is left.  Each
    half's places are drawn with a seed of its own, so all tasks find the same.
    """
    first, last, places = 0, -(-size // BLOCK), np.full(deals, treated)
    while last - first > 1:
        middle = (first + last) // 2
        left, right = (middle - first) * BLOCK, min(last * BLOCK, size) - middle * BLOCK
        to_left = np.random.default_rng([1, first, last]).hypergeometric(places, left + right - places, left)
        first, last, places = (first, middle, to_left) if block < middle else (middle, last, places - to_left)
    return places


def deal_block(block: int, size: int, treated: int, deals: int) -> np.ndarray:
    """Whether each subject of a block (row) is treated in each deal (column), as bytes of 0 and 1.

    Every subject first draws alone, with about the right chance.  Subjects
    chosen at random then change sides until the number is right, which leaves
    every choice of that many subjects equally likely.
    """
    n = min(BLOCK, size - block * BLOCK)
    wanted = _treated_of_block(block, size, treated, deals)
    random = np.random.default_rng([2, block])
    dealt = (random.integers(0, 256, (n, deals), np.uint8) < round(256 * treated / size)).view(np.uint8)
    surplus = dealt.sum(axis=0, dtype=np.int64) - wanted
    while len(wrong := np.flatnonzero(surplus)):
        # One subject for each deal that is still wrong; it changes sides if it is on the side with too many.
        chosen = random.integers(0, n, len(wrong))
        fits = dealt[chosen, wrong] == (surplus[wrong] > 0)
        dealt[chosen[fits], wrong[fits]] ^= 1
        surplus[wrong[fits]] -= np.sign(surplus[wrong[fits]])
    return dealt


def excess(n: Column, n_treated: Column, share: float) -> Column:
    """Log likelihood ratio of a line in which more than the usual share of subjects is treated, else 0."""
    part = n_treated / n
    rest = F.when(n_treated < n, (1 - part) * F.log((1 - part) / F.lit(1 - share))).otherwise(0.0)
    return F.when(part > share, n * (part * F.log(part / F.lit(share)) + rest)).otherwise(0.0)


def _excess(n: np.ndarray, n_treated: np.ndarray, share: float) -> np.ndarray:
    """The same on numpy arrays."""
    part = n_treated / n
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(part < 1, (1 - part) * np.log((1 - part) / (1 - share)), 0.0)
        return np.where(part > share, n * (part * np.log(part / share) + rest), 0.0)


def class_scan(records: DataFrame, term_classes: DataFrame, deals: int = DEALS) -> DataFrame:
    """Each organ class and term with its excess of treated subjects and the chance of such a one.

    Returns ``organ_class``, ``pt`` (null for the class itself), ``n`` subjects,
    ``n_treated``, ``llr`` and ``p_value``: the share of deals in which some line
    reaches at least this value.  A subject is treated unless one of its
    rows is placebo; a null subject is one subject.  The deals are the same in every run.

    Subjects are dealt to in blocks.  A task counts the treated subjects of every
    line for its own blocks in all deals, and these counts are added up line by line.  They take 8 KB per
    line, and there are no more lines than the dictionary has terms and classes.
    """
    spark = records.sparkSession
    people = records.groupBy("subject_id").agg((~F.bool_or(is_placebo())).alias("treated"))
    people = save_table(spark, number_rows(people, [F.col("subject_id")], "number"), "people")
    size, treated = people.agg(F.count(F.lit(1)), F.count_if("treated")).first()
    share = treated / size if size else 0.0
    classes = term_classes.select(term_key().alias("term"), "organ_class").distinct()
    events = records.where(is_event()).select(F.col("subject_id").alias("subject"), term_key().alias("term")).distinct().join(classes, "term")
    held = events.select("subject", "organ_class", F.explode(F.array(F.lit(None).cast("string"), F.col("term"))).alias("pt")).distinct()
    held = held.join(people, F.col("subject").eqNullSafe(F.col("subject_id"))).select("number", "treated", "organ_class", "pt")
    held = save_table(spark, held, "lines")
    lines = held.groupBy("organ_class", "pt").agg(F.count(F.lit(1)).alias("n"), F.count_if("treated").alias("n_treated"))
    lines = save_table(spark, number_rows(lines, [F.col("organ_class"), F.col("pt")], "line"), "line_numbers")
    highest = _highest_excess(held, lines, size, treated, deals)

    def judge(batches):
        for batch in batches:
            llr = batch.column("llr").to_numpy()
            # Equal counts may differ in the last digits.
            above = len(highest) - np.searchsorted(highest, llr - 1e-9 * (1 + llr))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above / deals)], names=[*batch.schema.names, "p_value"])

    scanned = lines.select("organ_class", "pt", "n", "n_treated", excess(F.col("n"), F.col("n_treated"), share).alias("llr"))
    return scanned.mapInArrow(judge, "organ_class string, pt string, n long, n_treated long, llr double, p_value double")


def _highest_excess(held: DataFrame, lines: DataFrame, size: int, treated: int, deals: int) -> np.ndarray:
    """The highest value of all lines in every deal, in ascending order."""
    same_line = F.col("organ_class").eqNullSafe(F.col("line_class")) & F.col("pt").eqNullSafe(F.col("line_pt"))
    numbers = lines.select(F.col("organ_class").alias("line_class"), F.col("pt").alias("line_pt"), "line", "n")
    # A block's subjects follow each other in one task, and no more than one block's places are held at a time.
    block = F.floor((F.col("number") - 1) / BLOCK)
    rows = held.join(numbers, same_line).select(block.alias("block"), (F.col("number") - 1 - block * BLOCK).alias("at"), "line")
    rows = rows.repartition("block").sortWithinPartitions("block", "line")
    # Deals are added up eight at a time, as the bytes of one number.
    width = -(-deals // 8) * 8

    def deal(batches):
        """Treated subjects of each line, in every deal, among this task's subjects."""
        counts: dict[int, np.ndarray] = {}
        current, dealt = None, None
        for batch in batches:
            blocks, at, line = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(np.diff(blocks, prepend=-1) | np.diff(line, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(line)]):
                if blocks[start] != current:
                    current = blocks[start]
                    dealt = deal_block(int(current), size, treated, width).view(np.uint64)
                found = counts.setdefault(int(line[start]), np.zeros(width, np.int64))
                for first in range(start, end, 255):
                    found += np.add.reduce(dealt[at[first : min(end, first + 255)]]).view(np.uint8)
        packed = [c[:deals].tobytes() for c in counts.values()]
        yield pa.RecordBatch.from_pydict({"line": pa.array(counts.keys(), pa.int64()), "counts": pa.array(packed, pa.binary())})

    share = treated / size if size else 0.0

    def highest(batches):
        """The highest value of this task's lines in every deal; the counts of a line follow each other."""
        best, line, total, n = np.zeros(deals), None, None, 0
        for batch in batches:
            for number, counts, subjects in zip(*(column.to_pylist() for column in batch.columns)):
                if number != line:
                    best = best if line is None else np.maximum(best, _excess(n, total, share))
                    line, total, n = number, np.zeros(deals, np.int64), subjects
                total = total + np.frombuffer(counts, np.int64)
        if line is not None:
            yield pa.RecordBatch.from_pydict({"best": pa.array([np.maximum(best, _excess(n, total, share)).tobytes()], pa.binary())})

    counted = rows.mapInArrow(deal, "line long, counts binary").join(lines.select("line", "n"), "line")
    found = counted.repartition("line").sortWithinPartitions("line").mapInArrow(highest, "best binary").collect()
    return np.sort(np.max([np.frombuffer(row.best, float) for row in found], axis=0)) if found else np.zeros(0)
