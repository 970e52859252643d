"""Cell text, percentage rounding, name cleaning and CSV field splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pvtables.functions.cells import format_cell, percent_tenth
from pvtables.functions.csvtext import field_value, has_unclosed_quote, split_fields
from pvtables.functions.names import clean_names_of

CELLS = [
    (0, 5, " 0  (0.0%)"),
    (5, 5, " 5  (100%)"),
    (0, 0, " 0   (NA%)"),
    (1, 16, " 1  (6.2%)"),
    (3, 16, " 3 (18.8%)"),
    (3, 2000, " 3  (0.1%)"),
    (123, 1000, "123 (12.3%)"),
    (1999, 2000, "1999  (100%)"),
]


def test_cells_render_like_the_report(spark):
    df = spark.createDataFrame([(n, d) for n, d, _ in CELLS], "n long, d long")
    out = df.select("n", "d", format_cell("n", percent_tenth("n", "d")).alias("cell")).collect()
    assert [r.cell for r in out] == [c for _, _, c in CELLS]


def _nearest_tenth(n: int, d: int):
    if d == 0:
        return None
    p = (n / d) * 100
    lo, hi = float(int(p * 10 // 1)), float(-int(-(p * 10) // 1))
    below, above = p - lo / 10, hi / 10 - p
    pick = lo if below < above or (below == above and lo % 2 == 0) else hi
    return pick / 10


def test_rounding_matches_a_brute_force_rule(spark):
    pairs = [(n, d) for d in range(0, 130) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.p for r in df.select("n", "d", percent_tenth("n", "d").alias("p")).collect()}
    for n, d in pairs:
        assert got[(n, d)] == _nearest_tenth(n, d), (n, d)


@pytest.mark.parametrize(
    "raw,clean",
    [
        (["Subject ID"], ["subject_id"]),
        (["subjectId"], ["subject_id"]),
        (["Subject.ID"], ["subject_id"]),
        (["AESI"], ["aesi"]),
        (["Sévérité"], ["severite"]),
        (["Sévérité (site)"], ["severite_site"]),
        (["% dose"], ["percent_dose"]),
        (["% dose taken"], ["percent_dose_taken"]),
        (["# of doses"], ["number_of_doses"]),
        (["1st dose"], ["x1st_dose"]),
        (["PT", "pt", "Pt"], ["pt", "pt_2", "pt_3"]),
        (["PT", "pt", "pt_2"], ["pt", "pt_2", "pt_2_2"]),
        (["pt 2", "PT", "pt", "pt"], ["pt_2", "pt", "pt_3", "pt_4"]),
        (["GROUP LABEL", "startDate", "Start.Time"], ["group_label", "start_date", "start_time"]),
    ],
)
def test_clean_names(spark, raw, clean):
    assert clean_names_of(spark, raw) == clean


# Lines made up for the test, with the kinds of damage seen in deliveries.
LINES = [
    ("a,b,c", 3, False, ["a", "b", "c"]),
    ('a,"b,x",c', 3, False, ["a", "b,x", "c"]),
    ('"a","b ""q""","c"', 3, False, ["a", 'b "q"', "c"]),
    ("a,,c", 3, False, ["a", None, "c"]),
    (" a , NA ,", 3, False, ["a", None, None]),
    ('a, "b" ,c', 3, False, ["a", "b", "c"]),
    ('"a,b', 2, True, None),
    ("a,b,c,d", 4, False, ["a", "b", "c", "d"]),
]


def test_split_fields(spark):
    df = spark.createDataFrame([(x[0],) for x in LINES], "line string")
    fields = split_fields("line")
    out = df.select(
        F.size(fields).alias("n"),
        has_unclosed_quote(fields).alias("open"),
        F.transform(fields, field_value).alias("values"),
    ).collect()
    for (line, n, open_quote, values), r in zip(LINES, out):
        assert r.n == n, line
        assert r.open == open_quote, line
        if values is not None:
            assert r.values == values, line


def test_rounding_on_random_large_counts(spark):
    import random

    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        d = rng.randint(1, 2_000_000)
        pairs.append((rng.randint(0, d), d))
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.p for r in df.select(percent_tenth("n", "d").alias("p")).collect()]
    assert got == [_nearest_tenth(n, d) for n, d in pairs]
