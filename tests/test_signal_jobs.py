"""Signal, pattern and reconciliation jobs against plain versions of their rules, on odd rows too."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
import re
from statistics import median

import numpy as np
import pytest

from pvtables.functions.gamma import digamma, gamma_below, log_gamma
from pvtables.operators import quality, scan
from pvtables.operators.scan import shuffled
from pvtables.operators.signals import RatioModel, fit_ratios
from table_folders import data_dir


class Tables:
    """The tables of a folder as lists of rows."""

    def __init__(self, spark, folder):
        self.folder = folder
        for name in ("ae_records", "subjects", "term_classes"):
            setattr(self, name, spark.read.parquet(f"{folder}/{name}.parquet").collect())


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(spark, request):
    return Tables(spark, data_dir(request.param))


def cohort(row):
    return "0" if (row.treatment_assignment or "").lower() == "placebo" else str(row.group_number)


def key(term):
    return None if term is None else re.sub(r"^\s+|\s+$", "", term).lower()


def close(got, want):
    """Whether rows given as {key: numbers} agree but for rounding."""
    assert got.keys() == want.keys()
    for k, values in want.items():
        assert got[k] == pytest.approx(values, rel=1e-9, abs=1e-12), k


def test_suggested_terms_keep_borders_and_signs(spark):
    from pvtables.operators.coding import autocode

    terms = ["Pain", "Abdominal pain", "Rash", "Ödem", "C++ (odd\\E)", "Rash NOS", "pain", " ", "..."]
    texts = ["upper ABDOMINAL PAIN at night", "rashes", "rash2", "rash_2", "ödem/rash nos", "ödeme", "a c++ (ODD\\e)!", "  ", None, "painpain pain"]
    records = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "record_id long, pt string, verbatim_term string")
    got = autocode(records, spark.createDataFrame([(t,) for t in terms], "pt string"))
    want = ["Abdominal pain", None, None, "Rash", "Rash NOS", None, "C++ (odd\\E)", "Pain"]
    assert [r.suggested_pt for r in got.orderBy("record_id").collect()] == want


def test_reconciliation_deals_records_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "RECORDS_PER_TASK", 10)
    # Made-up subjects, each with one record of another cohort.
    columns = "randomisation_id long, subject_id string, group_number int, treatment_assignment string"
    own = spark.createDataFrame([(i, f"s{i}", 1, "Active", None, None) for i in range(65)], f"{columns}, randomised_on date, followed_until date")
    records = [(i, f"s{i}", 2, "Active", i, None, None) for i in range(65)]
    found = quality.subject_reconciliation(spark.createDataFrame(records, f"{columns}, record_id long, pt string, start_date date"), own)
    assert "hashpartitioning(randomisation_id" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 7), REPARTITION_BY_NUM" in plan
    assert {tuple(r) for r in found.collect()} == {(i, "cohort", 1) for i in range(65)}


def test_sites_of_odd_subjects(spark):
    from pvtables.operators.sites import site_reporting

    day = dt.date(2024, 1, 1)
    # Made-up subjects: a repeated row, missing dates, ids without a site, and two studies of one site each.
    subjects = [(1, "A-1-1", day, day), (1, "A-1-1", day, day), (2, "A-1-2", None, day), (3, "A1", day, day), (4, None, day, day), (None, "B-x-1-1", day, None)]
    subjects = spark.createDataFrame(subjects, "randomisation_id long, subject_id string, randomised_on date, followed_until date")
    records = spark.createDataFrame([(1, 7, "Rash"), (1, 7, "Rash"), (1, 8, None), (None, 9, "Rash")], "randomisation_id long, record_id long, pt string")
    got = [tuple(r) for r in site_reporting(records, subjects).orderBy("site").collect()]
    assert got == [("A", "A-1", 2, 1, 2, 1.0, 1.0), ("B-x", "B-x-1", 1, 0, 1, 0.0, 1.0)]
    assert site_reporting(records, subjects.limit(0)).collect() == []


def test_groups_are_drawn_alike_by_kind_and_one_by_one():
    from pvtables.operators.sites import drawn_sums

    values, n = np.arange(40) ** 2, np.arange(1, 41)
    people = np.repeat(values, n)
    for size in (1, 39, 40, 300, people.size):
        sums = drawn_sums(values, n, size, 4000)
        spread = math.sqrt(size * people.var() * (people.size - size) / (people.size - 1))
        assert abs(sums.mean() - size * people.mean()) <= 5 * spread / math.sqrt(4000)
        assert sums.std() == pytest.approx(spread, rel=0.1)


def test_shuffles_use_every_place_once():
    for size in (1, 2, 5, 64, 1000):
        places = shuffled(np.arange(size), size, 300)
        assert (np.sort(places, axis=0) == np.arange(size)[:, None]).all()
    # Everything comes to each place about equally often, also among few places.
    for size in (2, 3, 5, 9, 27, 60):
        for places in shuffled(np.arange(size), size, 2000):
            counts = np.bincount(places.astype(int), minlength=size)
            assert ((counts - 2000 / size) ** 2).sum() / (2000 / size) < size - 1 + 5 * math.sqrt(2 * size)


def test_treated_places_are_dealt_evenly_block_by_block(monkeypatch):
    monkeypatch.setattr(scan, "BLOCK", 4)
    for treated in (0, 4, 10):
        dealt = np.concatenate([scan.deal_block(block, 10, treated, 20_000) for block in range(3)])
        assert dealt.shape == (10, 20_000) and (dealt.sum(axis=0) == treated).all()
        # Every choice of that many subjects comes about equally often.
        counts, choices = np.unique(dealt, axis=1, return_counts=True)[1], math.comb(10, treated)
        assert len(counts) == choices
        assert ((counts - 20_000 / choices) ** 2).sum() / (20_000 / choices) <= choices - 1 + 5 * math.sqrt(2 * choices)


def test_ratios_are_recovered_and_shrunk():
    rng = np.random.default_rng(4)
    expected = rng.gamma(0.5, 20, 4000) + 0.1
    ratios = np.where(rng.random(4000) < 0.1, rng.gamma(2, 2, 4000), rng.gamma(20, 1 / 20, 4000))
    n = rng.poisson(expected * ratios).astype(float)
    model = fit_ratios(n, expected, np.ones(4000))
    true = RatioModel(0.1, 2, 0.5, 20, 20)
    assert np.logaddexp(*model.log_parts(n, expected)).sum() >= np.logaddexp(*true.log_parts(n, expected)).sum()
    # The percentile and mean of one cell against many draws from its distribution.
    cell = np.array([12.0]), np.array([4.0])
    first, second = np.exp(true.log_parts(*cell))[:, 0]
    draws = np.where(rng.random(400_000) < first / (first + second), rng.gamma(14, 1 / 4.5, 400_000), rng.gamma(32, 1 / 24, 400_000))
    mean, low = true.shrunk(*cell)
    assert mean[0] == pytest.approx(np.exp(np.log(draws).mean()), rel=0.01) and low[0] == pytest.approx(np.quantile(draws, 0.05), rel=0.01)


def test_gamma_functions():
    x = np.array([0.001, 0.5, 1, 3.3, 100, 1e6])
    assert log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-12, abs=1e-9)
    assert digamma(x) == pytest.approx((log_gamma(x * 1.00001) - log_gamma(x * 0.99999)) / (x * 0.00002), rel=1e-4, abs=1e-4)
    assert gamma_below(1.0, x) == pytest.approx(1 - np.exp(-x), abs=1e-11)
    # Both ways of computing it agree where one takes over from the other.
    assert gamma_below(199.999, 190.0) == pytest.approx(gamma_below(200.001, 190.0), abs=2e-4)
