"""Terms that a cohort reports more often than the others, with chance excesses shrunk.

Every term and cohort has a ratio of reported to expected subjects.  The ratios
follow a mixture of two gamma distributions, whose parameters are fitted to all
cells at once.  A cell with few subjects says little, and so its ratio stays near to
what is usual.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvtables.functions.cohort import cohort_code, is_event
from pvtables.functions.gamma import digamma, gamma_below, log_gamma
from pvtables.operators.summary import complete_cohorts
from pvtables.session import save_table

# Shapes and rates lie between these.
LOWEST, HIGHEST = 1e-3, 1e6
LOW_SHARE = 0.05
# Where the search starts: shape and mean of the first and second distribution.
STARTS = tuple(product((0.3, 5.0, 300.0), (0.5, 1.0), (1.0, 100.0, 3e4), (1.0, 3.0)))


@dataclass(frozen=True)
class RatioModel:
    """Mixture of two gamma distributions of the ratio; the first has the weight ``weight1``."""

    weight1: float
    shape1: float
    rate1: float
    shape2: float
    rate2: float

    def log_parts(self, n: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Log likelihood of each cell under either distribution, its weight included."""
        return _log_parts(np.array(astuple(self)), n, expected)

    def shrunk(self, n: np.ndarray, expected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Geometric mean and 5th percentile of each cell's ratio, given its counts."""
        parts = self.log_parts(n, expected)
        first = 1 / (1 + np.exp(np.clip(parts[1] - parts[0], -700, 700)))
        shapes = np.array([self.shape1 + n, self.shape2 + n])
        rates = np.array([self.rate1 + expected, self.rate2 + expected])
        weights = np.array([first, 1 - first])
        mean = np.exp((weights * (digamma(shapes) - np.log(rates))).sum(axis=0))
        low, high = np.full(len(n), -700.0), np.full(len(n), 20.0)
        for _ in range(60):
            middle = (low + high) / 2
            below = (weights * gamma_below(shapes, rates * np.exp(middle))).sum(axis=0) < LOW_SHARE
            low, high = np.where(below, middle, low), np.where(below, high, middle)
        return mean, np.exp((low + high) / 2)


def _log_parts(p: np.ndarray, n: np.ndarray, expected: np.ndarray) -> np.ndarray:
    parts = []
    for weight, shape, rate in ((p[0], p[1], p[2]), (1 - p[0], p[3], p[4])):
        spread = shape * np.log(rate / (rate + expected)) + n * np.log(expected / (rate + expected))
        parts.append(np.log(weight) + log_gamma(shape + n) - log_gamma(shape) - log_gamma(n + 1.0) + spread)
    return np.array(parts)


def _parameters(free: np.ndarray) -> np.ndarray:
    """Weight, shapes and rates from unbounded numbers."""
    share = 1 / (1 + np.exp(-np.clip(free, -30, 30)))
    return np.concatenate([np.clip(share[:1], 1e-9, 1 - 1e-9), LOWEST * (HIGHEST / LOWEST) ** share[1:]])


def _loss(free: np.ndarray, n: np.ndarray, expected: np.ndarray, times: np.ndarray) -> tuple[float, np.ndarray]:
    """Negative log likelihood and its slope."""
    p = _parameters(free)
    parts = _log_parts(p, n, expected)
    whole = np.logaddexp(*parts)
    first, second = np.exp(parts - whole) * times
    slope = [(first.sum() / p[0] - second.sum() / (1 - p[0])) * p[0] * (1 - p[0])]
    for share, shape, rate, at in ((first, p[1], p[2], 1), (second, p[3], p[4], 3)):
        by_shape = share @ (digamma(shape + n) - digamma(shape) + np.log(rate / (rate + expected)))
        by_rate = share @ (shape / rate - (shape + n) / (rate + expected))
        inner = 1 / (1 + np.exp(-np.clip(free[at : at + 2], -30, 30)))
        slope += list(np.array([by_shape * shape, by_rate * rate]) * np.log(HIGHEST / LOWEST) * inner * (1 - inner))
    return -float(whole @ times), -np.array(slope)


def _descend(free: np.ndarray, *cells: np.ndarray, steps: int = 300) -> tuple[float, np.ndarray]:
    """Lowest loss from one start, by quasi-Newton steps that are halved until they help."""
    loss, slope = _loss(free, *cells)
    inverse = np.eye(len(free)) / max(1.0, np.abs(slope).max())
    for _ in range(steps):
        step = -inverse @ slope
        if step @ slope >= 0:
            inverse = np.eye(len(free)) / max(1.0, np.abs(slope).max())
            step = -inverse @ slope
        step *= min(1.0, 2 / max(np.abs(step).max(), 1e-300))
        for _ in range(40):
            new_loss, new_slope = _loss(free + step, *cells)
            if new_loss <= loss + 1e-4 * (step @ slope):
                break
            step = step / 2
        else:
            break
        change, gained = new_slope - slope, loss - new_loss
        free, loss, slope = free + step, new_loss, new_slope
        if gained < 1e-7 and np.abs(slope).max() < 1e-2:
            break
        if (curve := step @ change) > 1e-12:
            left = np.eye(len(free)) - np.outer(step, change) / curve
            inverse = left @ inverse @ left.T + np.outer(step, step) / curve
    return loss, free


def fit_ratios(n: np.ndarray, expected: np.ndarray, times: np.ndarray) -> RatioModel:
    """The mixture under which the cells are likeliest; ``times`` says how often each cell occurs."""
    if not len(n):
        return RatioModel(0.5, 1.0, 1.0, 1.0, 1.0)

    def share(value: float) -> float:
        inner = np.clip(np.log(value / LOWEST) / np.log(HIGHEST / LOWEST), 1e-6, 1 - 1e-6)
        return float(np.log(inner / (1 - inner)))

    starts = [np.array([-1.0, share(a), share(a / m), share(b), share(b / k)]) for a, m, b, k in STARTS]
    # A few steps from every start, then all the way from the best ones.
    tried = sorted((_descend(start, n, expected, times, steps=25) for start in starts), key=lambda found: found[0])
    best = min((_descend(free, n, expected, times) for _, free in tried[:5]), key=lambda found: found[0])
    return RatioModel(*map(float, _parameters(best[1])))


def cohort_signals(records: DataFrame) -> DataFrame:
    """Each term and cohort with its shrunk ratio of reported to expected subjects.

    ``expected`` is the term's subjects over all cohorts times the cohort's share
    of all subjects.  ``ebgm`` is the geometric mean of the ratio given the counts, and
    ``eb05`` its 5th percentile.  The model's parameters stand in every row.

    Only the different pairs of counts are collected for the fit: at most one
    for each term and cohort, however many subjects there are.
    """
    spark = records.sparkSession
    pairs = save_table(spark, records.select(cohort_code().alias("cohort"), "subject_id", "pt").distinct(), "subject_terms")
    sizes = pairs.select("cohort", "subject_id").distinct().groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    found = {row["cohort"]: row["size"] for row in sizes.collect()}
    codes, everyone = sorted(found), sum(found.values())
    counts = pairs.where(is_event()).groupBy(F.col("pt").alias("item"), "cohort").agg(F.count(F.lit(1)).alias("n"))
    grid = complete_cohorts(counts, codes)
    shares = spark.createDataFrame([(c, found[c] / everyone) for c in codes], "cohort string, share double")
    totals = counts.groupBy("item").agg(F.sum("n").alias("total"))
    cells = grid.join(totals, "item").join(shares, "cohort")
    cells = save_table(spark, cells.select(F.col("item").alias("pt"), "cohort", "n", (F.col("total") * F.col("share")).alias("expected")), "cells")
    kinds = cells.groupBy("n", "expected").agg(F.count(F.lit(1)).alias("times")).orderBy("n", "expected").toArrow()
    model = fit_ratios(*(kinds.column(c).to_numpy().astype(float) for c in ("n", "expected", "times")))

    def shrink(batches):
        for batch in batches:
            mean, low = model.shrunk(*(batch.column(c).to_numpy().astype(float) for c in ("n", "expected")))
            columns = [*batch.columns, pa.array(mean), pa.array(low)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "ebgm", "eb05"])

    shrunk = cells.mapInArrow(shrink, "pt string, cohort string, n long, expected double, ebgm double, eb05 double")
    return shrunk.select("*", *(F.lit(value).alias(name) for name, value in vars(model).items()))
