"""Percentages and the ``n (pct%)`` cell text of the summary tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_tenth(n: Column | str, denominator: Column | str) -> Column:
    """``n / denominator * 100`` rounded to the nearer tenth, ties to even.

    The share is computed in doubles and compared with its two neighbouring
    tenths; the closer one wins and an exact tie goes to the even tenth.  This
    is not Spark's ``round`` (half up) nor ``bround`` (half even on the decimal
    expansion): ``1/16`` gives 6.2 and ``3/2000`` gives 0.1.  Null when the
    denominator is 0 or null.
    """
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    p = F.try_divide(n.cast("double"), F.when(d != 0, d.cast("double"))) * F.lit(100.0)
    lo = F.floor(p * 10).cast("double")
    hi = F.ceil(p * 10).cast("double")
    below = p - lo / 10.0
    above = hi / 10.0 - p
    pick_lo = (below < above) | ((below == above) & (F.pmod(lo, F.lit(2.0)) == 0))
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(pick_lo, lo).otherwise(hi) / 10.0
    )


def percent_text(pct: Column | str) -> Column:
    """Percentage text: one decimal, '100' for exactly 100, 'NA' for null."""
    pct = F.col(pct) if isinstance(pct, str) else pct
    return (
        F.when(pct.isNull(), F.lit("NA"))
        .when(pct == 100.0, F.lit("100"))
        .otherwise(F.format_string("%.1f", pct))
    )


def format_cell(n: Column | str, pct: Column | str) -> Column:
    """Cell text: n right-aligned in 2 characters, then '(p%)' in 8.

    Padding never truncates, so wide counts simply push the cell wider.
    """
    n = F.col(n) if isinstance(n, str) else n
    bracket = F.concat(F.lit("("), percent_text(pct), F.lit("%)"))
    return F.format_string("%2d%8s", n.cast("long"), bracket)
