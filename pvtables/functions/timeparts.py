"""Calendar parts of timestamps, taken in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def after_days(ts: Column | str, date: Column | str, days: int) -> Column:
    """True when ``ts`` is more than ``days`` x 24 hours after ``date`` 00:00 UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    date = F.col(date) if isinstance(date, str) else date
    limit = (F.unix_date(date).cast("long") + F.lit(days)) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(ts) > limit
