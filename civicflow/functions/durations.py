"""Time spans between timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from start to end, as bigint.

    Exact integer division of microseconds; a negative span truncates
    toward zero.
    """
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.call_function("div", diff, F.lit(MICROS_PER_DAY))


def elapsed_hours(start, end) -> Column:
    """Elapsed hours from start to end as a double."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return diff / F.lit(float(MICROS_PER_HOUR))


def calendar_days(start, end) -> Column:
    """Calendar days between the UTC dates of two timestamps."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_start(c) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")
