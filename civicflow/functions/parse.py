"""Safe parsing of landed text into typed values.

Every parser returns NULL for text it does not accept instead of failing,
and checks the shape of the text before casting, so that Spark's lenient
casts (``2024`` as a timestamp, ``1d`` as a double) do not leak through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by T or a space and HH:mm:ss with an
# optional fraction.  The cast then rejects dates and clock times that do
# not exist (Feb 30, 24:00).
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
INTEGER_SHAPE = r"^-?[0-9]+\z"
DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
DAY_MONTH_YEAR_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """ISO-like timestamp text -> timestamp (session time zone, UTC in jobs)."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), F.regexp_replace(c, "T", " ").try_cast("timestamp"))


def parse_long(c, shape: str = INTEGER_SHAPE) -> Column:
    """Integer text (digits, optional leading minus, within 64 bits) -> bigint."""
    c = _col(c)
    return F.when(c.rlike(shape), c.try_cast("bigint"))


def parse_double(c) -> Column:
    """Decimal text (optional minus, digits, fraction, exponent) -> double."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))


def parse_day_month_year(c) -> Column:
    """``d/m/yyyy`` text (one- or two-digit day and month) -> midnight timestamp.

    Dates that do not exist, such as 31/02/2024, give NULL.
    """
    c = _col(c)
    return F.when(
        c.rlike(DAY_MONTH_YEAR_SHAPE),
        F.try_to_timestamp(c, F.lit("d/M/yyyy")),
    )
