"""Column -> Column building blocks.  All are native Spark expressions, so
they stay inside whole-stage code generation."""

from civicflow.functions.parse import parse_double, parse_long, parse_timestamp, parse_day_month_year
from civicflow.functions.text import strip, title_case, fill_missing, is_blank
from civicflow.functions.durations import elapsed_days, elapsed_hours, calendar_days, month_start

__all__ = [
    "parse_double", "parse_long", "parse_timestamp", "parse_day_month_year",
    "strip", "title_case", "fill_missing", "is_blank",
    "elapsed_days", "elapsed_hours", "calendar_days", "month_start",
]
