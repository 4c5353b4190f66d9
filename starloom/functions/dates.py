"""Calendar expressions. All operate on dates, so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, lit, month, to_date, trunc, year


def month_start(column: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(to_date(column), "month")


def month_key(column: str) -> Column:
    """Return the monthly partition value: the month's first day as a string, or 'undated'."""
    return coalesce(month_start(column).cast("string"), lit("undated"))


def calendar_days_between(start: str, end: str) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:00 to 01:00 the next day is one day."""
    return datediff(to_date(end), to_date(start))


def calendar_months_between(start: str, end: str) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)
