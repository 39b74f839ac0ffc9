"""Date helpers. They avoid timestamp conversions, so results do not depend on the time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: Column | str) -> Column:
    """Format a date as a yyyyMMdd string."""
    numeric_key = (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    )
    return F.lpad(numeric_key.cast("string"), 8, "0")


def parse_date_key(key: Column) -> Column:
    """Parse a yyyyMMdd string as a date. Return null for invalid dates, including year 0000."""
    parts = (
        F.substring(key, start, length) for start, length in ((1, 4), (5, 2), (7, 2))
    )
    return F.when(
        key.rlike(r"\A(?!0000)[0-9]{8}\z"), F.concat_ws("-", *parts).try_cast("date")
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date_col, "month")
