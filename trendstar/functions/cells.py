"""Strict parsers for raw string columns.

Parsers return null for malformed values and never raise. Results do not depend on the
session's time zone, ANSI mode or date parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for the accepted input formats.
INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
YEAR_DAY_MONTH = r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_MINUTE = r"T[0-9]{2}:[0-9]{2}"
ISO_SECOND = r":[0-9]{2}(?:\.[0-9]+)?"
ISO_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def matches_pattern(cell: Column, pattern: str) -> Column:
    """Return whether the entire value matches the regex pattern."""
    return cell.rlike(rf"\A(?:{pattern})\z")


def text(cell: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(cell != "", cell)


def trimmed_text(cell: Column) -> Column:
    """Convert empty strings to null, then trim spaces. Tabs and line breaks are preserved."""
    return F.trim(text(cell))


def int64(cell: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign and surrounding spaces."""
    return F.when(matches_pattern(cell, INTEGER_PATTERN), cell.try_cast("bigint"))


def int32(cell: Column) -> Column:
    """Parse a 32-bit integer in the same format as `int64`."""
    return F.when(matches_pattern(cell, INTEGER_PATTERN), cell.try_cast("int"))


def iso_date(cell: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return F.when(matches_pattern(cell, ISO_DATE), cell.try_cast("date"))


def trending_day(cell: Column) -> Column:
    """Parse a valid date in yy.dd.MM format (day before month), interpreting the year as 20yy."""
    year, day, month = (F.substring(cell, start, 2) for start in (1, 4, 7))
    iso_string = F.concat_ws("-", F.concat(F.lit("20"), year), month, day)
    return F.when(matches_pattern(cell, YEAR_DAY_MONTH), iso_string.try_cast("date"))


def utc_instant(cell: Column) -> Column:
    """Parse ISO 8601 to a TIMESTAMP_NTZ in UTC. The zone defaults to UTC and the time to midnight."""
    minute_pattern = ISO_DATE + ISO_MINUTE
    normalized = (
        F.when(matches_pattern(cell, minute_pattern + ISO_SECOND + ISO_ZONE), cell)
        .when(
            matches_pattern(cell, minute_pattern + ISO_SECOND),
            F.concat(cell, F.lit("Z")),
        )
        .when(
            matches_pattern(cell, minute_pattern + ISO_ZONE),
            F.regexp_replace(cell, ISO_MINUTE, "$0:00"),
        )
        .when(matches_pattern(cell, minute_pattern), F.concat(cell, F.lit(":00Z")))
        .when(matches_pattern(cell, ISO_DATE), F.concat(cell, F.lit("T00:00:00Z")))
    )
    return to_utc_timestamp_ntz(normalized.try_cast("timestamp_ltz"))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_date(cell: Column) -> Column:
    """Parse an ISO 8601 timestamp and return its UTC date."""
    return utc_instant(cell).cast("date")
