"""Tokenization helpers for titles, tags and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pipe-delimited tag, excluding surrounding spaces and double quotes.
TAG_PATTERN = r'[^| "](?:[^|]*[^| "])?'
# Placeholder used in the source data when a video has no tags.
NO_TAGS = "[none]"
# A sequence of Unicode letters, marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
# An HTTP(S) URL, up to the end of its hostname.
URL_PATTERN = r"(?i)https?://([a-z0-9.-]+)"


def tags_in(cell: Column) -> Column:
    """Extract the distinct lowercase tags from a raw tags column."""
    tags = F.regexp_extract_all(F.lower(cell), F.lit(TAG_PATTERN), 0)
    return F.array_distinct(F.array_remove(tags, NO_TAGS))


def words_in(cell: Column) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(cell), F.lit(WORD_PATTERN), 0)


def hosts_in(cell: Column) -> Column:
    """Extract the hostname of every URL in the text, without normalizing it."""
    return F.regexp_extract_all(cell, F.lit(URL_PATTERN), 1)


def plain_host(host: Column) -> Column:
    """Normalize a hostname: lowercase it, then strip trailing dots and one leading `www.`."""
    return F.regexp_replace(F.rtrim(F.lower(host), F.lit(".")), r"\Awww\.", "")
