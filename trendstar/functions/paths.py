"""Reversible escaping for strings that Spark cannot use in file or directory names."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.functions.cells import matches_pattern

# Spark reads empty partition values and Hive's null placeholder back as null, so both are escaped
# with a leading underscore. Values that would collide with the escaped forms are escaped too.
NULL_LIKE_PATTERN = "_*(?:__HIVE_DEFAULT_PARTITION__)?"
# Spark's file listing skips names that start with an underscore or a dot, and Hadoop cannot open
# names that contain a colon. These names are percent-encoded and given this prefix.
ESCAPE_PREFIX = "escaped="


def escape_partition_columns(df: DataFrame, partition_by: Collection[str]) -> DataFrame:
    """Escape the values of string partition columns for use in directory names."""
    string_cols = _texts(df, partition_by)
    return df.withColumns(
        {name: escape_partition_value(F.col(name)) for name in string_cols}
    )


def unescape_partition_columns(
    df: DataFrame, partition_by: Collection[str]
) -> DataFrame:
    """Reverse `escape_partition_columns`. Filters on unescaped values still prune partitions."""
    string_cols = _texts(df, partition_by)
    return df.withColumns(
        {name: unescape_partition_value(F.col(name)) for name in string_cols}
    )


def escape_partition_value(value: Column) -> Column:
    is_null_like = ((value == "") | value.startswith("_")) & matches_pattern(
        value, NULL_LIKE_PATTERN
    )
    return F.when(is_null_like, F.concat(F.lit("_"), value)).otherwise(value)


def unescape_partition_value(value: Column) -> Column:
    is_escaped = value.startswith("_") & matches_pattern(value, f"_{NULL_LIKE_PATTERN}")
    return F.when(is_escaped, F.substr(value, F.lit(2))).otherwise(value)


def escape_file_name(name: str) -> str:
    """Escape a file or directory name, if needed, so that Spark can list and open it."""
    is_safe = (
        name and not name.startswith(("_", ".", ESCAPE_PREFIX)) and ":" not in name
    )
    return (
        name
        if is_safe
        else ESCAPE_PREFIX + "".join(quote(c) if c in "%:" else c for c in name)
    )


def unescape_file_name(name: str) -> str:
    """Reverse `escape_file_name`."""
    return (
        unquote(name.removeprefix(ESCAPE_PREFIX))
        if name.startswith(ESCAPE_PREFIX)
        else name
    )


def escape_path(path: Column) -> Column:
    """Escape each segment of a relative path using the same rules as `escape_file_name`."""

    def escape_segment(segment: Column) -> Column:
        escaped = F.replace(
            F.replace(segment, F.lit("%"), F.lit("%25")), F.lit(":"), F.lit("%3A")
        )
        needs_escaping = segment.rlike(rf"\A(?:[_.]|{ESCAPE_PREFIX}|\z)|:")
        return F.when(
            needs_escaping, F.concat(F.lit(ESCAPE_PREFIX), escaped)
        ).otherwise(segment)

    return F.array_join(F.transform(F.split(path, "/"), escape_segment), "/")


def unescape_path(path: Column) -> Column:
    """Reverse `escape_path`."""
    segment_pattern = rf"((?:(?:\A|/){ESCAPE_PREFIX}|\G(?!\A))[^/]*?)"
    unescaped = path
    for escape, character in (("%3A", ":"), ("%25", "%")):
        unescaped = F.regexp_replace(
            unescaped, segment_pattern + escape, f"$1{character}"
        )
    without_prefix = F.regexp_replace(unescaped, rf"(?<![^/]){ESCAPE_PREFIX}", "")
    return F.when(path.contains(ESCAPE_PREFIX), without_prefix).otherwise(path)


def _texts(df: DataFrame, columns: Collection[str]) -> list[str]:
    return [name for name, dtype in df.dtypes if name in columns and dtype == "string"]
