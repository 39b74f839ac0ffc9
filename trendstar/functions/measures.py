"""Aggregations and arithmetic shared by the star schema and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_counts(*count_cols: str) -> list[Column]:
    """Return the maximum of each count column, aliased to its original name."""
    return [F.max(col_name).alias(col_name) for col_name in count_cols]


def non_negative_max_counts(*count_cols: str) -> list[Column]:
    """Like `max_counts`, but clamp a negative maximum (a hidden counter) to 0."""
    return [
        F.greatest(F.max(col_name), F.lit(0)).alias(col_name) for col_name in count_cols
    ]


def totals(*count_cols: str) -> list[Column]:
    """Return the sum of each count column, aliased to its original name."""
    return [F.sum(col_name).alias(col_name) for col_name in count_cols]


def row_count(alias: str) -> Column:
    """Return a row count aggregate with the given alias."""
    return F.count(F.lit(1)).alias(alias)


def quantile_position(size_col: str, numerator: int, denominator: int) -> Column:
    """Compute ceil(size_col * numerator / denominator) with integers to avoid rounding errors."""
    return F.expr(f"(`{size_col}` * {numerator} + {denominator - 1}) div {denominator}")
