"""Approximate distinct counts and quantiles of the cleaned table, using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from trendstar.functions.dates import month_start
from trendstar.functions.measures import row_count
from trendstar.schemas import COUNT_COLUMNS, DATE, TEXT, struct_of
from trendstar.sinks.tables import StoredTable

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
REGISTER_BITS = 14
# A KLL sketch of this size is under 200 KB, with a rank error below 0.0004 at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

REACH_COLUMNS = {"videos": "video_id", "channels": "channel_title"}
REACH_SKETCH_SCHEMA = struct_of(
    region=TEXT, trending_date=DATE, **dict.fromkeys(REACH_COLUMNS, BinaryType())
)


def reach_table(spark: SparkSession, name: str, location: str) -> StoredTable:
    """Define the table that stores the output of `build_daily_reach_sketches`.

    It is partitioned by month so that each month can be overwritten independently.
    """
    derived_columns = {"month": "trunc(trending_date, 'month')"}
    return StoredTable(
        spark,
        name,
        location,
        REACH_SKETCH_SCHEMA,
        tuple(derived_columns),
        derived_columns,
    )


def build_daily_reach_sketches(cleaned_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct videos and distinct channels per region and day."""
    # Hash values first, because HLL sketches ignore empty strings.
    sketches = (
        F.hll_sketch_agg(F.xxhash64(column), REGISTER_BITS).alias(name)
        for name, column in REACH_COLUMNS.items()
    )
    return cleaned_df.groupBy("region", "trending_date").agg(*sketches)


def estimate_distinct_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels over a cube of region and month; null marks a total."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in REACH_COLUMNS
    )
    monthly_df = sketches_df.withColumn("trending_month", month_start("trending_date"))
    return monthly_df.cube("region", "trending_month").agg(*estimates)


def estimate_count_quantiles(
    cleaned_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each count per region. Each estimate is a value observed there."""
    sketches = (
        F.kll_sketch_agg_bigint(metric, QUANTILE_SKETCH_SIZE).alias(metric)
        for metric in COUNT_COLUMNS
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.arrays_zip(
        F.lit(list(percentiles)).alias("percent"),
        F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("estimate"),
    )
    return (
        cleaned_df.groupBy("region")
        .agg(row_count("row_count"), *sketches)
        .unpivot(["region", "row_count"], list(COUNT_COLUMNS), "metric", "sketch")
        .select("*", F.inline(estimates))
        .select("region", "metric", "percent", "row_count", "estimate")
    )
