"""Queries that apply a single plan to a dataset without writing the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstar.plans import increments, listings, repair, star
from trendstar.schemas import (
    CATEGORY_DIM,
    CHANNEL_DIM,
    COUNT_COLUMNS,
    DATE_DIM,
    REGION_DIM,
    VIDEO_DIM,
    VIDEO_FACT,
)
from trendstar.sources.dataset import (
    categories,
    cleaned_videos,
    read_raw_records,
    read_warehouse_tables,
)


def repair_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected records by imputing values from other records of the same video and day."""
    return repair.repair_records(
        read_raw_records(spark, data_dir), categories(spark, data_dir)
    )


def dim_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the video dimension: one row per video and title, keyed 1..N in sort order."""
    return star.build_dimension(cleaned_videos(spark, data_dir), VIDEO_DIM)


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel dimension: one row per channel title, keyed 1..N in sort order."""
    return star.build_dimension(cleaned_videos(spark, data_dir), CHANNEL_DIM)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension: one row per category title, keyed 1..N in sort order."""
    return star.build_dimension(cleaned_videos(spark, data_dir), CATEGORY_DIM)


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension: one row per region with data, keyed 1..N in sort order."""
    return star.build_dimension(cleaned_videos(spark, data_dir), REGION_DIM)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: each publish date with its yyyyMMdd key, year, month and day."""
    return star.build_dimension(cleaned_videos(spark, data_dir), DATE_DIM)


def resolve_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each daily row's five dimension keys, producing one row per title of its video."""
    cleaned = cleaned_videos(spark, data_dir)
    keyed = star.resolve_keys(cleaned, star.build_dimensions(cleaned))
    return keyed.select(*VIDEO_FACT.primary_key, "trending_date", *COUNT_COLUMNS)


def fact_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published fact table, where a video's titles share its dates and peak counts."""
    return star.build_star(cleaned_videos(spark, data_dir))[VIDEO_FACT]


def fact_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with separate dates and peak counts for each title of a video."""
    return star.build_star(cleaned_videos(spark, data_dir), by_title=True)[VIDEO_FACT]


def video_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which warehouse video keys a full rebuild would keep, renumber, add or remove."""
    (existing_df,) = read_warehouse_tables(spark, data_dir, VIDEO_DIM)
    return increments.detect_key_drift(existing_df, dim_video(spark, data_dir))


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's SCD Type 2 title history for point-in-time lookups."""
    return listings.build_title_history(cleaned_videos(spark, data_dir))
