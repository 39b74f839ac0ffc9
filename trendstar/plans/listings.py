"""Deduplicate and upsert listings, and build video title history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count
from trendstar.schemas import CLEANED_SCHEMA, COUNT_COLUMNS, LISTING_KEY

# Deduplication keeps the row that sorts highest on these columns. Together with the listing key
# they cover every column, so the result is always one complete input row.
DEDUPE_ORDER = (
    *COUNT_COLUMNS,
    "title",
    "channel_title",
    "category_title",
    "publish_time",
    "year",
    "month",
)


def _select_preferred_row(*priority_cols: str) -> Column:
    return F.max(F.struct(*priority_cols, *DEDUPE_ORDER)).alias("winner")


def dedupe(cleaned: DataFrame) -> DataFrame:
    """Return each listing's preferred row, with counts of its `copies` and distinct `versions`."""
    return (
        cleaned.groupBy(*CLEANED_SCHEMA.fieldNames())
        .agg(row_count("copies"))
        .groupBy(*LISTING_KEY)
        .agg(
            _select_preferred_row(),
            F.sum("copies").alias("copies"),
            row_count("versions"),
        )
        .select("*", "winner.*")
        .select(*CLEANED_SCHEMA.fieldNames(), "copies", "versions")
    )


def get_latest_listings(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the latest row per listing by `delivered_at`, treating existing rows as oldest.

    Range partitioning gives each task few regions and keeps a video's daily rows together, so the
    output compresses well and can be written without another shuffle.
    """
    return (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .repartitionByRange(*LISTING_KEY)
        .groupBy(*LISTING_KEY)
        .agg(_select_preferred_row("delivered_at"))
        .select(*LISTING_KEY, "winner.*")
        .select(*CLEANED_SCHEMA.fieldNames())
    )


def find_affected_partitions(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the (region, year, month) partitions of each incoming or duplicated listing."""
    months = F.collect_set(F.struct("year", "month"))
    return (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*LISTING_KEY)
        .agg(
            row_count("copies"),
            F.count("delivered_at").alias("new"),
            months.alias("months"),
        )
        .filter("new > 0 OR copies > 1")
        .select("region", F.inline("months"))
    )


def build_title_history(cleaned: DataFrame) -> DataFrame:
    """Build each video's SCD Type 2 title history, with versions valid on [valid_from, valid_to).

    Each day's title comes from its most viewed row, with ties broken by the smallest title.
    Reverting to an earlier title starts a new version; gaps between dates do not.
    """
    most_viewed_title = F.min(F.struct(F.bitwise_not("views"), "title"))["title"]
    video_window = Window.partitionBy("video_id").orderBy("valid_from")
    return (
        cleaned.groupBy("video_id", F.col("trending_date").alias("valid_from"))
        .agg(most_viewed_title.alias("video_title"))
        .withColumn("title_before", F.lag("video_title").over(video_window))
        .filter("video_title IS DISTINCT FROM title_before")
        .select(
            "video_id",
            F.row_number().over(video_window).alias("version"),
            "video_title",
            "valid_from",
            F.lead("valid_from").over(video_window).alias("valid_to"),
        )
    )
