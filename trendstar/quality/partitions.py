"""Partition statistics and overwrite previews for the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count, totals
from trendstar.schemas import CLEANED_PARTITION_COLUMNS, LISTING_KEY


def build_partition_inventory(cleaned_df: DataFrame) -> DataFrame:
    """Return the row count, distinct video count and trending date range of each partition."""
    return cleaned_df.groupBy(*CLEANED_PARTITION_COLUMNS).agg(
        row_count("row_count"),
        F.count_distinct("video_id").alias("videos"),
        F.min("trending_date").alias("first_trending_date"),
        F.max("trending_date").alias("last_trending_date"),
    )


def preview_overwrite(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Report whether writing `new_df` would create, keep or replace each partition, and any data loss.

    The table is partitioned by publish month rather than trending date, so new rows for an old
    video overwrite all stored dates in that partition. `lost_listings` counts the overwritten
    listings that are absent from `new_df`.
    """
    effect = F.expr(
        "CASE WHEN stored_rows = 0 THEN 'create' WHEN new_rows = 0 THEN 'keep' ELSE 'replace' END"
    )
    new_rows_per_listing = F.sum("new_rows").over(Window.partitionBy(*LISTING_KEY))
    return (
        stored_df.selectExpr("*", "1 AS stored_rows", "0 AS new_rows")
        .unionByName(new_df.selectExpr("*", "0 AS stored_rows", "1 AS new_rows"))
        .groupBy(*LISTING_KEY, "year", "month")
        .agg(*totals("stored_rows", "new_rows"))
        .withColumn("is_only_stored", new_rows_per_listing == 0)
        .groupBy(*CLEANED_PARTITION_COLUMNS)
        .agg(
            *totals("stored_rows", "new_rows"),
            F.count_if("is_only_stored").alias("only_stored"),
        )
        .withColumn("effect", effect)
        .withColumn("lost_listings", F.expr("if(effect = 'replace', only_stored, 0)"))
        .drop("only_stored")
    )
