"""Category comparison reports built from the cleaned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.dates import week_start
from trendstar.functions.measures import quantile_position, row_count
from trendstar.functions.text import words_in
from trendstar.operators.ranking import get_top_n_per_group

# Regions with daily deliveries.
MAIN_REGIONS = ("CA", "DE", "FR", "GB", "IN", "JP", "KR", "MX", "RU", "US")


def build_region_matrix(
    cleaned_df: DataFrame, regions: Sequence[str] = MAIN_REGIONS
) -> DataFrame:
    """Count distinct videos per category for each of `regions` and across all regions in the data."""
    region_columns = {f"videos_{region.lower()}": region for region in regions}
    region_flags = (
        F.some(F.col("region") == region).alias(name)
        for name, region in region_columns.items()
    )
    return (
        cleaned_df.groupBy("category_title", "video_id")
        .agg(*region_flags)
        .groupBy("category_title")
        .agg(
            *(F.count_if(name).alias(name) for name in region_columns),
            row_count("videos_all"),
        )
    )


def compute_days_to_trend(cleaned_df: DataFrame) -> DataFrame:
    """Compute the mean, median, p90 and maximum days from publishing to first trending.

    Exact percentiles are computed from a histogram, which has at most one row per calendar day.
    """
    group_keys = ["region", "category_title"]
    group_window = Window.partitionBy(*group_keys)

    def days_at_quantile(numerator: int, denominator: int) -> Column:
        reaches_quantile = F.col("so_far") >= quantile_position(
            "in_all", numerator, denominator
        )
        return F.min(F.when(reaches_quantile, F.col("wait")))

    return (
        cleaned_df.groupBy(*group_keys, "video_id")
        .agg(F.datediff(F.min("trending_date"), F.min("publish_time")).alias("wait"))
        .groupBy(*group_keys, "wait")
        .agg(row_count("waiting"))
        .withColumn("so_far", F.sum("waiting").over(group_window.orderBy("wait")))
        .withColumn("in_all", F.sum("waiting").over(group_window))
        .groupBy(*group_keys)
        .agg(
            F.sum("waiting").alias("videos"),
            F.expr("sum(wait * waiting) / sum(waiting) AS mean_days"),
            days_at_quantile(1, 2).alias("median_days"),
            days_at_quantile(9, 10).alias("p90_days"),
            F.max("wait").alias("max_days"),
        )
    )


def compute_weekly_share(cleaned_df: DataFrame) -> DataFrame:
    """Compute each category's weekly share of a region's listings, and its previous week's share.

    The previous share is 0 if only the category had no listings that week, and null if the whole
    region had none.
    """
    week_window = Window.partitionBy("region", "week_start")
    prev_week_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    prev_region_total = F.sum("listings").over(prev_week_window.partitionBy("region"))
    prev_category_total = F.sum("listings").over(
        prev_week_window.partitionBy("region", "category_title")
    )
    return (
        cleaned_df.select("region", "category_title", "video_id", "trending_date")
        .distinct()
        .groupBy(
            "region", week_start("trending_date").alias("week_start"), "category_title"
        )
        .agg(row_count("listings"))
        .withColumn("region_then", prev_region_total)
        .withColumn("share", F.col("listings") / F.sum("listings").over(week_window))
        .withColumn(
            "previous_share", F.zeroifnull(prev_category_total) / F.col("region_then")
        )
        .drop("region_then")
    )


def extract_title_keywords(cleaned_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each category's top title keywords: words frequent in it and rare elsewhere."""
    category_grouping = ["word", "video_id", "category_title"]
    overall_grouping = ["word", "video_id"]
    all_videos = F.max("videos").over(Window.partitionBy("word"))
    scored_df = (
        cleaned_df.select("category_title", "video_id", "title")
        .distinct()
        .withColumn("word", F.explode(words_in(F.col("title"))))
        .groupingSets([category_grouping, overall_grouping], *category_grouping)
        .agg(F.grouping("category_title").alias("is_total"))
        .groupBy("word", "category_title", "is_total")
        .agg(row_count("videos"))
        .withColumn("all_videos", all_videos)
        .filter("is_total = 0")
        .withColumn("score", F.expr("double(videos) * videos / all_videos"))
    )
    top_keywords_df = get_top_n_per_group(
        scored_df, ["category_title"], [F.desc("score"), "word"], top_n
    )
    return top_keywords_df.select(
        "category_title", "place", "word", "videos", "all_videos", "score"
    )
