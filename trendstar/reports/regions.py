"""Reports on how videos spread across regions, built on the cleaned table.

Regions are countries, so a video's region array stays small regardless of its row count.
Videos with the same regional pattern are pre-aggregated before regions are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count


def compute_region_spread(cleaned: DataFrame) -> DataFrame:
    """Return each video's origin region and the order in which it reached other regions."""
    return build_region_sequences(cleaned).selectExpr(
        "video_id",
        "stops[0].region AS origin_region",
        "array_join(stops.region, '>') AS route",
        "size(stops) AS regions",
        "stops[0].debut AS first_date",
        "datediff(element_at(stops, -1).debut, stops[0].debut) AS spread_days",
    )


def overlap(cleaned: DataFrame) -> DataFrame:
    """Compute the shared video count and Jaccard similarity for each pair of regions."""
    region_set_counts = (
        build_region_sequences(cleaned)
        .groupBy(F.sort_array("stops.region").alias("regions"))
        .agg(row_count("videos"))
    )
    # Add a zero-count row containing all regions so that pairs with no shared videos still appear.
    all_regions = (
        cleaned.select("region")
        .distinct()
        .agg(F.collect_list("region").alias("regions"), F.lit(0).alias("videos"))
    )

    def count_region_videos(region_column: str) -> Column:
        return F.max("shared_videos").over(Window.partitionBy(region_column))

    return (
        region_set_counts.union(all_regions)
        .withColumn("region_a", F.explode("regions"))
        .withColumn("region_b", F.explode("regions"))
        .groupBy("region_a", "region_b")
        .agg(F.sum("videos").alias("shared_videos"))
        # A region's maximum overlap is with itself, which equals its total video count.
        .withColumns(
            {
                "videos_a": count_region_videos("region_a"),
                "videos_b": count_region_videos("region_b"),
            }
        )
        .filter("region_a < region_b")
        .withColumn(
            "jaccard", F.expr("shared_videos / (videos_a + videos_b - shared_videos)")
        )
        .select(
            "region_a", "region_b", "videos_a", "videos_b", "shared_videos", "jaccard"
        )
    )


def compute_lead_lag(cleaned: DataFrame) -> DataFrame:
    """Count how often a region leads, ties or lags another on shared videos, with its mean lead."""
    day_offset_sql = "datediff(stop.debut, stops[0].debut)"
    region_offsets_sql = (
        f"transform(stops, stop -> (stop.region, {day_offset_sql} AS day))"
    )
    return (
        build_region_sequences(cleaned)
        .filter("size(stops) > 1")
        .groupBy(F.expr(region_offsets_sql).alias("stops"))
        .agg(row_count("videos"))
        .withColumn("here", F.explode("stops"))
        .withColumn("there", F.explode("stops"))
        .filter("here.region <> there.region")
        .selectExpr(
            "here.region",
            "there.region AS other_region",
            "there.day - here.day AS lead",
            "videos",
        )
        .groupBy("region", "other_region")
        .agg(
            F.expr("sum(if(lead > 0, videos, 0)) AS ahead"),
            F.expr("sum(if(lead = 0, videos, 0)) AS same_day"),
            F.expr("sum(if(lead < 0, videos, 0)) AS behind"),
            F.expr("sum(greatest(lead, 0) * videos) AS days_ahead"),
        )
        .withColumn("mean_lead_days", F.try_divide("days_ahead", "ahead"))
        .drop("days_ahead")
    )


def build_region_sequences(cleaned: DataFrame) -> DataFrame:
    """Collect each video's first trending date per region in `stops`, sorted by date and region."""
    first_trending_dates = cleaned.groupBy("video_id", "region").agg(
        F.min("trending_date").alias("debut")
    )
    region_sequence = F.sort_array(F.collect_list(F.struct("debut", "region")))
    return first_trending_dates.groupBy("video_id").agg(region_sequence.alias("stops"))
