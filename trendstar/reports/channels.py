"""Reports on channel activity, concentration and aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count
from trendstar.operators.components import connected_components
from trendstar.operators.joins import lookup_join
from trendstar.schemas import LISTING_KEY
from trendstar.storage import materialize


def compute_concentration(cleaned_df: DataFrame) -> DataFrame:
    """Compute channel concentration metrics for the listings in each region and category.

    Channels with equal weight (listing count) are aggregated before sorting. The distinct weights
    sum to at most the total listings, so n listings leave at most sqrt(2n) rows for the window.
    """
    group_keys = ["region", "category_title"]
    group_window = Window.partitionBy(*group_keys)
    tier_listings = F.expr("weight * tied")
    preceding_listings = (
        F.sum(tier_listings).over(group_window.orderBy(F.desc("weight")))
        - tier_listings
    )
    channels_for_half_sql = "(total - 2 * heavier + 2 * weight - 1) div (2 * weight)"
    return (
        cleaned_df.select(*group_keys, "channel_title", "video_id", "trending_date")
        .distinct()
        .groupBy(*group_keys, "channel_title")
        .agg(row_count("weight"))
        .groupBy(*group_keys, "weight")
        .agg(row_count("tied"), F.min("channel_title").alias("first_title"))
        .withColumns(
            {
                "heavier": preceding_listings,
                "total": F.sum(tier_listings).over(group_window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("tied").alias("channels"),
            F.max_by("first_title", "weight").alias("top_channel"),
            F.expr("max(weight / total) AS top_share"),
            F.expr("sum(tied * pow(weight / total, 2)) AS hhi"),
            F.expr(
                f"sum(greatest(0, least(tied, {channels_for_half_sql}))) AS channels_for_half"
            ),
        )
    )


def compute_rolling_activity(cleaned_df: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute exact rolling distinct counts of videos, regions and listings per channel.

    Each window covers the `window_days` ending on one of the channel's trending dates. To avoid
    copying rows into every overlapping window, each observation emits +1 on its date and -1 when
    it expires or is superseded. A running sum of these deltas gives the counts.
    """
    # Each observation has either a video_id or a region; the other is null.
    observation_keys = ["channel_title", "video_id", "region"]
    next_observation_date = F.lead("trending_date").over(
        Window.partitionBy(*observation_keys).orderBy("trending_date")
    )
    # Listings are counted on the region observations and are never superseded.
    deltas = F.expr(f"""stack(3,
            trending_date, true, 1, listings,
            least(next_sighting, date_add(trending_date, {window_days})), false, -1, 0L,
            date_add(trending_date, {window_days}), false, 0, -listings
        ) AS (day, is_listed, change, listings_change)""")
    daily_deltas = {
        f"videos_{window_days}d": "sum(if(region IS NULL, change, 0))",
        f"regions_{window_days}d": "sum(if(region IS NULL, 0, change))",
        f"listings_{window_days}d": "sum(if(region IS NULL, 0, listings_change))",
    }
    cumulative_window = Window.partitionBy("channel_title").orderBy("trending_date")
    grouping_sets = [
        ["channel_title", column, "trending_date"] for column in ("video_id", "region")
    ]
    return (
        cleaned_df.select("channel_title", *LISTING_KEY)
        .distinct()
        .groupingSets(grouping_sets, *observation_keys, "trending_date")
        .agg(row_count("listings"))
        .withColumn("next_sighting", next_observation_date)
        .select("channel_title", "region", deltas)
        .groupBy("channel_title", F.col("day").alias("trending_date"))
        .agg(
            F.some("is_listed").alias("is_listed"),
            *(
                F.expr(delta_sql).alias(name)
                for name, delta_sql in daily_deltas.items()
            ),
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in daily_deltas}
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def find_alias_groups(cleaned_df: DataFrame) -> DataFrame:
    """Group channel titles that are transitively connected by shared videos.

    Each group is labelled with its lexicographically smallest title. A video's channel titles are
    linked only to its smallest one, giving the same connected components as linking every pair.
    """
    video_channels_df = materialize(
        cleaned_df.select("video_id", "channel_title").distinct()
    )
    min_titles_df = materialize(
        video_channels_df.groupBy("video_id")
        .agg(F.min("channel_title").alias("smallest"), row_count("titles"))
        .filter("titles > 1")
    )
    edges_df = lookup_join(video_channels_df, min_titles_df, ["video_id"], "left")
    components_df = connected_components(
        edges_df.selectExpr("channel_title AS a", "smallest AS b")
    )

    # Attribute each video to its smallest channel title so it is counted once per group.
    video_counts_df = edges_df.groupBy("channel_title").agg(
        F.expr("count_if(smallest IS NULL OR smallest = channel_title) AS videos")
    )
    members_df = materialize(
        video_counts_df.join(
            components_df.withColumnRenamed("node", "channel_title"),
            "channel_title",
            "left",
        ).withColumn("component", F.coalesce("component", "channel_title"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("channel_title").alias("group_title"),
        row_count("group_names"),
        F.sum("videos").alias("group_videos"),
    )
    return lookup_join(members_df, groups_df, ["component"]).drop("component", "videos")
