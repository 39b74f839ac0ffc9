"""Video, category and channel popularity reports built on the warehouse star schema.

A video has one fact row per title and region, and its counts are worldwide totals. To avoid double
counting, every report takes each video's maximum counts within the reporting group before summing.
Each report expects the output of `named_facts`, joined to the dimensions it references.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.dates import month_start
from trendstar.functions.measures import (
    non_negative_max_counts,
    max_counts,
    row_count,
    totals,
)
from trendstar.operators.joins import lookup_join
from trendstar.operators.ranking import get_top_n_per_group, with_running_totals
from trendstar.schemas import COUNT_COLUMNS
from trendstar.storage import materialize

INTEREST_COLUMNS = ("views", "likes", "dislikes")
VOTE_COLUMNS = ("likes", "dislikes")


def named_facts(facts: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Denormalize the facts with each dimension's first attribute (video_id, region, etc.).

    Fact rows with an unmatched key or a null attribute are dropped.
    """
    denormalized = facts
    for dimension in dimensions:
        join_key, attribute = dimension.columns[:2]
        lookup = dimension.select(join_key, attribute).filter(
            f"{attribute} IS NOT NULL"
        )
        denormalized = lookup_join(denormalized, lookup, [join_key], keys_from=facts)
    return denormalized


def top_videos(facts: DataFrame, video_dim: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top videos by the peak value of each interest metric, with their first title."""
    by_metric = (
        facts.groupBy("video_id")
        .agg(*max_counts(*INTEREST_COLUMNS))
        .unpivot("video_id", list(INTEREST_COLUMNS), "metric", "peak")
    )
    ranked = get_top_n_per_group(
        by_metric, ["metric"], [F.desc("peak"), "video_id"], top_n
    )
    # The broadcast side has at most `top_n` rows per metric.
    return (
        video_dim.join(F.broadcast(ranked), "video_id")
        .groupBy("metric", "place", "video_id", "peak")
        .agg(F.min_by("video_title", "video_key").alias("video_title"))
        .select("metric", "place", "video_id", "video_title", "peak")
    )


def compute_category_interest(facts: DataFrame) -> DataFrame:
    """Count the videos in each category and sum their peak counts."""
    return _aggregate_video_totals(facts, ["category_title"], COUNT_COLUMNS)


def get_top_channels(facts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each region's top channels by the summed peak views of their videos."""
    channels = _aggregate_video_totals(
        facts, ["region", "channel_title"], INTEREST_COLUMNS
    )
    ranked = get_top_n_per_group(
        channels, ["region"], [F.desc("views"), "channel_title"], top_n
    )
    return ranked.select(
        "region", "place", "channel_title", "videos", *INTEREST_COLUMNS
    )


def compute_like_ratio(facts: DataFrame) -> DataFrame:
    """Compute likes as a share of votes per region and category; null if there are no votes."""
    return (
        facts.groupBy("region", "category_title", "video_id")
        .agg(*non_negative_max_counts(*VOTE_COLUMNS))
        .groupBy("region", "category_title")
        .agg(*totals(*VOTE_COLUMNS))
        .withColumn("like_share", F.expr("try_divide(likes, double(likes) + dislikes)"))
    )


def get_most_disputed_videos(
    facts: DataFrame, top_n: int = 10, min_votes: int = 1000
) -> DataFrame:
    """Return each category's top videos by dislike share, requiring at least `min_votes` votes."""
    votes = F.expr("double(likes) + dislikes")
    videos = (
        facts.groupBy("category_title", "video_id")
        .agg(*non_negative_max_counts(*VOTE_COLUMNS))
        .filter(votes >= min_votes)
        .withColumn("dislike_share", F.try_divide("dislikes", votes))
    )
    ranked = get_top_n_per_group(
        videos, ["category_title"], [F.desc("dislike_share"), "video_id"], top_n
    )
    return ranked.select(
        "category_title", "place", "video_id", *VOTE_COLUMNS, "dislike_share"
    )


def build_interest_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of video counts and interest metrics by region, category and publish month.

    Rolled-up columns are null and flagged in the `level` bitmask (4, 2 and 1 respectively).
    Videos are deduplicated within each cell, so a subtotal can be less than the sum of its cells.
    """
    cube_columns = ("region", "category_title", "publish_month")
    grouping_sets = [
        [*subset, "video_id"]
        for size in range(4)
        for subset in combinations(cube_columns, size)
    ]
    return (
        facts.withColumn("publish_month", month_start("publish_time"))
        .groupingSets(grouping_sets, "video_id", *cube_columns)
        .agg(F.grouping_id().cast("int").alias("level"), *max_counts(*INTEREST_COLUMNS))
        .groupBy("level", *cube_columns)
        .agg(row_count("videos"), *totals(*INTEREST_COLUMNS))
    )


def compute_trending_span(facts: DataFrame) -> DataFrame:
    """Compute the trending span and days from publishing to trending, per region and video."""
    start = F.min("start_trending_date")
    end = F.max("end_trending_date")
    return facts.groupBy("region", "video_id").agg(
        start.alias("start_trending_date"),
        end.alias("end_trending_date"),
        F.datediff(end, start).alias("span_days"),
        F.datediff(start, F.min("publish_time")).alias("wait_days"),
    )


def rank_by_views(facts: DataFrame) -> DataFrame:
    """Rank videos by peak views, adding their percentile and cumulative share of all views.

    Tied videos share the same statistics, so these are computed once per distinct view count.
    """
    videos = materialize(
        facts.groupBy("video_id").agg(*non_negative_max_counts("views"))
    )
    view_histogram = (
        videos.groupBy("views")
        .agg(row_count("tied"))
        .withColumn("viewed", F.expr("CAST(views AS decimal(19, 0)) * tied"))
    )
    rank_stats = with_running_totals(
        view_histogram, [F.desc("views")], ["tied", "viewed"]
    ).selectExpr(
        "views",
        "bigint(running_tied - tied + 1) AS view_rank",
        "double(total_tied - running_tied + tied) / double(total_tied) AS percentile",
        "try_divide(double(running_viewed), double(total_viewed)) AS cumulative_share",
    )
    return lookup_join(videos, rank_stats, ["views"]).select(
        "video_id", *rank_stats.columns
    )


def _aggregate_video_totals(
    facts: DataFrame, group_columns: list[str], count_columns: tuple[str, ...]
) -> DataFrame:
    videos = facts.groupBy(*group_columns, "video_id").agg(*max_counts(*count_columns))
    return videos.groupBy(*group_columns).agg(
        row_count("videos"), *totals(*count_columns)
    )
