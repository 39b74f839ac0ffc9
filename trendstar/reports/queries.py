"""Queries that run the reports over a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstar.reports import (
    categories,
    channels,
    charts,
    engagement,
    estimates,
    interest,
    links,
    regions,
)
from trendstar.sandbox import Sandbox
from trendstar.schemas import (
    CATEGORY_DIM,
    CHANNEL_DIM,
    DATE_DIM,
    REGION_DIM,
    VIDEO_DIM,
    VIDEO_FACT,
    StarTable,
)
from trendstar.sources.dataset import (
    cleaned_videos,
    read_raw_records,
    read_warehouse_tables,
)


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos by each of views, likes and dislikes."""
    (video_dim,) = read_warehouse_tables(spark, data_dir, VIDEO_DIM)
    return interest.top_videos(_read_denormalized_facts(spark, data_dir), video_dim)


def category_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video views, likes, dislikes and comments by category."""
    return interest.compute_category_interest(
        _read_denormalized_facts(spark, data_dir, CATEGORY_DIM)
    )


def like_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes as a share of votes per region and category."""
    return interest.compute_like_ratio(
        _read_denormalized_facts(spark, data_dir, CATEGORY_DIM, REGION_DIM)
    )


def trending_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's time to trend and trending span per region."""
    return interest.compute_trending_span(
        _read_denormalized_facts(spark, data_dir, REGION_DIM, DATE_DIM)
    )


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top twenty channels by the views of their trending videos."""
    return interest.get_top_channels(
        _read_denormalized_facts(spark, data_dir, REGION_DIM, CHANNEL_DIM)
    )


def interest_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the interest cube by region, category and publish month, over distinct videos."""
    return interest.build_interest_cube(
        _read_denormalized_facts(spark, data_dir, CATEGORY_DIM, REGION_DIM, DATE_DIM)
    )


def most_disputed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten videos by dislike share, subject to a minimum vote count."""
    return interest.get_most_disputed_videos(
        _read_denormalized_facts(spark, data_dir, CATEGORY_DIM)
    )


def video_view_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all videos by views, with their cumulative share of total views."""
    return interest.rank_by_views(_read_denormalized_facts(spark, data_dir))


def daily_chart_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's daily chart by views, with each video's day-over-day rank change."""
    return charts.compute_daily_ranks(cleaned_videos(spark, data_dir))


def daily_count_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counts to deltas between trending days, flagging any decreases."""
    return charts.compute_count_gains(cleaned_videos(spark, data_dir))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive trending days per region and video, revealing re-entries."""
    return charts.find_streaks(cleaned_videos(spark, data_dir))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, retained and exited videos per region and day."""
    return charts.compute_turnover(cleaned_videos(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for weekly cohorts of newly trending videos."""
    return charts.compute_cohort_retention(cleaned_videos(spark, data_dir))


def views_at_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest known views as of 1, 3, 7 and 14 days after publishing."""
    return charts.compute_views_at_age(cleaned_videos(spark, data_dir))


def category_region_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot trending video counts into one row per category and one column per region."""
    return categories.build_region_matrix(cleaned_videos(spark, data_dir))


def days_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from publishing to first trending, by region and category."""
    return categories.compute_days_to_trend(cleaned_videos(spark, data_dir))


def category_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's weekly share of a region's trending listings."""
    return categories.compute_weekly_share(cleaned_videos(spark, data_dir))


def category_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the twenty most characteristic title keywords for each category."""
    return categories.extract_title_keywords(cleaned_videos(spark, data_dir))


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the channel concentration of trending listings per region and category."""
    return channels.compute_concentration(cleaned_videos(spark, data_dir))


def channel_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's distinct videos, regions and listings over a rolling 28-day window."""
    return channels.compute_rolling_activity(cleaned_videos(spark, data_dir))


def channel_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the aliases of renamed channels into connected components linked by shared videos."""
    return channels.find_alias_groups(cleaned_videos(spark, data_dir))


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate likes, dislikes and comments with views in each category."""
    return engagement.compute_correlations(cleaned_videos(spark, data_dir))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with unusually high likes, dislikes or comments per view for their category."""
    return engagement.find_outliers(cleaned_videos(spark, data_dir))


def publish_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each region's videos and views by publish weekday and hour."""
    return engagement.build_publish_hour_profile(read_raw_records(spark, data_dir))


def cross_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's origin region and the order in which it reached other regions."""
    return regions.compute_region_spread(cleaned_videos(spark, data_dir))


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of trending videos for each pair of regions."""
    return regions.overlap(cleaned_videos(spark, data_dir))


def region_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each region leads or lags another on shared videos, and its mean lead."""
    return regions.compute_lead_lag(cleaned_videos(spark, data_dir))


def description_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the web hosts linked from trending video descriptions."""
    return links.aggregate_link_hosts(read_raw_records(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct videos and channels by region and month from stored daily sketches."""
    table = (
        Sandbox(spark, data_dir).table("daily_reach", estimates.reach_table).create()
    )
    table.overwrite(
        estimates.build_daily_reach_sketches(cleaned_videos(spark, data_dir))
    )
    return estimates.estimate_distinct_reach(table.read())


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of views, likes, dislikes and comments for each region."""
    return estimates.estimate_count_quantiles(cleaned_videos(spark, data_dir))


def _read_denormalized_facts(
    spark: SparkSession, data_dir: str, *dimensions: StarTable
) -> DataFrame:
    """Read the fact table, joined to `video_id` and the first attribute of each given dimension."""
    tables = read_warehouse_tables(spark, data_dir, VIDEO_FACT, VIDEO_DIM, *dimensions)
    return interest.named_facts(*tables)
