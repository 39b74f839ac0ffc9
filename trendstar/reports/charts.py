"""Reports on video movement in each region's daily trending chart, built from the cleaned table.

Rows are first deduplicated to one per listing. A window partition for one video in one region, or
for one region's daily totals, then has at most one row per calendar day regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendstar.functions.dates import week_start
from trendstar.functions.measures import max_counts, row_count
from trendstar.operators.ranking import with_group_row_number
from trendstar.schemas import COUNT_COLUMNS, LISTING_KEY

GAIN_COLUMNS = dict(
    zip(("view_gain", "like_gain", "dislike_gain", "comment_gain"), COUNT_COLUMNS)
)


def listings(cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per region, video and day, taking each count's maximum independently."""
    return cleaned_df.groupBy(*LISTING_KEY).agg(*max_counts(*COUNT_COLUMNS))


def compute_daily_ranks(cleaned_df: DataFrame) -> DataFrame:
    """Rank listings by views within each region and day, and compute the day-over-day change."""
    views_df = listings(cleaned_df).select(*LISTING_KEY, "views")
    ranked_df = with_group_row_number(
        views_df, ["region", "trending_date"], [F.desc("views"), "video_id"]
    )
    days_since = F.datediff(
        "trending_date", F.lag("trending_date").over(_video_history_window())
    )
    prev_rank = F.when(days_since == 1, F.lag("position").over(_video_history_window()))
    return ranked_df.withColumn("previous_place", prev_rank).selectExpr(
        "region",
        "trending_date",
        "video_id",
        "views",
        "position AS place",
        "previous_place",
        "previous_place - position AS places_gained",
    )


def compute_count_gains(cleaned_df: DataFrame) -> DataFrame:
    """Compute count deltas since the video's previous listing in the region, and flag decreases."""
    history_window = _video_history_window()
    gains = [
        (F.col(metric) - F.lag(metric).over(history_window)).alias(name)
        for name, metric in GAIN_COLUMNS.items()
    ]
    days_since = F.datediff(
        "trending_date", F.lag("trending_date").over(history_window)
    )
    return (
        listings(cleaned_df)
        .select(*LISTING_KEY, days_since.alias("days_since"), *gains)
        .withColumn("views_per_day", F.expr("view_gain / days_since"))
        .withColumn("went_back", F.least(*GAIN_COLUMNS, F.lit(0)) < 0)
    )


def find_streaks(cleaned_df: DataFrame) -> DataFrame:
    """Find each video's streaks of consecutive trending days per region, and the gaps between them."""
    history_window = _video_history_window()
    gap_days = (
        F.datediff("trending_date", F.lag("trending_date").over(history_window)) - 1
    )
    return (
        listings(cleaned_df)
        .withColumn("days_away", F.nullifzero(gap_days))
        .withColumn(
            "streak", (F.count("days_away").over(history_window) + 1).cast("int")
        )
        .groupBy("region", "video_id", "streak")
        .agg(
            F.min("trending_date").alias("start_date"),
            F.max("trending_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.max("views").alias("peak_views"),
            F.max("days_away").alias("days_away"),
        )
    )


def compute_turnover(cleaned_df: DataFrame) -> DataFrame:
    """Count retained, exited, new and returning videos relative to the region's previous chart."""
    region_window = Window.partitionBy("region").orderBy("trending_date")
    # last_seen cannot be later than the previous chart's date, so only its maximum can match.
    on_prev_chart = F.col("latest.last_seen") == F.lag("trending_date").over(
        region_window
    )
    return (
        listings(cleaned_df)
        .withColumn("last_seen", F.lag("trending_date").over(_video_history_window()))
        .groupBy("region", "trending_date", "last_seen")
        .agg(row_count("videos"))
        .groupBy("region", "trending_date")
        .agg(
            F.sum("videos").alias("listed"),
            F.expr("sum(if(last_seen IS NULL, videos, 0)) AS debuts"),
            F.max(F.struct("last_seen", "videos")).alias("latest"),
        )
        .withColumns(
            {
                "stayed": F.when(on_prev_chart, F.col("latest.videos")).otherwise(0),
                "listed_before": F.lag("listed", default=0).over(region_window),
            }
        )
        .selectExpr(
            "region",
            "trending_date",
            "listed",
            "stayed",
            "listed_before - stayed AS exited",
            "debuts",
            "listed - stayed - debuts AS returned",
        )
    )


def compute_cohort_retention(cleaned_df: DataFrame) -> DataFrame:
    """Compute retention by days since first trending for each region's weekly video cohorts."""
    cohort_window = Window.partitionBy("region", "cohort_week")
    return (
        listings(cleaned_df)
        .withColumn("debut", F.min("trending_date").over(_video_history_window()))
        .groupBy(
            "region",
            week_start("debut").alias("cohort_week"),
            F.datediff("trending_date", "debut").alias("age_days"),
        )
        .agg(row_count("listed_videos"))
        # The whole cohort is listed at age 0, so the maximum is the cohort size.
        .withColumn("cohort_videos", F.max("listed_videos").over(cohort_window))
        .withColumn("retention", F.expr("listed_videos / cohort_videos"))
        .select(
            "region",
            "cohort_week",
            "age_days",
            "cohort_videos",
            "listed_videos",
            "retention",
        )
    )


def compute_views_at_age(
    cleaned_df: DataFrame, ages: Sequence[int] = (1, 3, 7, 14)
) -> DataFrame:
    """Return each video's latest views and likes as of each age, in days since first published."""
    is_within_cutoff = F.expr("trending_date <= date_add(published, age_days)")
    latest_snapshot = F.max(
        F.when(is_within_cutoff, F.struct("trending_date", "views", "likes"))
    )
    return (
        cleaned_df.groupBy("video_id", "trending_date")
        .agg(*max_counts("views", "likes"), F.min("publish_time").alias("published"))
        .withColumn(
            "published", F.min("published").over(Window.partitionBy("video_id"))
        )
        .withColumn("age_days", F.explode(F.lit(list(ages))))
        .groupBy("video_id", "age_days")
        .agg(latest_snapshot.alias("seen"))
        .selectExpr(
            "video_id",
            "age_days",
            "seen.trending_date AS observed_on",
            "seen.views",
            "seen.likes",
        )
    )


def _video_history_window() -> WindowSpec:
    return Window.partitionBy("region", "video_id").orderBy("trending_date")
