"""Usage metrics for individual tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.cells import int64, trending_day
from trendstar.functions.dates import week_start
from trendstar.functions.measures import row_count, totals
from trendstar.functions.text import tags_in
from trendstar.operators.joins import lookup_join
from trendstar.operators.ranking import get_top_n_per_group
from trendstar.storage import materialize

ENGAGEMENT_COLUMNS = ("views", "likes", "dislikes")
NUM_HASH_BUCKETS = 2**16


def video_tags(records_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per distinct combination of video, any `group_cols`, and tag."""
    raw_tags_df = (
        records_df.filter("video_id <> ''")
        .select("video_id", *group_cols, "tags")
        .distinct()
    )
    return raw_tags_df.select(
        "video_id", *group_cols, F.explode(tags_in(F.col("tags"))).alias("tag")
    ).distinct()


def aggregate_tag_engagement(records_df: DataFrame) -> DataFrame:
    """Count each tag's videos and sum their peak metrics, treating unparseable values as 0."""
    peak_exprs = (
        F.zeroifnull(F.max(int64(F.col(metric)))).alias(metric)
        for metric in ENGAGEMENT_COLUMNS
    )
    videos_df = materialize(records_df.groupBy("video_id").agg(*peak_exprs))
    return (
        lookup_join(
            video_tags(records_df), videos_df, ["video_id"], keys_from=records_df
        )
        .groupBy("tag")
        .agg(row_count("videos"), *totals(*ENGAGEMENT_COLUMNS))
    )


def find_rising_tags(records_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's `top_n` tags by week-over-week increase in video count."""
    dated_df = records_df.withColumn("day", trending_day(F.col("trending_date")))
    prev_week_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_gain = F.expr("videos - previous_videos")
    rising_df = (
        video_tags(dated_df.withColumn("week_start", week_start("day")), "week_start")
        .filter("week_start IS NOT NULL")
        .groupBy("week_start", "tag")
        .agg(row_count("videos"))
        .withColumn(
            "previous_videos", F.zeroifnull(F.sum("videos").over(prev_week_window))
        )
        .filter(weekly_gain > 0)
    )
    top_tags_df = get_top_n_per_group(
        rising_df, ["week_start"], [weekly_gain.desc(), "tag"], top_n
    )
    return top_tags_df.select("week_start", "place", "tag", "videos", "previous_videos")


def find_frequent_tags(records_df: DataFrame, min_fraction: float = 0.004) -> DataFrame:
    """Return tags on at least `min_fraction` of the records, without a counter for every tag.

    The first pass counts tags into a fixed number of hash buckets. A bucket's count is an upper
    bound for each of its tags, so the second pass only counts tags in the few buckets that meet
    the threshold. The resulting counts are exact.
    """
    min_count = min_fraction * records_df.count()
    tags_df = records_df.select(F.explode(tags_in(F.col("tags"))).alias("tag"))
    hashed_df = tags_df.withColumn(
        "counter", F.pmod(F.xxhash64("tag"), NUM_HASH_BUCKETS)
    )
    frequent_buckets_df = (
        hashed_df.groupBy("counter").count().filter(F.col("count") >= min_count)
    )
    return (
        hashed_df.join(F.broadcast(frequent_buckets_df), "counter", "left_semi")
        .groupBy("tag")
        .agg(row_count("estimated_rows"))
        .filter(F.col("estimated_rows") >= min_count)
    )
