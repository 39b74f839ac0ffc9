"""Queries that fit the models on a dataset and return their results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendstar.models import content, forecast, next_regions, outlook, segments, topics
from trendstar.sources.dataset import cleaned_videos, read_raw_records

# Default cutoff for each model type: the first date held out from training.
TEXT_CUTOFF = date(2024, 5, 25)
DEBUT_CUTOFF = date(2024, 2, 15)
FORECAST_CUTOFF = date(2024, 3, 18)


def predict_category(
    spark: SparkSession, data_dir: str, cutoff: date = TEXT_CUTOFF
) -> DataFrame:
    """Predict a category from words and tags for each video that is new or lacks a valid one."""
    return content.predict_categories(read_raw_records(spark, data_dir), cutoff)


def predict_long_run(
    spark: SparkSession, data_dir: str, cutoff: date = DEBUT_CUTOFF
) -> DataFrame:
    """Predict the probability that a video debuting in a region trends there for 7 days or more."""
    return outlook.long_run_odds(cleaned_videos(spark, data_dir), cutoff)


def predict_peak_views(
    spark: SparkSession, data_dir: str, cutoff: date = DEBUT_CUTOFF
) -> DataFrame:
    """Predict a video's peak views while trending from its first trending day."""
    return outlook.peak_views_outlook(cleaned_videos(spark, data_dir), cutoff)


def forecast_category_debuts(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast the daily number of newly trending videos per category for the next 14 days."""
    return forecast.debut_forecast(cleaned_videos(spark, data_dir), cutoff)


def recommend_next_regions(
    spark: SparkSession, data_dir: str, cutoff: date = DEBUT_CUTOFF
) -> DataFrame:
    """Return the three regions where each newly trending video is most likely to trend next."""
    return next_regions.next_regions(cleaned_videos(spark, data_dir), cutoff)


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by like, dislike and comment rates."""
    return segments.cluster_channels(cleaned_videos(spark, data_dir))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's distribution over the topics found in titles and descriptions."""
    return topics.compute_topic_distributions(read_raw_records(spark, data_dir))


def topic_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's views and how concentrated it is in its main category."""
    return topics.compute_topic_interest(description_topics(spark, data_dir))
