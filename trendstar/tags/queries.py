"""Queries that analyse the tags in a dataset's raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstar.sources.dataset import read_raw_records
from trendstar.tags import network, usage


def tag_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video count and total views, likes and dislikes for each tag."""
    return usage.aggregate_tag_engagement(read_raw_records(spark, data_dir))


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest rising tags for each week."""
    return usage.find_rising_tags(read_raw_records(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags on at least 0.4% of raw records, prefiltered with a fixed set of hash buckets."""
    return usage.find_frequent_tags(read_raw_records(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur on at least three videos, with their lift."""
    return network.tag_pairs(read_raw_records(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four tags across trending videos."""
    return network.frequent_tag_sets(read_raw_records(spark, data_dir))


def related_videos_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video pairs with similar tag sets, for related-video lists and series detection."""
    return network.related_videos(read_raw_records(spark, data_dir))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's centrality in the tag co-occurrence graph."""
    return network.tag_centrality(read_raw_records(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-occurring tags into communities, giving finer-grained topics than categories."""
    return network.tag_communities(read_raw_records(spark, data_dir))
