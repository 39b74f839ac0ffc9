"""Tag co-occurrence analysis and tag-based video similarity."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count
from trendstar.operators.communities import detect_communities
from trendstar.operators.cooccurrence import compute_centrality
from trendstar.operators.itemsets import find_frequent_itemsets
from trendstar.operators.joins import lookup_join
from trendstar.operators.similarity import find_similar_baskets
from trendstar.storage import frees_scratch, materialize
from trendstar.tags.usage import video_tags


@frees_scratch
def tag_pairs(records_df: DataFrame, min_videos: int = 3) -> DataFrame:
    """Return tag pairs on at least `min_videos` videos, with lift (observed / expected count)."""
    baskets_df = build_tag_baskets(records_df)
    frequent_tags_df, frequent_pairs_df = find_frequent_itemsets(
        baskets_df, min_videos, max_size=2
    )
    pairs_df = materialized_pairs_df = materialize(
        frequent_pairs_df.selectExpr(
            "items[0] AS tag_a", "items[1] AS tag_b", "support AS videos"
        )
    )
    for side in "ab":
        tag_support_df = frequent_tags_df.selectExpr(
            f"items[0] AS tag_{side}", f"support AS videos_{side}"
        )
        pairs_df = lookup_join(
            pairs_df, tag_support_df, [f"tag_{side}"], keys_from=materialized_pairs_df
        )
    lift_expr = f"double(videos) * {_count_tagged_videos(baskets_df)} / (double(videos_a) * videos_b) AS lift"
    return pairs_df.selectExpr(
        "tag_a", "tag_b", "videos", "videos_a", "videos_b", lift_expr
    )


@frees_scratch
def frequent_tag_sets(
    records_df: DataFrame,
    max_size: int = 4,
    min_videos: int = 5,
    min_fraction: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return tag sets on at least `min_videos` videos and `min_fraction` of all tagged videos."""
    baskets_df = build_tag_baskets(records_df)
    min_support = max(
        min_videos, math.ceil(min_fraction * _count_tagged_videos(baskets_df))
    )
    return reduce(
        DataFrame.union, find_frequent_itemsets(baskets_df, min_support, max_size)
    ).selectExpr(
        "array_join(items, '|') AS tag_set", "size(items) AS size", "support AS videos"
    )


@frees_scratch
def related_videos(
    records_df: DataFrame, threshold: Fraction = Fraction(7, 10), min_tags: int = 5
) -> DataFrame:
    """Return video pairs with at least `min_tags` tags each and Jaccard similarity >= `threshold`."""
    similar_df = find_similar_baskets(
        build_tag_baskets(records_df), threshold, min_tags
    )
    return similar_df.toDF("video_a", "video_b", "shared_tags", "similarity")


@frees_scratch
def tag_centrality(records_df: DataFrame, iterations: int = 15) -> DataFrame:
    """Return each connected tag's neighbour count and PageRank, weighting edges by video count."""
    return compute_centrality(
        build_tag_baskets(records_df), iterations
    ).withColumnRenamed("item", "tag")


@frees_scratch
def tag_communities(records_df: DataFrame, resolution: float = 3.0) -> DataFrame:
    """Return each tag's video count, its community, and the number of tags in that community.

    Each community is named after its most used tag. A `resolution` of 1 gives communities about
    as broad as categories; higher values give finer ones.
    """
    tags_df = materialize(detect_communities(build_tag_baskets(records_df), resolution))
    most_used_tag = F.min(F.struct(F.negative("degree"), "item"))["item"]
    communities_df = tags_df.groupBy("label").agg(
        most_used_tag.alias("community"), row_count("community_tags")
    )
    return lookup_join(tags_df, communities_df, ["label"]).selectExpr(
        "item AS tag", "degree AS videos", "community", "community_tags"
    )


def build_tag_baskets(records_df: DataFrame) -> DataFrame:
    """Materialize (video, tag) pairs as (basket, item) rows for the operators to reuse."""
    return materialize(video_tags(records_df).toDF("basket", "item"))


def _count_tagged_videos(baskets_df: DataFrame) -> int:
    return baskets_df.agg(F.count_distinct("basket")).first()[0]
