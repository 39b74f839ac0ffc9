"""Channel segmentation by audience engagement."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.measures import non_negative_max_counts
from trendstar.schemas import COUNT_COLUMNS
from trendstar.storage import materialize

ENGAGEMENT_FEATURES = {
    "like_level": "likes",
    "dislike_level": "dislikes",
    "comment_level": "comment_count",
}


def cluster_channels(
    cleaned: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each channel's log likes, dislikes and comments per view and its k-means `segment`."""
    log_totals = (
        F.log1p(F.sum(F.col(c).cast("double"))).alias(c) for c in COUNT_COLUMNS
    )
    log_rates = (
        f"{count_col} - views AS {name}"
        for name, count_col in ENGAGEMENT_FEATURES.items()
    )
    channels_df = materialize(
        cleaned.groupBy("channel_title", "video_id")
        .agg(*non_negative_max_counts(*COUNT_COLUMNS))
        .groupBy("channel_title")
        .agg(*log_totals)
        .selectExpr("channel_title", *log_rates)
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    num_clusters = (
        channels_df.select(*ENGAGEMENT_FEATURES).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        return channels_df.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(ENGAGEMENT_FEATURES), outputCol="features"
    ).transform(channels_df)
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=2e-3, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
