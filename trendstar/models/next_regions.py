"""Predict the regions where a newly trending video will trend next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count
from trendstar.operators.joins import lookup_join
from trendstar.operators.ranking import get_top_n_per_group
from trendstar.reports.regions import build_region_sequences
from trendstar.storage import materialize


def next_regions(cleaned: DataFrame, cutoff: date, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most likely next regions for each new video, given its origin regions.

    A candidate's score is the sum of its transition probabilities from each origin. Ties go to the
    region with the most videos. Videos with the same origins get the same result, so scores are
    computed once per distinct set of origins.
    """
    first_date = F.col("stops")[0]["debut"]
    known_regions = F.filter("stops", lambda entry: entry["debut"] < cutoff)["region"]
    origins = F.filter("stops", lambda entry: entry["debut"] == first_date)["region"]
    videos_df = materialize(
        build_region_sequences(cleaned).select(
            "video_id", origins.alias("origins"), known_regions.alias("known")
        )
    )
    new_videos_df = videos_df.filter("size(known) = 0").select("video_id", "origins")

    counts_df = (
        videos_df.select(F.explode("known").alias("region")).groupBy("region").count()
    )
    candidates = counts_df.agg(F.collect_list(F.struct("region", "count"))).scalar()
    scores_df = (
        new_videos_df.select("origins")
        .distinct()
        .withColumn("candidates", candidates)
        .select("origins", F.inline("candidates"))
        .filter("NOT array_contains(origins, region)")
        .withColumn("origin", F.explode("origins"))
        .join(
            _compute_transition_probabilities(videos_df), ["origin", "region"], "left"
        )
        .groupBy("origins", "region", "count")
        .agg(F.round(F.sum("share"), 12).alias("score"))
    )
    top_df = get_top_n_per_group(
        scores_df, ["origins"], [F.desc("score"), F.desc("count"), "region"], top_n
    )
    recommendations_df = lookup_join(new_videos_df, materialize(top_df), ["origins"])
    return recommendations_df.select("video_id", "place", "region")


def _compute_transition_probabilities(videos_df: DataFrame) -> DataFrame:
    """Return the transition probability (`share`) from each origin to each destination region."""
    origin_total = F.sum("moves").over(Window.partitionBy("origin"))
    return (
        videos_df.select(
            "origins", F.explode(F.array_except("known", "origins")).alias("region")
        )
        .withColumn("origin", F.explode("origins"))
        .groupBy("origin", "region")
        .agg(row_count("moves"))
        .withColumn("share", F.col("moves") / origin_total)
    )
