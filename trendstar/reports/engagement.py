"""Reports on engagement correlations, engagement outliers and views by publish time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.functions.cells import int64, utc_instant
from trendstar.functions.measures import (
    non_negative_max_counts,
    max_counts,
    quantile_position,
    row_count,
)
from trendstar.operators.joins import lookup_join
from trendstar.operators.ranking import with_group_row_number
from trendstar.schemas import COUNT_COLUMNS
from trendstar.storage import materialize

CORRELATIONS = {
    "likes_corr": "likes",
    "dislikes_corr": "dislikes",
    "comments_corr": "comment_count",
}


def compute_correlations(cleaned_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of videos' log views with each other log count, per category.

    The correlation is null if either variable has zero variance.
    """

    def correlate_with_views(metric: str) -> Column:
        has_variance_sql = f"min(views) < max(views) AND min({metric}) < max({metric})"
        pearson_sql = (
            f"covar_pop(views, {metric}) / sqrt(var_pop(views) * var_pop({metric}))"
        )
        return F.expr(f"if({has_variance_sql}, {pearson_sql}, NULL)")

    return (
        _aggregate_video_peaks(cleaned_df)
        .withColumns({metric: F.log1p(metric) for metric in COUNT_COLUMNS})
        .groupBy("category_title")
        .agg(
            row_count("videos"),
            *(
                correlate_with_views(metric).alias(name)
                for name, metric in CORRELATIONS.items()
            ),
        )
    )


def find_outliers(cleaned_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find videos whose likes, dislikes or comments per view are high outliers in their category.

    The upper fence is Q3 + `iqr_multiplier` * IQR (interquartile range), using exact quartiles.
    """
    metrics = list(CORRELATIONS.values())
    group_keys = ["category_title", "metric"]
    rates_df = (
        _aggregate_video_peaks(cleaned_df)
        .filter("views > 0")
        .withColumns({metric: F.try_divide(metric, "views") for metric in metrics})
        .unpivot(["category_title", "video_id"], metrics, "metric", "rate")
    )
    ranked_df = with_group_row_number(rates_df, group_keys, ["rate", "video_id"])
    q1 = _exact_quantile("rate", 1, 4)
    q3 = _exact_quantile("rate", 3, 4)
    fences_df = ranked_df.groupBy(*group_keys).agg(
        (q3 + iqr_multiplier * (q3 - q1)).alias("fence")
    )
    outliers_df = lookup_join(ranked_df, materialize(fences_df), group_keys).filter(
        "rate > fence"
    )
    return outliers_df.select(*group_keys, "video_id", "rate", "fence")


def build_publish_hour_profile(raw_df: DataFrame) -> DataFrame:
    """Compute video count, total and exact median views by region and UTC publish weekday and hour.

    Uses raw records because the cleaned table keeps only the publish date.
    """
    group_keys = ["region", "weekday", "hour"]
    parsed_df = raw_df.filter("video_id <> ''").select(
        "region",
        "video_id",
        utc_instant(F.col("publish_time")).alias("published"),
        int64(F.col("views")).alias("views"),
    )
    first_published = F.min("published")
    videos_df = (
        parsed_df.dropna()
        .groupBy("region", "video_id")
        .agg(
            (F.weekday(first_published) + 1).alias("weekday"),
            F.hour(first_published).alias("hour"),
            *max_counts("views"),
        )
    )
    return (
        with_group_row_number(videos_df, group_keys, ["views", "video_id"])
        .groupBy(*group_keys)
        .agg(
            row_count("videos"),
            F.sum("views").alias("views"),
            _exact_quantile("views", 1, 2).alias("median_views"),
        )
    )


def _aggregate_video_peaks(cleaned_df: DataFrame) -> DataFrame:
    return cleaned_df.groupBy("category_title", "video_id").agg(
        *non_negative_max_counts(*COUNT_COLUMNS)
    )


def _exact_quantile(column: str, numerator: int, denominator: int) -> Column:
    """Return an exact quantile aggregate for rows ranked by `with_group_row_number`."""
    is_quantile_row = F.col("position") == quantile_position(
        "group_size", numerator, denominator
    )
    return F.max(F.when(is_quantile_row, F.col(column)))
