"""Forecast the daily number of debuts (newly trending videos) per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count, totals
from trendstar.storage import materialize

# Half-life of the exponential decay applied to training days, measured back from the cutoff.
HALF_LIFE_DAYS = 56
# Prior strength: at this many debuts on a weekday, category and global seasonality weigh equally.
SEASONALITY_PRIOR_DEBUTS = 300


def debut_forecast(cleaned: DataFrame, cutoff: date, days: int = 14) -> DataFrame:
    """Return the `forecast` and actual `debuts` per known category for `days` days from `cutoff`.

    The forecast is the category's share of recent debuts times the average total for the weekday.
    Weekly seasonality is shrunk towards the global pattern, most strongly for small categories.
    """
    weekday = F.weekday("trending_date")
    daily_df = materialize(
        cleaned.groupBy("category_title", "video_id")
        .agg(F.min("trending_date").alias("trending_date"))
        .groupBy("category_title", "trending_date")
        .agg(row_count("debuts"))
    )
    calendar_df = materialize(
        _select_training_days(cleaned, cutoff).withColumn("weekday", weekday)
    )
    observed_df = materialize(
        daily_df.join(calendar_df, "trending_date")
        .groupBy("category_title", "weekday")
        .agg(F.expr("sum(debuts * weight) AS seen"))
    )
    total_observed = observed_df.agg(*totals("seen")).scalar()
    daily_mean = F.try_divide(
        total_observed, calendar_df.agg(*totals("weight")).scalar()
    )
    weekday_mean = F.coalesce(F.zeroifnull("on_weekday") / F.col("weight"), daily_mean)
    category_share = F.try_divide("in_category", total_observed)
    seasonal_factor = (F.zeroifnull("seen") + SEASONALITY_PRIOR_DEBUTS) / (
        category_share * F.zeroifnull("on_weekday") + SEASONALITY_PRIOR_DEBUTS
    )
    return (
        _build_forecast_dates(daily_df, cutoff, days)
        .join(daily_df, ["category_title", "trending_date"], "left")
        .withColumn("weekday", weekday)
        .join(observed_df, ["category_title", "weekday"], "left")
        .join(
            _sum_observed(observed_df, "category_title", "in_category"),
            "category_title",
            "left",
        )
        .join(_sum_observed(observed_df, "weekday", "on_weekday"), "weekday", "left")
        .join(calendar_df.groupBy("weekday").agg(*totals("weight")), "weekday", "left")
        .select(
            "category_title",
            "trending_date",
            F.zeroifnull("debuts").alias("debuts"),
            F.zeroifnull(category_share * weekday_mean * seasonal_factor).alias(
                "forecast"
            ),
        )
    )


def _select_training_days(cleaned: DataFrame, cutoff: date) -> DataFrame:
    """Return the training dates, each with an exponentially decayed `weight`.

    Excludes the first date and any date after a gap, since their counts include earlier debuts.
    """
    dates_df = (
        cleaned.select("trending_date")
        .filter(F.col("trending_date") < cutoff)
        .distinct()
    )
    next_dates_df = dates_df.select(
        F.date_add("trending_date", 1).alias("trending_date")
    )
    weight = F.pow(0.5, F.datediff(F.lit(cutoff), "trending_date") / HALF_LIFE_DAYS)
    return dates_df.join(next_dates_df, "trending_date", "left_semi").withColumn(
        "weight", weight
    )


def _build_forecast_dates(daily_df: DataFrame, cutoff: date, days: int) -> DataFrame:
    categories_df = (
        daily_df.filter(F.col("trending_date") < cutoff)
        .select("category_title")
        .distinct()
    )
    horizon_df = categories_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return horizon_df.select(
        "category_title", F.date_add(F.lit(cutoff), "ahead").alias("trending_date")
    )


def _sum_observed(observed_df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    return observed_df.groupBy(group_col).agg(F.sum("seen").alias(output_col))
