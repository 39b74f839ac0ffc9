"""Predict long trending runs and peak views from a video's first trending day."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    PolynomialExpansion,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.functions.measures import non_negative_max_counts
from trendstar.schemas import COUNT_COLUMNS
from trendstar.storage import materialize

# Cap predictions at the limit of a 64-bit counter.
MAX_VIEWS = float(2**63)
# Categorical values are hashed into a fixed number of features, regardless of cardinality.
NAME_FEATURES = 2**12
REGION_FEATURES = 2**8


def long_run_odds(cleaned: DataFrame, cutoff: date, long_days: int = 7) -> DataFrame:
    """Predict the `probability` that each regional debut trends for at least `long_days` days.

    Fits a logistic regression on the first day's region, category, video age and counts. The
    actual outcome is returned as `long_run`.
    """
    daily_aggs = [
        F.min("category_title").alias("category_title"),
        *non_negative_max_counts(*COUNT_COLUMNS),
    ]
    is_long_run = (F.count("*") >= long_days).alias("long_run")
    features = {
        **_build_age_features(),
        **{f"log_{c}": F.log1p(c) for c in COUNT_COLUMNS},
    }
    debuts_df = _aggregate_first_day_features(
        cleaned, ["region", "video_id"], daily_aggs, is_long_run
    ).withColumns(features)
    train_df, inference_df = _split_at_cutoff(
        debuts_df.withColumn("label", F.col("long_run").cast("double")), cutoff
    )

    base_rate = train_df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        scored_df = inference_df.withColumn(
            "probability", F.lit(0.5 if base_rate is None else base_rate)
        )
    else:
        categorical_cols = ["region", "category_title"]
        stages = [
            FeatureHasher(
                inputCols=categorical_cols, outputCol="names", numFeatures=NAME_FEATURES
            ),
            VectorAssembler(inputCols=["names", *features], outputCol="features"),
            LogisticRegression(
                regParam=0.001, maxIter=30, tol=1e-4, probabilityCol="odds"
            ),
        ]
        scored_df = Pipeline(stages=stages).fit(train_df).transform(inference_df)
        scored_df = scored_df.withColumn("probability", vector_to_array("odds")[1])
    return scored_df.select(
        "region", "video_id", "first_date", "long_run", "probability"
    )


def peak_views_outlook(cleaned: DataFrame, cutoff: date) -> DataFrame:
    """Return each new video's predicted peak (`predicted_views`) and actual `peak_views`.

    Fits a ridge regression of log view growth on quadratic features of the first day's views, age
    and region count, plus the hashed regions. The normal equation solver needs only one pass.
    """
    daily_aggs = [
        *non_negative_max_counts("views"),
        F.collect_set("region").alias("regions"),
    ]
    reach_features = {
        "log_views": F.log1p("views"),
        "log_regions": F.log(F.size("regions")),
    }
    features = {**_build_age_features(), **reach_features}
    debuts_df = _aggregate_first_day_features(
        cleaned, ["video_id"], daily_aggs, F.max("views").alias("peak_views")
    )
    labelled_df = debuts_df.withColumns(
        {**features, "label": F.log1p("peak_views") - F.log1p("views")}
    )
    train_df, inference_df = _split_at_cutoff(labelled_df, cutoff)

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored_df = inference_df.withColumn("growth", F.lit(max_label or 0.0))
    else:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="signals"),
            PolynomialExpansion(degree=2, inputCol="signals", outputCol="quadratic"),
            HashingTF(
                inputCol="regions", outputCol="origins", numFeatures=REGION_FEATURES
            ),
            VectorAssembler(inputCols=["quadratic", "origins"], outputCol="features"),
            LinearRegression(solver="normal", regParam=1e-4, predictionCol="growth"),
        ]
        scored_df = Pipeline(stages=stages).fit(train_df).transform(inference_df)
    predicted_views = F.least(
        F.expm1(F.col("log_views") + F.col("growth")), F.lit(MAX_VIEWS)
    )
    return scored_df.select(
        "video_id",
        "first_date",
        F.col("views").alias("first_views"),
        "peak_views",
        F.greatest(predicted_views, F.col("views").cast("double")).alias(
            "predicted_views"
        ),
    )


def _aggregate_first_day_features(
    cleaned: DataFrame,
    key_cols: list[str],
    daily_aggs: list[Column],
    target_agg: Column,
) -> DataFrame:
    """Compute `daily_aggs` for each key's first day and `target_agg` over all of its days."""
    daily_df = cleaned.groupBy(
        *key_cols, F.col("trending_date").alias("first_date")
    ).agg(F.min("publish_time").alias("published"), *daily_aggs)
    first_day = F.min(F.struct(*daily_df.columns[len(key_cols) :])).alias("first_day")
    debuts_df = daily_df.groupBy(*key_cols).agg(first_day, target_agg)
    return materialize(debuts_df.select("*", "first_day.*").drop("first_day"))


def _build_age_features() -> dict[str, Column]:
    """Build inverse-age and log-age features for the fast, then slow, decay in view growth."""
    age = F.greatest(F.datediff("first_date", "published"), F.lit(0))
    return {"freshness": 1 / (1 + age), "log_age": F.log1p(age)}


def _split_at_cutoff(debuts_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("first_date") < cutoff
    return debuts_df.filter(is_train), debuts_df.filter(~is_train)
