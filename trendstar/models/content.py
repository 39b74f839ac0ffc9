"""Video category classification from all raw titles, tags and descriptions."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.errors import SettingError
from trendstar.functions.cells import int32, trending_day
from trendstar.functions.text import tags_in, words_in
from trendstar.storage import materialize

# Number of hash buckets for terms. Bounds the row size regardless of how much text a video has.
TERM_FEATURES = 2**17
# The classifier stores one weight per category and feature, or 1 MB per category.
MAX_CATEGORIES = 256


def predict_categories(
    raw_df: DataFrame, cutoff: date, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Return a `predicted_id` for each video that is new or has no valid `category_id`.

    A video's label is its smallest category id on its first trending day. The model is trained on
    the words and tags of earlier videos using complement naive Bayes, which handles class imbalance.
    Raises SettingError above `max_categories`, as the model might not fit in memory.
    """
    videos_df = materialize(_build_labelled_features(raw_df))
    is_train = (F.col("first_date") < cutoff) & F.col("category_id").isNotNull()
    train_df = videos_df.filter(is_train)
    inference_df = videos_df.filter(~is_train)
    if train_df.isEmpty():
        return inference_df.selectExpr(
            "video_id", "category_id", "int(NULL) AS predicted_id"
        )
    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(train_df)
    if len(indexer.labels) > max_categories:
        raise SettingError(
            f"{len(indexer.labels)} categories make a model of as many megabytes; "
            "raise max_categories if every executor has room for it"
        )
    hashing_tf = HashingTF(numFeatures=TERM_FEATURES, binary=True)
    hashing_tf.setParams(inputCol="terms", outputCol="features")
    naive_bayes = NaiveBayes(modelType="complement", smoothing=0.3)
    model = naive_bayes.fit(hashing_tf.transform(indexer.transform(train_df)))
    predicted_id = F.lit(list(indexer.labels)).cast("array<int>")[
        F.col("prediction").cast("int")
    ]
    scored_df = model.transform(hashing_tf.transform(inference_df))
    return scored_df.select(
        "video_id", "category_id", predicted_id.alias("predicted_id")
    )


def _build_labelled_features(raw_df: DataFrame) -> DataFrame:
    """Return each video's first date, its category id on that date, and all its hashed terms."""
    parsed_cols = {
        "first_date": trending_day(F.col("trending_date")),
        "category_id": int32(F.col("category_id")),
    }
    valid_df = raw_df.withColumns(parsed_cols).filter(
        "video_id <> '' AND first_date IS NOT NULL"
    )
    earliest = F.min(F.struct("first_date", F.isnull("category_id"), "category_id"))
    labels_df = valid_df.groupBy("video_id").agg(
        *(earliest[c].alias(c) for c in parsed_cols)
    )

    words = words_in(F.concat_ws(" ", "title", "description"))
    tags = tags_in(F.coalesce("tags", F.lit("")))
    terms_df = (
        valid_df.select("video_id", "title", "tags", "description")
        .distinct()
        .select("video_id", F.explode_outer(F.concat(words, tags)).alias("term"))
        .select("video_id", F.pmod(F.xxhash64("term"), TERM_FEATURES).alias("term"))
        .groupBy("video_id")
        .agg(F.collect_set("term").alias("terms"))
    )
    return labels_df.join(terms_df, "video_id")
