"""Topic modelling of titles and descriptions with non-negative matrix factorisation (NMF)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.cells import int32, int64
from trendstar.functions.measures import max_counts, row_count, totals
from trendstar.functions.text import words_in
from trendstar.operators.factorization import fit_basis, compute_component_shares
from trendstar.operators.joins import lookup_join
from trendstar.settings import SHUFFLE_PARTITIONS
from trendstar.storage import drop_materialized, materialize

# Number of hash buckets for words, and therefore of model weights per topic.
WORD_FEATURES = 2**16
WORDS_PER_TOPIC = 8
URL_PATTERN = r"(?i)https?://\S*"
NMF_ITERATIONS = 12
# Lower bound that keeps very common and very rare words from getting zero weight.
MIN_WORD_WEIGHT = 0.01
# Prior strength, in videos, for smoothing regional document frequencies towards the global rate.
PRIOR_VIDEOS = 20


def compute_topic_distributions(
    raw_df: DataFrame, topics: int = 20, seed: int = 1
) -> DataFrame:
    """Return each video's `share` of each topic, with the topic's top words. Shares sum to 1.

    Every update uses the full corpus, without sampling. Category ids and peak views are not used
    for fitting; they are passed through for downstream weighting. Videos with no words get a
    uniform distribution.
    """
    texts_df = materialize(
        raw_df.filter("video_id <> ''")
        .groupBy(
            "video_id", "region", F.concat_ws(" ", "title", "description").alias("text")
        )
        .agg(
            F.min(int32(F.col("category_id"))).alias("category_id"),
            F.greatest(F.max(int64(F.col("views"))), F.lit(0)).alias("views"),
        )
    )
    word = F.explode(
        F.array_distinct(words_in(F.regexp_replace("text", URL_PATTERN, " ")))
    )
    words_df = materialize(
        texts_df.select("video_id", "region", word.alias("word")).distinct()
    )
    vocab_df = _compute_word_weights(words_df, texts_df)
    documents_df = _documents(texts_df, words_df, vocab_df)
    drop_materialized(texts_df, words_df)

    basis = fit_basis(documents_df, WORD_FEATURES, topics, NMF_ITERATIONS, seed)
    distributions_df = documents_df.withColumn(
        "mix", compute_component_shares(F.col("cells"), basis)
    )
    return _explode_topic_shares(distributions_df, _build_topic_labels(basis, vocab_df))


def compute_topic_interest(shares_df: DataFrame) -> DataFrame:
    """Return each topic's weighted videos and views, main category, and that category's share."""
    return (
        shares_df.groupBy("topic", "topic_words", "category_id")
        .agg(F.sum("share").alias("videos"), F.expr("sum(share * views) AS views"))
        .groupBy("topic", "topic_words")
        .agg(
            *totals("videos", "views"),
            F.max(F.struct("videos", "category_id"))["category_id"].alias(
                "main_category_id"
            ),
            F.expr("max(videos) / sum(videos) AS main_category_share"),
        )
    )


def _compute_word_weights(words_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return each `word` with its hashed `feature`, document frequency (`videos`) and `weight`.

    Stop words, which appear in about half of a region's videos, would split topics by language.
    To suppress them, the weight uses probabilistic IDF in the region where the word is most common
    (Robertson and Sparck Jones, 1976). Very rare words link few videos and are also downweighted.
    The weight is cubed because stop words far outnumber informative words in a text.
    """
    video_regions_df = texts_df.select("video_id", "region").distinct()
    regions_df = materialize(
        video_regions_df.groupBy("region").agg(row_count("region_videos"))
    )
    total_videos = regions_df.agg(F.sum("region_videos")).first()[0]
    word_counts_df = materialize(
        words_df.groupBy("word", "region").agg(row_count("videos"))
    )
    global_share = F.sum("videos").over(Window.partitionBy("word")) / total_videos
    smoothed_share = (F.col("videos") + PRIOR_VIDEOS * global_share) / (
        F.col("region_videos") + PRIOR_VIDEOS
    )
    weight = F.expr(
        f"greatest(pow(ln(1 / share - 1) * (1 - 1 / videos), 3), {MIN_WORD_WEIGHT})"
    )
    vocab_df = materialize(
        lookup_join(word_counts_df, regions_df, ["region"])
        .withColumn("share", smoothed_share)
        .groupBy("word")
        .agg(*max_counts("share", "videos"))
        .withColumn("feature", F.pmod(F.xxhash64("word"), F.lit(WORD_FEATURES)))
        .select("word", "videos", "feature", weight.alias("weight"))
    )
    drop_materialized(regions_df, word_counts_df)
    return vocab_df


def _documents(
    texts_df: DataFrame, words_df: DataFrame, vocab_df: DataFrame
) -> DataFrame:
    """Build an L2-normalised sparse vector per video, as (feature, weight) pairs in `cells`."""
    grouped_weights = lookup_join(words_df, vocab_df, ["word"]).groupBy(
        "video_id", "feature"
    )
    vector_entry = F.when(F.isnotnull("feature"), F.struct("feature", "weight"))
    documents_df = (
        texts_df.select("video_id", "category_id", "views")
        .unionByName(
            grouped_weights.agg(*max_counts("weight")), allowMissingColumns=True
        )
        .groupBy("video_id")
        .agg(
            F.min("category_id").alias("category_id"),
            *max_counts("views"),
            F.sort_array(F.collect_list(vector_entry)).alias("cells"),
            F.expr("sqrt(sum(weight * weight)) AS length"),
        )
        .withColumn(
            "cells",
            F.expr(
                "transform(cells, c -> struct(c.feature, c.weight / length AS weight))"
            ),
        )
    )
    # Fitting is CPU-heavy for the data size: repartition to use all cores, and sort for determinism.
    repartitioned_df = documents_df.repartition(
        SHUFFLE_PARTITIONS.of(texts_df.sparkSession), "video_id"
    )
    return materialize(repartitioned_df.sortWithinPartitions("video_id"))


def _build_topic_labels(basis: np.ndarray, vocab_df: DataFrame) -> list[str]:
    """Label each topic by its top features, mapping each to its highest-contributing word."""
    top_features = np.argsort(-basis, axis=0)[:WORDS_PER_TOPIC].T.tolist()
    top_word = F.max(F.struct(F.expr("videos * weight"), "word"))["word"]
    candidates_df = vocab_df.filter(F.col("feature").isin(*set().union(*top_features)))
    word_by_feature = dict(candidates_df.groupBy("feature").agg(top_word).collect())
    return [
        " ".join(word_by_feature[f] for f in features if f in word_by_feature)
        for features in top_features
    ]


def _explode_topic_shares(
    distributions_df: DataFrame, topic_labels: list[str]
) -> DataFrame:
    # Without `outer`, Spark would add a non-empty filter that evaluates `mix` a second time.
    topic_share_cols = F.posexplode_outer("mix").alias("topic", "share")
    shares_df = distributions_df.select(
        "video_id", "category_id", "views", topic_share_cols
    )
    return shares_df.withColumn("topic_words", F.lit(topic_labels)[F.col("topic")])
