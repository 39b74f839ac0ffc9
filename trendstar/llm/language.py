"""Nearest-centroid language identification using TF-IDF vectors of character n-grams.

Spherical k-means fits several centroids per language to handle languages with multiple scripts or
styles. A text is rejected as a likely unknown language if it is much further from its nearest
centroid than that language's training texts of similar length.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.llm.corpus import passthrough_struct, sanitised_text
from trendstar.llm.labelled import (
    FEATURE_BITS,
    NUM_FEATURES,
    select_labelled_examples,
    sum_features_by_label,
    collect_by_label,
)
from trendstar.operators.ranking import get_top_n_per_group

UNDETERMINED = "und"
RESULT_COLUMNS = ("language", "nearest", "score", "rejected")
MAX_NGRAM = 4
CHUNK_CHARS = 2**20
# 2^32 divided by the golden ratio, rounded to an odd integer.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CLUSTER_ITERATIONS = 10
# Clusters below this share are assumed to be mislabelled texts and are dropped.
MIN_CLUSTER_SHARE = 0.05
# A text is rejected if its cosine similarity is below the mean by more than both margins.
REJECT_DEVIATIONS, REJECT_SHARE = 3.0, 0.25
# A text's length bucket is the bit length of its distinct feature count.
NUM_LENGTH_BUCKETS = FEATURE_BITS + 2

# Sparse vector of (feature indices, weights).
Vector = tuple[np.ndarray, np.ndarray]


class NgramHasher:
    """Hashes lower-cased character n-grams, collapsing each run of non-letters to one separator."""

    def __init__(self):
        categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        self._is_in_word = np.fromiter(
            (category[0] in "LM" for category in categories), bool
        )

    def counts(self, text: str) -> Vector:
        """Return sparse n-gram counts, which are empty if the text has no letters."""
        counts = np.zeros(NUM_FEATURES, np.int64)
        if any(map(str.isalpha, text)):
            for start in range(0, len(text), CHUNK_CHARS):
                hashes = self._hashes(text[start : start + CHUNK_CHARS])
                counts += np.bincount(hashes, minlength=NUM_FEATURES)
        features = np.flatnonzero(counts > 0)
        return features, counts[features]

    def document_frequencies(self, texts: pa.Array) -> np.ndarray:
        frequencies = np.zeros(NUM_FEATURES, np.int64)
        for text in texts:
            frequencies[self.counts(text.as_py())[0]] += 1
        return frequencies

    def _hashes(self, text: str) -> np.ndarray:
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        in_word = self._is_in_word.take(chars)
        chars = (chars * in_word)[in_word | np.append(True, in_word[:-1])] + 1
        hashes = [chars * HASH_MULTIPLIER]
        for size in range(1, MAX_NGRAM):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ chars[size:]) * HASH_MULTIPLIER
            )
        return np.concatenate(hashes) >> (32 - FEATURE_BITS)


@dataclass(frozen=True)
class TfidfVectoriser:
    ngrams: NgramHasher
    idf: np.ndarray

    def vector(self, text: str) -> Vector:
        """Return the L2-normalised TF-IDF vector, using log-scaled term frequencies."""
        features, counts = self.ngrams.counts(text)
        weights = (1 + np.log(counts.astype(np.float32))) * self.idf[features]
        return features, weights / (np.linalg.norm(weights) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier in which column i of `centroids` belongs to `languages[i]`.

    `floors` holds the minimum accepted cosine similarity per language and length bucket.
    """

    vectoriser: TfidfVectoriser
    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: dict[str, np.ndarray]

    def verdict(self, text: Column) -> Column:
        """Classify `text` into a struct of `nearest`, `score`, `length_class` and `rejected`."""

        @F.arrow_udf(
            "nearest string, score double, length_class long, rejected boolean"
        )
        def nearest_centroid(texts: pa.Array) -> pa.Array:
            columns = zip(*(self._classify(text.as_py()) for text in texts))
            names = ["nearest", "score", "length_class", "rejected"]
            return pa.StructArray.from_arrays(
                [pa.array(column) for column in columns], names
            )

        return nearest_centroid(text)

    def _classify(self, text: str) -> tuple[str, float, int, bool]:
        features, weights = self.vectoriser.vector(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, 0, True
        similarities = weights @ self.centroids.take(features, axis=0)
        language = self.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        length_bucket = len(features).bit_length()
        is_rejected = (
            language in self.floors and score < self.floors[language][length_bucket]
        )
        return language, score, length_bucket, bool(is_rejected)


def fit_language_model(
    table: DataFrame,
    label_col: str = "lang",
    centroids_per_language: int = 4,
    examples_per_language: int = 1000,
) -> LanguageModel:
    """Fit a language classifier on the labelled rows whose text contains a letter.

    Document frequencies and rejection thresholds use all of those rows. Centroids are fitted on
    at most `examples_per_language` distinct texts per language, sampled by lowest hash.
    """
    examples_df = select_labelled_examples(table, label_col).filter(
        F.col("text").rlike(r"\p{L}")
    )
    examples_df = examples_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    label_counts = collect_by_label(
        examples_df.groupBy("label").agg(
            F.struct(F.count("*"), F.approx_count_distinct("draw"))
        )
    )
    hasher = NgramHasher()
    single_label_df = examples_df.select(F.lit("").alias("label"), "text")
    (frequencies,) = sum_features_by_label(
        single_label_df, [""], hasher.document_frequencies
    )
    n_texts = sum(n_rows for n_rows, _ in label_counts.values())
    idf = 1 + np.log((n_texts + 1) / (frequencies + 1))
    vectoriser = TfidfVectoriser(hasher, idf.astype(np.float32))
    if not label_counts:
        return LanguageModel(vectoriser, (), np.empty((NUM_FEATURES, 0)), {})
    distinct_counts = {
        language: n_distinct for language, (_, n_distinct) in label_counts.items()
    }
    sample_df = _sample_per_language(
        examples_df, distinct_counts, examples_per_language
    )
    model = LanguageModel(
        vectoriser, *_fit_centroids(sample_df, vectoriser, centroids_per_language), {}
    )
    return replace(model, floors=_fit_rejection_thresholds(examples_df, model))


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `RESULT_COLUMNS` without a shuffle, replacing existing columns with the same names.

    `nearest` is the language of the nearest centroid, with ties broken alphabetically, and `score`
    is the cosine similarity to it. `language` equals `nearest`, or `und` if the text is `rejected`.
    Null texts and texts without letters are rejected with `und` in both columns and a score of 0,
    as is every text if the model is empty. Only the text is read, without truncation, so null or
    duplicate ids have no effect. Empty input produces empty output.
    """
    predictions_df = docs_df.select(
        passthrough_struct(docs_df, None, RESULT_COLUMNS),
        model.verdict(sanitised_text()).alias("verdict"),
    )
    language = F.when(F.col("verdict.rejected"), UNDETERMINED).otherwise(
        F.col("verdict.nearest")
    )
    return predictions_df.select(
        "row.*",
        language.alias("language"),
        "verdict.nearest",
        "verdict.score",
        "verdict.rejected",
    )


def _sample_per_language(
    examples_df: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the `sample_size` lowest-hash texts per language, shuffling only about twice that."""
    fractions = [
        (2 * sample_size + 100) / max(count, 1) for count in distinct_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(distinct_counts)), F.lit(fractions))[
        F.col("label")
    ]
    candidates_df = examples_df.filter(F.col("draw") <= fraction).distinct()
    return get_top_n_per_group(candidates_df, ["label"], ["draw", "text"], sample_size)


def _fit_centroids(
    sample_df: DataFrame, vectoriser: TfidfVectoriser, n_clusters: int
) -> tuple[tuple[str, ...], np.ndarray]:
    """Fit centroids per language. Vectorising first bounds group size regardless of text length."""

    @F.arrow_udf("features array<int>, weights array<float>")
    def tf_idf(texts: pa.Array) -> pa.Array:
        features, weights = zip(*(vectoriser.vector(text.as_py()) for text in texts))
        columns = [
            pa.array([indices.astype(np.int32) for indices in features]),
            pa.array(weights),
        ]
        return pa.StructArray.from_arrays(columns, ["features", "weights"])

    def cluster_group(group: pa.Table) -> pa.Table:
        sorted_vectors = [
            (
                group["features"][row].values.to_numpy(),
                group["weights"][row].values.to_numpy(),
            )
            for row in np.argsort(group["place"].to_numpy())
        ]
        centroids = [
            centroid.tobytes()
            for centroid in _spherical_k_means(sorted_vectors, n_clusters)
        ]
        return pa.table(
            {"label": group["label"][: len(centroids)], "centroid": centroids}
        )

    vectors_df = sample_df.withColumn("vector", tf_idf("text")).select(
        "label", "place", "vector.*"
    )
    centroids_df = vectors_df.groupBy("label").applyInArrow(
        cluster_group, "label string, centroid binary"
    )
    languages, centroids = zip(*sorted(centroids_df.collect()))
    return languages, np.column_stack(
        [np.frombuffer(centroid, np.float32) for centroid in centroids]
    )


def _spherical_k_means(vectors: list[Vector], n_clusters: int) -> np.ndarray:
    """Return unit-length cluster centroids. `vectors` must already be in random order."""
    clusters = [[vector] for vector in vectors[:n_clusters]]
    for _ in range(CLUSTER_ITERATIONS):
        centroids = np.column_stack(
            [_normalised_centroid(cluster) for cluster in clusters if cluster]
        )
        clusters = [[] for _ in centroids.T]
        for features, weights in vectors:
            clusters[(weights @ centroids[features]).argmax()].append(
                (features, weights)
            )
    min_size = min(MIN_CLUSTER_SHARE * len(vectors), max(map(len, clusters)))
    return np.array(
        [
            _normalised_centroid(cluster)
            for cluster in clusters
            if len(cluster) >= min_size
        ]
    )


def _normalised_centroid(vectors: list[Vector]) -> np.ndarray:
    total = np.zeros(NUM_FEATURES, np.float32)
    for features, weights in vectors:
        total[features] += weights
    return total / (np.linalg.norm(total) or 1)


def _fit_rejection_thresholds(
    examples_df: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Fit a threshold per language and length bucket, interpolating buckets with no examples."""
    correct_score = F.when(
        F.col("verdict.nearest") == F.col("label"), F.col("verdict.score")
    )
    mean = F.avg(correct_score)
    stddev = F.stddev_pop(correct_score)
    threshold = mean - F.greatest(REJECT_DEVIATIONS * stddev, REJECT_SHARE * mean)
    thresholds_df = (
        examples_df.select("label", model.verdict(F.col("text")).alias("verdict"))
        .groupBy("label", "verdict.length_class")
        .agg(F.round(threshold, 6).alias("floor"))
        .dropna()
    )
    thresholds = {language: {0: 0.0} for language in model.languages}
    for language, length_bucket, value in sorted(thresholds_df.collect()):
        thresholds[language][length_bucket] = value
    return {
        language: np.interp(
            range(NUM_LENGTH_BUCKETS), list(by_bucket), list(by_bucket.values())
        )
        for language, by_bucket in thresholds.items()
    }
