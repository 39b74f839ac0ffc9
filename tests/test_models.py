"""Tests for model accuracy on held-out dates and for target leakage."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import day, make_df, make_listing, record, write_dataset
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    collect_rows,
)
from trendstar.commands import discover_queries
from trendstar.errors import SettingError
from trendstar.models import (
    content,
    forecast,
    next_regions,
    outlook,
    queries,
    segments,
    topics,
)
from trendstar.schemas import CLEANED_SCHEMA, RAW_RECORD_SCHEMA
from trendstar.sources.dataset import cleaned_videos, read_raw_records


def _to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


class TestHeldOutAccuracy:
    def test_category_accuracy_meets_threshold(self, spark, medium_dataset):
        predictions = _to_pandas(queries.predict_category(spark, medium_dataset))
        assert predictions.video_id.is_unique and predictions.predicted_id.notna().all()
        labelled = predictions.dropna()
        assert (labelled.predicted_id == labelled.category_id).mean() >= 0.6

    def test_long_run_auc_meets_threshold(self, spark, medium_dataset):
        predictions = _to_pandas(queries.predict_long_run(spark, medium_dataset))
        num_positive = predictions.long_run.sum()
        num_negative = (~predictions.long_run).sum()
        mean_positive_rank = predictions.probability.rank()[predictions.long_run].mean()
        roc_auc = (mean_positive_rank - (num_positive + 1) / 2) / num_negative
        assert predictions.probability.between(0, 1).all() and roc_auc >= 0.75

    def test_peak_views_prediction_beats_first_day_baseline(
        self, spark, medium_dataset
    ):
        predictions = _to_pandas(queries.predict_peak_views(spark, medium_dataset))

        def compute_rmsle(views: pd.Series) -> float:
            return np.sqrt(
                np.mean((np.log1p(views) - np.log1p(predictions.peak_views)) ** 2)
            )

        assert (predictions.predicted_views >= predictions.first_views).all()
        assert compute_rmsle(predictions.predicted_views) <= 0.6 * compute_rmsle(
            predictions.first_views
        )

    def test_forecast_beats_seasonal_naive_baseline(self, spark, medium_dataset):
        _, debut_counts = run_duckdb_query(
            medium_dataset,
            """SELECT category_title, debut, count(*) FROM (
                SELECT category_title, min(trending_date) AS debut
                FROM cleaned_videos GROUP BY category_title, video_id
            ) GROUP BY ALL""",
        )
        actuals = defaultdict(
            int, {(category, debut): count for category, debut, count in debut_counts}
        )
        model_sse = baseline_sse = 0
        predictions = collect_rows(
            queries.forecast_category_debuts(spark, medium_dataset)
        )
        for category, date, debuts, estimate in predictions:
            lag_weeks = (date - queries.FORECAST_CUTOFF).days // 7 + 1
            assert debuts == actuals[category, date] and estimate >= 0
            model_sse += (estimate - debuts) ** 2
            baseline_sse += (
                actuals[category, date - timedelta(weeks=lag_weeks)] - debuts
            ) ** 2
        assert 0 < model_sse <= 0.85 * baseline_sse

    def test_region_recommendations_beat_popularity_baseline(
        self, spark, medium_dataset
    ):
        _, debuts = run_duckdb_query(
            medium_dataset,
            "SELECT video_id, region, min(trending_date) FROM cleaned_videos GROUP BY ALL",
        )
        debuts_by_video = defaultdict(dict)
        region_counts = defaultdict(int)
        for video_id, region, debut in debuts:
            debuts_by_video[video_id][region] = debut
            region_counts[region] += debut < queries.DEBUT_CUTOFF
        ranked_regions = sorted(
            region_counts, key=lambda region: (-region_counts[region], region)
        )
        baseline_hits = 0
        for region_debuts in debuts_by_video.values():
            if (first_date := min(region_debuts.values())) >= queries.DEBUT_CUTOFF:
                top_regions = [
                    region
                    for region in ranked_regions
                    if region_debuts.get(region) != first_date
                ][:3]
                baseline_hits += sum(region in region_debuts for region in top_regions)

        predictions = collect_rows(
            queries.recommend_next_regions(spark, medium_dataset)
        )
        hits = [
            (video_id, region)
            for video_id, _, region in predictions
            if region in debuts_by_video[video_id]
        ]
        for video_id, region in hits:
            assert debuts_by_video[video_id][region] > min(
                debuts_by_video[video_id].values()
            )
        assert len(hits) >= 1.25 * baseline_hits

    def test_channel_clusters_are_compact_and_converged(self, spark, medium_dataset):
        assignments = _to_pandas(queries.channel_segments(spark, medium_dataset))
        features = assignments[list(segments.ENGAGEMENT_FEATURES)]
        centroids = features.groupby(assignments.segment).mean()
        squared_distances = (
            (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert np.mean(squared_distances.argmin(axis=1) == assignments.segment) >= 0.98
        total_sum_of_squares = ((features - features.mean()) ** 2).to_numpy().sum()
        assert (
            squared_distances[assignments.index, assignments.segment].sum()
            <= total_sum_of_squares / 2
        )


class TestOddRows:
    CUTOFF = day(4)

    @pytest.mark.parametrize(
        ("model", "outcome"),
        [
            (outlook.long_run_odds, "long_run"),
            (outlook.peak_views_outlook, "peak_views"),
            (forecast.debut_forecast, "debuts"),
            (next_regions.next_regions, None),
        ],
    )
    def test_future_rows_do_not_leak_into_predictions(
        self, spark, odd_dataset, model, outcome
    ):
        def predict(rows: list[dict]) -> DataFrame:
            cleaned_df = cleaned_videos(spark, odd_dataset).union(
                make_df(spark, rows, CLEANED_SCHEMA)
            )
            predictions_df = model(cleaned_df, self.CUTOFF)
            return predictions_df.drop(outcome) if outcome else predictions_df

        debut_rows = [make_listing(video_id="new", trending_date=day(5))]
        # Long runs are predicted per region, so another region would add a row to that output.
        region = "US" if outcome == "long_run" else "JP"
        future_rows = [
            make_listing(
                video_id="new",
                trending_date=day(n),
                views=10**n,
                region=region,
                category_title="",
            )
            for n in range(6, 14)
        ]
        expected = collect_rows(predict(debut_rows))
        assert expected
        assert_rows_equal(predict(debut_rows + future_rows), expected, tolerance=1e-6)

    def test_debut_dates_and_labels_match_reference_sql(self, spark, odd_dataset):
        cleaned_df = cleaned_videos(spark, odd_dataset)
        assert_matches_sql(
            outlook.long_run_odds(cleaned_df, self.CUTOFF, long_days=3).drop(
                "probability"
            ),
            odd_dataset,
            f"""SELECT region, video_id, min(trending_date) AS first_date,
                       count(DISTINCT trending_date) >= 3 AS long_run
                FROM cleaned_videos GROUP BY ALL HAVING first_date >= '{self.CUTOFF}'""",
        )
        assert_matches_sql(
            outlook.peak_views_outlook(cleaned_df, self.CUTOFF).drop("predicted_views"),
            odd_dataset,
            f"""SELECT video_id, min(trending_date) AS first_date,
                       greatest(first(views ORDER BY trending_date, views DESC), 0) AS first_views,
                       greatest(max(views), 0) AS peak_views
                FROM cleaned_videos GROUP BY video_id HAVING first_date >= '{self.CUTOFF}'""",
        )

    def test_category_prediction_ignores_existing_label(self, spark):
        before_cutoff = {"trending_date": "24.02.01"}
        after_cutoff = {"trending_date": "24.09.01"}
        records = [
            record(video_id="a", category_id="10", tags="guitar", **before_cutoff),
            record(video_id="a", category_id="3", tags="guitar", **after_cutoff),
            record(
                video_id="b",
                category_id="-20",
                title=None,
                description="word " * 9000 + "goal",
                **before_cutoff,
            ),
            record(video_id="b", category_id=None, **before_cutoff),
            record(
                video_id="unlabelled",
                category_id="oops",
                tags='"Guitar"',
                **before_cutoff,
            ),
            record(
                video_id="mislabelled",
                category_id="10",
                title="Goal!",
                tags=None,
                **after_cutoff,
            ),
            record(video_id="", **after_cutoff),
            record(video_id="undated", trending_date="24.31.04"),
        ]
        assert_rows_equal(
            content.predict_categories(
                make_df(spark, records, RAW_RECORD_SCHEMA), self.CUTOFF
            ),
            [("unlabelled", None, 10), ("mislabelled", 10, -20)],
        )

    def test_fewer_channels_than_segments(self, spark):
        rows = [
            make_listing(),
            make_listing(views=50),
            make_listing(channel_title="", views=-1, likes=-1),
        ]
        segments_df = segments.cluster_channels(make_df(spark, rows, CLEANED_SCHEMA))
        expected = [
            ("Channel", *np.log([11 / 101, 2 / 101, 3 / 101])),
            ("", *np.log([1, 2, 3])),
        ]
        assert_rows_equal(segments_df.drop("segment"), expected)
        assert segments_df.select("segment").distinct().count() == 2

    def test_topic_shares_sum_to_one_per_video(self, spark, odd_dataset):
        distributions_df = topics.compute_topic_distributions(
            read_raw_records(spark, odd_dataset), topics=3
        )
        assert_matches_sql(
            distributions_df.groupBy("video_id").agg(F.sum("share").alias("whole")),
            odd_dataset,
            "SELECT DISTINCT video_id, 1::double AS whole FROM raw_snapshots WHERE video_id <> ''",
        )


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in discover_queries().values()
        if query.__module__ == queries.__name__
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_dataset(tmp_path)).isEmpty()


def test_predictions_fall_back_to_defaults_without_training_data(spark):
    cleaned_df = make_df(spark, [make_listing()], CLEANED_SCHEMA)
    cutoff = day(1)
    assert_rows_equal(
        outlook.long_run_odds(cleaned_df, cutoff), [("US", "v", day(5), False, 0.5)]
    )
    assert_rows_equal(
        outlook.peak_views_outlook(cleaned_df, cutoff), [("v", day(5), 100, 100, 100.0)]
    )
    raw_df = make_df(spark, [record()], RAW_RECORD_SCHEMA)
    assert_rows_equal(content.predict_categories(raw_df, cutoff), [("v", 1, None)])


def test_raises_when_max_categories_is_exceeded(spark):
    raw_df = make_df(
        spark, [record(video_id=n, category_id=n) for n in "123"], RAW_RECORD_SCHEMA
    )
    with pytest.raises(SettingError, match="3 categories"):
        content.predict_categories(raw_df, day(9), max_categories=2)


def test_rare_words_contribute_to_topic_distributions(spark):
    descriptions = [
        " ".join(f"w{video}x{n}" for n in range(3000)) for video in range(4)
    ]
    records = [
        record(video_id=f"v{n}", description=descriptions[n % 4]) for n in range(8)
    ]
    distributions_df = topics.compute_topic_distributions(
        make_df(spark, records, RAW_RECORD_SCHEMA), topics=2
    )
    assert distributions_df.where("share > 0.6").count() == len(records)


@pytest.mark.parametrize("categories_per_theme", [2, 4])
def test_recovers_synthetic_topics_regardless_of_language(spark, categories_per_theme):
    rng = random.Random(8)
    topic_vocabularies = [
        [f"{topic}{n}" for n in range(8)] for topic in ("cook", "race")
    ]
    filler_words = [[f"{language}{n}" for n in range(20)] for language in ("der", "le")]
    records = [
        record(
            video_id=f"{n % 2} {n}",
            # Each topic either has two exclusive categories or is spread evenly across all four.
            category_id=str(n % 4 if categories_per_theme == 2 else n // 2 % 4),
            views=str(10 + 990 * (n % 2)),
            description=" ".join(
                rng.choice(filler_words) + rng.sample(topic_vocabularies[n % 2], 5)
            ),
        )
        for n in range(200)
    ]
    distributions_df = topics.compute_topic_distributions(
        make_df(spark, records, RAW_RECORD_SCHEMA), topics=2
    )
    dominant_topics = _to_pandas(distributions_df.where("share > 0.5"))
    assert len(dominant_topics) == len(records)
    for video_id, words in zip(dominant_topics.video_id, dominant_topics.topic_words):
        assert sorted(words.split()) == topic_vocabularies[int(video_id[0])]

    interest = _to_pandas(topics.compute_topic_interest(distributions_df)).sort_values(
        "views"
    )
    assert list(interest.topic_words.str[:4]) == ["cook", "race"]
    assert interest.views.sum() == pytest.approx(100 * 10 + 100 * 1000)
    assert (interest.main_category_share * categories_per_theme).between(0.8, 1.1).all()
