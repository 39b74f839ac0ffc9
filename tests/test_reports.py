"""Tests for reports and data quality checks against hand-computed results."""

from __future__ import annotations

import pytest

from tests.builders import make_category_json, day, make_listing, record, write_dataset
from tests.compare import assert_rows_equal
from trendstar.quality import queries as quality
from trendstar.reports import queries as reports

MUSIC, NEWS, US, GB = 1, 2, 1, 2


def _make_fact(
    video_key, category_key, region_key, views, likes, dislikes, start=5, end=5
) -> tuple:
    return (
        video_key,
        category_key,
        1,
        "20240101",
        region_key,
        views,
        likes,
        dislikes,
        1,
        day(start),
        day(end),
    )


@pytest.fixture(scope="module")
def dataset(tmp_path_factory) -> str:
    def make_cleaned_row(
        video_id: str, trending_day: int, views: int, region: str = "US"
    ) -> dict:
        return make_listing(
            video_id=video_id,
            trending_date=day(trending_day),
            views=views,
            region=region,
        )

    videos = [("a", "Old"), ("a", "New"), ("b", None), ("c", "C"), (None, "")]
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        dw_video_dim=[(key, *attributes) for key, attributes in enumerate(videos, 1)],
        dw_channel_dim=[(1, "Channel")],
        dw_category_dim=[(MUSIC, "Music"), (NEWS, "News")],
        dw_region_dim=[(US, "US"), (GB, "GB"), (3, "DE")],
        dw_date_dim=[("20240101", day(1), 2024, 1, 1)],
        dw_video_fact=[
            # One video with two titles, two regions and a duplicate fact row.
            *[_make_fact(1, MUSIC, US, 100, 6, 1, start=3)] * 2,
            _make_fact(2, MUSIC, US, 90, 5, 2, end=9),
            _make_fact(2, MUSIC, GB, 80, 9, 0),
            # Ties with the previous video on views.
            _make_fact(3, MUSIC, US, 100, -1, 4),
            # Likes and dislikes are hidden, and the trending date precedes the publish date.
            _make_fact(4, NEWS, US, 2**40, -1, -1, start=0, end=0),
            # Neither resolves to a video: one has a null video ID, the other an orphan key.
            _make_fact(5, NEWS, GB, 999, 999, 999),
            _make_fact(99, NEWS, GB, 999, 999, 999),
        ],
        cleaned_videos=[
            *[make_cleaned_row("a", 3, 10)] * 2,
            make_cleaned_row("b", 3, 10),
            make_cleaned_row("a", 4, 8),
            make_cleaned_row("a", 4, 7),
            make_cleaned_row("b", 4, 30),
            make_cleaned_row("a", 6, 50),
            make_cleaned_row("a", 5, 20, "GB"),
        ],
        raw_snapshots=[
            *[record()] * 2,
            record(views="12K"),
            record(category_id="2"),
            record(category_id="3"),
            record(title="", source_file="US/b.csv"),
        ],
        category_files=[
            ("US", "", make_category_json(("1", "Music"), ("2", "A"), ("02", "B")))
        ],
    )


def test_top_videos_break_ties_by_id_and_use_first_title(spark, dataset):
    a, b, c = ("a", "Old"), ("b", None), ("c", "C")
    rankings = {
        "views": [(*c, 2**40), (*a, 100), (*b, 100)],
        "likes": [(*a, 9), (*b, -1), (*c, -1)],
        "dislikes": [(*b, 4), (*a, 2), (*c, -1)],
    }
    expected = [
        (metric, rank, *row)
        for metric in rankings
        for rank, row in enumerate(rankings[metric], 1)
    ]
    assert_rows_equal(reports.top_videos(spark, dataset), expected)


def test_category_interest_counts_each_video_once(spark, dataset):
    expected = [("Music", 2, 100 + 100, 9 - 1, 2 + 4, 2), ("News", 1, 2**40, -1, -1, 1)]
    assert_rows_equal(reports.category_interest(spark, dataset), expected)


def test_like_ratio_treats_hidden_votes_as_zero(spark, dataset):
    expected = [
        ("US", "Music", 6, 6, 0.5),
        ("GB", "Music", 9, 0, 1.0),
        ("US", "News", 0, 0, None),
    ]
    assert_rows_equal(reports.like_ratio(spark, dataset), expected)


def test_trending_span_covers_all_titles_of_a_video(spark, dataset):
    assert_rows_equal(
        reports.trending_span(spark, dataset),
        [
            ("US", "a", day(3), day(9), 6, 2),
            ("GB", "a", day(5), day(5), 0, 4),
            ("US", "b", day(5), day(5), 0, 4),
            ("US", "c", day(0), day(0), 0, -1),
        ],
    )


def test_top_channels_sum_peak_video_metrics_per_region(spark, dataset):
    expected = [
        ("US", 1, "Channel", 3, 2**40 + 200, 4, 5),
        ("GB", 1, "Channel", 1, 80, 9, 0),
    ]
    assert_rows_equal(reports.top_channels(spark, dataset), expected)


def test_region_overlap_counts_distinct_videos(spark, dataset):
    assert_rows_equal(
        reports.region_overlap(spark, dataset), [("GB", "US", 1, 2, 1, 0.5)]
    )


def test_rank_changes_use_previous_calendar_day(spark, dataset):
    assert_rows_equal(
        reports.daily_chart_ranks(spark, dataset),
        [
            ("US", day(3), "a", 10, 1, None, None),
            ("US", day(3), "b", 10, 2, None, None),
            ("US", day(4), "b", 30, 1, 2, 1),
            ("US", day(4), "a", 8, 2, 1, -1),
            ("US", day(6), "a", 50, 1, None, None),
            ("GB", day(5), "a", 20, 1, None, None),
        ],
    )


def test_gains_span_missing_days_and_may_be_negative(spark, dataset):
    assert_rows_equal(
        reports.daily_count_gains(spark, dataset).filter(
            "region = 'US' AND video_id = 'a'"
        ),
        [
            ("US", "a", day(3), *[None] * 6, False),
            ("US", "a", day(4), 1, -2, 0, 0, 0, -2.0, True),
            ("US", "a", day(6), 2, 42, 0, 0, 0, 21.0, False),
        ],
    )


def test_region_wide_date_gap_ends_streak(spark, dataset):
    assert_rows_equal(
        reports.trending_streaks(spark, dataset),
        [
            ("US", "a", 1, day(3), day(4), 2, 10, None),
            ("US", "a", 2, day(6), day(6), 1, 50, 1),
            ("US", "b", 1, day(3), day(4), 2, 30, None),
            ("GB", "a", 1, day(5), day(5), 1, 20, None),
        ],
    )


def test_turnover_uses_previous_available_chart(spark, dataset):
    assert_rows_equal(
        reports.chart_turnover(spark, dataset),
        [
            ("US", day(3), 2, 0, 0, 2, 0),
            ("US", day(4), 2, 2, 0, 0, 0),
            ("US", day(6), 1, 1, 1, 0, 0),
            ("GB", day(5), 1, 0, 0, 1, 0),
        ],
    )


def test_reconciliation_counts_dropped_and_duplicated_records(spark, dataset):
    expected = [("US", "US/a.csv", 5, 2, 4, 1), ("US", "US/b.csv", 1, 1, 0, 0)]
    assert_rows_equal(quality.clean_reconciliation(spark, dataset), expected)
