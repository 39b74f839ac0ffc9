"""Tests for building the star schema and publishing it as CSV."""

from __future__ import annotations

import pytest

from tests.builders import day, make_df, make_listing
from tests.compare import assert_rows_equal
from trendstar.plans.star import build_star
from trendstar.schemas import (
    CATEGORY_DIM,
    CHANNEL_DIM,
    CLEANED_SCHEMA,
    DATE_DIM,
    REGION_DIM,
    VIDEO_DIM,
    VIDEO_FACT,
)

# A renamed video whose views and likes peak on different days, and one with empty title fields.
ROWS = [
    make_listing(title="old", trending_date=day(5), views=100, likes=30),
    make_listing(title="new\nline", trending_date=day(6), views=300, likes=20),
    make_listing(title="new\nline", trending_date=day(9), views=200, likes=10),
    make_listing(
        video_id="W", title="", channel_title="", region="GB", publish_time=day(0)
    ),
]
OTHER_FACT = (1, 1, 1, "20231231", 1, 100, 10, 1, 2, day(5), day(5))
STAR = {
    VIDEO_DIM: [(1, "W", ""), (2, "v", "new\nline"), (3, "v", "old")],
    CHANNEL_DIM: [(1, ""), (2, "Channel")],
    CATEGORY_DIM: [(1, "Music")],
    REGION_DIM: [(1, "GB"), (2, "US")],
    DATE_DIM: [("20231231", day(0), 2023, 12, 31), ("20240101", day(1), 2024, 1, 1)],
    VIDEO_FACT: [
        OTHER_FACT,
        (2, 1, 2, "20240101", 2, 300, 30, 1, 2, day(5), day(9)),
        (3, 1, 2, "20240101", 2, 300, 30, 1, 2, day(5), day(9)),
    ],
}


def test_by_title_aggregates_dates_and_peak_metrics_per_title(spark):
    assert_rows_equal(
        build_star(make_df(spark, ROWS, CLEANED_SCHEMA), by_title=True)[VIDEO_FACT],
        [
            OTHER_FACT,
            (2, 1, 2, "20240101", 2, 300, 20, 1, 2, day(6), day(9)),
            (3, 1, 2, "20240101", 2, 100, 30, 1, 2, day(5), day(5)),
        ],
    )
