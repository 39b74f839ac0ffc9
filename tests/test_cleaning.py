"""Tests for cleaning and repairing raw records. The invalid records are synthetic."""

from __future__ import annotations

from tests.builders import (
    CATEGORIES_SCHEMA,
    as_tuples,
    data_files,
    day,
    make_df,
    make_listing,
    record,
)
from tests.compare import assert_rows_equal, get_physical_plan
from trendstar.plans.cleaning import CELL_PARSERS, parse_cell, clean
from trendstar.plans.repair import repair_records
from trendstar.schemas import RAW_RECORD_SCHEMA
from trendstar.sources import dataset

CATEGORY_ROWS = [
    ("US", 1, "Music"),
    ("GB", 1, "Film"),
    ("US", 2, "News"),
    ("US", 2, "Talk"),
    ("US", 3, None),
]

REJECTION_CASES = [
    (record(video_id=""), "video_id", "missing"),
    (record(title=None, views="oops"), "title", "missing"),
    (record(channel_title=""), "channel_title", "missing"),
    (record(category_id="music"), "category_id", "unreadable"),
    (record(category_id="3"), "category_id", "unknown"),
    (record(region="NZ", likes=None), "category_id", "unknown"),
    (record(publish_time="unknown"), "publish_time", "unreadable"),
    (record(trending_date="24.31.04"), "trending_date", "unreadable"),
    (record(comment_count=" "), "comment_count", "unreadable"),
]


def test_clean_casts_records_and_joins_category_titles_by_region(spark):
    records = [
        record(),
        record(),
        record(region="GB"),
        record(category_id=" 02"),
        record(title='  He said "hi"\n ', channel_title="None "),
        record(title="   ", views=str(2**40), likes="-1"),
        *(invalid_record for invalid_record, *_ in REJECTION_CASES),
    ]
    expected = [
        make_listing(),
        make_listing(),
        make_listing(region="GB", category_title="Film"),
        make_listing(category_title="News"),
        make_listing(category_title="Talk"),
        make_listing(title='He said "hi"\n', channel_title="None "),
        make_listing(title="", views=2**40, likes=-1),
    ]
    cleaned_df = clean(
        make_df(spark, records, RAW_RECORD_SCHEMA),
        make_df(spark, CATEGORY_ROWS, CATEGORIES_SCHEMA),
    )
    assert_rows_equal(cleaned_df, as_tuples(expected))


def test_clean_parses_each_column_once_and_prunes_unused_columns(spark, small_dataset):
    raw_df = dataset.read_raw_records(spark, small_dataset)
    plan = get_physical_plan(
        clean(raw_df, make_df(spark, CATEGORY_ROWS, CATEGORIES_SCHEMA))
    )
    parsed_df = raw_df.withColumns({name: parse_cell(name) for name in CELL_PARSERS})
    assert plan.count("RLIKE") == get_physical_plan(parsed_df).count("RLIKE")
    assert "description" not in plan


def test_rejected_record_is_repaired_only_from_same_video_and_date(spark):
    records = [
        record(region="GB", views="300", likes="30", title="Donor"),
        record(region="GB", views="200", likes="99"),
        record(likes="12K", title=None),
        record(likes="12K", trending_date="24.06.01"),
        record(likes="12K", video_id="w"),
        record(likes="12K", category_id=None),
    ]
    repaired_df = repair_records(
        make_df(spark, records, RAW_RECORD_SCHEMA),
        make_df(spark, CATEGORY_ROWS, CATEGORIES_SCHEMA),
    )
    assert_rows_equal(
        repaired_df, [(*make_listing(likes=30, title="Donor").values(), "likes,title")]
    )
