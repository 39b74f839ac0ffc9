"""Tests for sketch-based estimates, including inputs too large for the sketches to be exact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.builders import day, make_df, make_listing
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from trendstar.reports import estimates, queries
from trendstar.schemas import CLEANED_SCHEMA, COUNT_COLUMNS

EXACT_REACH_SQL = """
SELECT region, trending_month, count(DISTINCT video_id) AS videos,
       count(DISTINCT channel_title) AS channels
FROM (SELECT *, date_trunc('month', trending_date)::date AS trending_month FROM cleaned_videos)
GROUP BY CUBE (region, trending_month)
"""


def _make_large_df(spark):
    return spark.range(240_000).selectExpr(
        "string(id div 3) AS video_id",
        "if(id % 3 = 0, '', string(id % 30011)) AS channel_title",
        "if(id % 7 = 0, 'GB', 'US') AS region",
        "date_add(DATE'2024-01-01', int(id % 50)) AS trending_date",
        "id * id AS views",
        "xxhash64(id) AS likes",
        "id % 3 - 1 AS dislikes",
        "0L AS comment_count",
    )


def _assert_quantiles_within_tolerance(quantiles_df, cleaned_df) -> None:
    by_region = dict(
        iter(
            cleaned_df.select("region", *COUNT_COLUMNS)
            .toArrow()
            .to_pandas()
            .groupby("region")
        )
    )
    actual = collect_rows(quantiles_df)
    assert len(actual) == len(by_region) * len(COUNT_COLUMNS) * 5
    for region, metric, percentile, row_count, estimate in actual:
        values = by_region[region][metric].to_numpy()
        assert row_count == len(values) and estimate in values
        assert np.mean(values < estimate) <= percentile / 100 + 0.002
        assert np.mean(values <= estimate) >= percentile / 100 - 0.002


def test_distinct_counts_are_exact_on_low_cardinality_edge_cases(spark, odd_dataset):
    assert_matches_sql(
        queries.approx_distinct_reach(spark, odd_dataset), odd_dataset, EXACT_REACH_SQL
    )


def test_reach_is_within_five_percent_with_bounded_sketch_size(spark):
    df = _make_large_df(spark)
    sketches = estimates.build_daily_reach_sketches(df)
    assert sketches.agg(F.max(F.length("videos"))).first()[0] < 17_000
    exact_df = df.cube("region", F.trunc("trending_date", "month")).agg(
        F.count_distinct("video_id"), F.count_distinct("channel_title")
    )
    expected = {row[:2]: row[2:] for row in collect_rows(exact_df)}
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.estimate_distinct_reach(sketches))
    }
    assert actual.keys() == expected.keys()
    assert all(
        np.allclose(actual[group], expected[group], rtol=0.05) for group in expected
    )


def test_new_month_sketches_merge_with_stored_sketches(spark, new_table):
    table = new_table(estimates.reach_table).create()
    february_rows = [
        make_listing(trending_date=day(40)),
        make_listing(video_id="w", trending_date=day(41)),
    ]
    for rows in ([make_listing()], february_rows):
        table.overwrite_partitions(
            estimates.build_daily_reach_sketches(make_df(spark, rows, CLEANED_SCHEMA))
        )
    all_regions_df = estimates.estimate_distinct_reach(table.read()).where(
        "region IS NULL"
    )
    assert_rows_equal(
        all_regions_df,
        [(None, day(1), 1, 1), (None, day(32), 2, 1), (None, None, 2, 1)],
    )


def test_quantiles_are_within_rank_error_on_large_input(spark):
    _assert_quantiles_within_tolerance(
        estimates.estimate_count_quantiles(_make_large_df(spark)), _make_large_df(spark)
    )


def test_quantiles_are_within_rank_error_on_edge_case_rows(spark, odd_dataset):
    cleaned_df = spark.read.parquet(f"{odd_dataset}/cleaned_videos.parquet")
    _assert_quantiles_within_tolerance(
        queries.approx_count_quantiles(spark, odd_dataset), cleaned_df
    )
