"""Tests for tag analysis cases that the SQL comparison tests do not cover."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.builders import make_df, record
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from trendstar.schemas import RAW_RECORD_SCHEMA
from trendstar.session import session_settings
from trendstar.tags import network, queries, sql


def test_communities_cover_all_tags_and_are_stable_across_plans(
    spark, small_dataset, request
):
    communities_df = queries.tag_communities(spark, small_dataset)
    all_tags_sql = f"SELECT tag, videos FROM ({sql.TAG_INTEREST})"
    assert_matches_sql(
        communities_df.select("tag", "videos"), small_dataset, all_tags_sql
    )

    rows = collect_rows(communities_df)
    sizes = Counter(community for _, _, community, _ in rows)
    assert {
        (tag, size) for tag, _, community, size in rows if tag == community
    } == sizes.items()
    assert max(sizes.values()) < len(rows) / 4 and len(sizes) < len(rows) / 4

    request.getfixturevalue("as_if_large")
    assert_rows_equal(queries.tag_communities(spark, small_dataset), rows)


def test_video_with_many_tags_is_not_exploded_into_pairs(spark):
    # The test would hang if all five billion tag pairs were generated.
    num_tags = 100_000
    skewed_df = spark.range(num_tags).selectExpr(
        "'giant' AS video_id", "concat('t', id) AS tags"
    )
    normal_df = make_df(
        spark,
        [record(video_id=video_id, tags="t0|t1|t2|t3|t4") for video_id in "ab"],
        RAW_RECORD_SCHEMA,
    )
    records_df = normal_df.unionByName(skewed_df, allowMissingColumns=True)

    assert_rows_equal(
        network.tag_pairs(records_df).select("videos", "lift"), [(3, 1.0)] * 10
    )
    assert_rows_equal(network.related_videos(records_df), [("a", "b", 5, 1.0)])
    centrality_rows = collect_rows(network.tag_centrality(records_df, iterations=2))
    assert Counter(degree for _, degree, _ in centrality_rows) == {
        num_tags - 1: num_tags
    }
    assert sum(score for *_, score in centrality_rows) == pytest.approx(1)


def test_videos_sharing_many_tags_are_not_exploded_into_pairs(spark):
    num_tags = 100_000
    shared_tags_df = spark.range(3 * num_tags).selectExpr(
        "string(id % 3) video_id", "string(id DIV 3) tags"
    )
    extra_tags_df = make_df(
        spark,
        [("0", "x|y"), ("1", "x"), ("3", "y|z|7")],
        "video_id string, tags string",
    )
    records_df = make_df(spark, [], RAW_RECORD_SCHEMA).unionByName(
        shared_tags_df.union(extra_tags_df), allowMissingColumns=True
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        degrees = dict(
            collect_rows(network.tag_centrality(records_df, iterations=1).drop("score"))
        )
    assert [degrees.pop(tag) for tag in "xyz7"] == [
        num_tags + 1,
        num_tags + 2,
        2,
        num_tags + 2,
    ]
    assert Counter(degrees.values()) == {num_tags + 1: num_tags - 1}
