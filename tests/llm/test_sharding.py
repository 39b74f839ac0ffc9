"""Tests for the shard lookup table, shard assignment and sharded writes."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from trendstar.errors import SettingError
from trendstar.llm import queries, recipe
from trendstar.llm.sharding import (
    NUM_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)


def test_lookup_table_is_balanced_and_order_independent():
    table = build_lookup_table(range(64))
    assert set(Counter(table).values()) == {1024, 1025}
    assert build_lookup_table(range(63, -1, -1)) == table


def test_removing_shard_reassigns_few_slots_among_remaining_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table([*range(9), *range(10, 64)])
    assert (
        sum(old not in (new, 9) for old, new in zip(before, after)) < 0.01 * NUM_SLOTS
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [([1], 49), ([], 7), ([1, 1], 7), (range(8), 7)]
)
def test_invalid_lookup_table_config_raises(shards, slots):
    with pytest.raises(SettingError):
        build_lookup_table(shards, slots)


def test_duplicate_texts_are_distributed_evenly_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(40_000).selectExpr("id doc_id", "'same' text"), range(8)
    )
    assert "hashpartitioning" not in get_physical_plan(sharded_df)
    assert all(
        4700 < size < 5300
        for _, size in collect_rows(sharded_df.groupBy("shard").count())
    )


def test_edge_case_rows_and_conflicting_columns_round_trip_through_shards(
    spark, tmp_path
):
    texts = {1: generate_text(1), 2: generate_text(2, 100_000)} | EDGE_CASE_TEXTS
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), 1
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), [3, 5], slots=101)
    assert_rows_equal(
        written_df.drop("slot", "shard"), collect_rows(docs.drop("slot", "shard"))
    )
    assert (
        written_df.filter("doc_id = 1").select("slot", "shard").distinct().count() == 1
    )
    assert {path.name for path in tmp_path.glob("shards/*=*")} == {"shard=3", "shard=5"}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert write_shards(corpus(spark, {}), str(tmp_path / "shards"), range(2)).isEmpty()


def test_document_shards_query_matches_lookup_table(
    spark, small_dataset, dataset_texts
):
    actual = collect_rows(queries.document_shards(spark, small_dataset))
    table = build_lookup_table(recipe.SHARDS)
    assert sorted(doc_id for doc_id, *_ in actual) == list(dataset_texts)
    assert all(table[slot] == shard for _, shard, slot, _ in actual)
