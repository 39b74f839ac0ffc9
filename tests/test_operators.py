"""Tests for the generic operators, using brute-force references and skewed keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from trendstar.operators import itemsets
from trendstar.operators.communities import detect_communities
from trendstar.operators.components import connected_components
from trendstar.operators.itemsets import find_frequent_itemsets
from trendstar.operators.joins import lookup_join, skew_join
from trendstar.operators.ranking import (
    get_top_n_per_group,
    with_group_row_number,
    with_running_totals,
    with_global_row_number,
)
from trendstar.operators.similarity import find_similar_baskets
from trendstar.session import session_settings
from trendstar.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from trendstar.storage import drop_materialized, input_files_fit_in, materialize


def _make_basket_items(spark, baskets: dict[str, set[str]]):
    rows = [
        (basket, item) for basket, items in baskets.items() for item in sorted(items)
    ]
    return materialize(make_df(spark, rows, "basket string, item string"))


def _largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = [1] * 60 + [None] * 50 + [99] * 50 + list(range(2, 12))
    df = make_df(spark, [(key, "same") for key in keys], "key int, note string")
    lookup_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (50, "e")]
    lookup_df = materialize(make_df(spark, lookup_rows, "key bigint, name string"))
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", how)))


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(0, 3000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    lookup_df = materialize(spark.range(-1, 3000).toDF("key"))
    with session_settings(spark, {SHUFFLE_PARTITIONS.name: "12"}):
        assert _largest_task_share(df.join(lookup_df, "key")) > 0.5
        assert _largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.25


def test_lookup_join_broadcasts_only_tables_of_known_size(spark, as_if_large):
    df = spark.range(100)
    materialized_df = materialize(spark.range(100))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, materialized_df, ["id"])
    )
    with session_settings(spark, {BROADCAST_BYTES.name: "100000"}):
        assert "Broadcast" in get_physical_plan(
            lookup_join(df, materialized_df, ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(df, spark.range(100), ["id"])
        )


def test_lookup_join_spreads_hot_key_from_single_input_partition(spark, as_if_large):
    df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "if(id < 1500, -1, id) AS key", "id"
    )
    lookup_df = materialize(spark.range(-1, 3000).toDF("key"))
    with session_settings(spark, {SHUFFLE_PARTITIONS.name: "12"}):
        assert _largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.25


def test_lookup_join_skips_broadcast_when_uncompressed_size_exceeds_threshold(spark):
    lookup_df = materialize(
        spark.range(0, 200, numPartitions=1).withColumn("text", F.lit("x" * 9000))
    )
    with session_settings(spark, {BROADCAST_BYTES.name: "100000"}):
        assert input_files_fit_in(lookup_df, 100_000)
        assert "Broadcast" not in get_physical_plan(
            lookup_join(spark.range(10**6), lookup_df, ["id"], "left")
        )


def test_connected_components_cleans_up_intermediate_files(spark, scratch_root):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        components_df = connected_components(
            spark.range(60).selectExpr("id AS a", "id + 1 AS b")
        )
    assert components_df.count() == 61 and len(list(scratch_root.iterdir())) == 1
    drop_materialized(components_df, spark.range(1))
    assert not any(scratch_root.iterdir())


def test_skew_join_spreads_hot_key_matches_across_partitions(spark, as_if_large):
    df = spark.range(60).selectExpr("id < 57 AS key", "id")
    joined_df = skew_join(
        df, df.toDF("key", "other"), ["key"], spread_by="id", rows_per_key=5
    )
    expected = [
        (a < 57, a, b) for a in range(60) for b in range(60) if (a < 57) == (b < 57)
    ]
    assert_rows_equal(joined_df, expected)
    assert _largest_task_share(joined_df) < 0.9


@pytest.mark.parametrize("tasks", [1, 7, 40])
def test_global_row_numbers_do_not_depend_on_partitioning(spark, as_if_large, tasks):
    rows = [("hot", f"{n}") for n in range(150)] + [
        (name, "") for name in ("", "Z", "\uff5e", "\U0001f600")
    ]
    df = make_df(
        spark, random.Random(tasks).sample(rows, len(rows)), "a string, b string"
    )
    with session_settings(spark, {SHUFFLE_PARTITIONS.name: str(tasks)}):
        numbered_df = with_global_row_number(df, ["a", "b"], "key", start=2**40)
    assert_rows_equal(
        numbered_df, [(*row, key) for key, row in enumerate(sorted(rows), 2**40)]
    )


def test_group_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    sizes = {"a": 1, "hot": 100, "z": 7}
    rows = [(group, value) for group, size in sizes.items() for value in range(size)]
    numbered_df = with_group_row_number(
        make_df(spark, rows, "name string, value int"), ["name"], [F.desc("value")]
    )
    assert_rows_equal(
        numbered_df,
        [(name, value, sizes[name] - value, sizes[name]) for name, value in rows],
    )


def test_running_totals_exceed_int64_without_overflow(spark, as_if_large):
    values = [2**62] * 9 + [-1, 0]
    df = make_df(spark, enumerate(values), "step int, value bigint")
    expected = zip(range(11), values, accumulate(values), [sum(values)] * 11)
    assert_rows_equal(with_running_totals(df, ["step"], ["value"]), expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_n_df = get_top_n_per_group(
        spark.range(100).selectExpr("id < 99 AS hot", "id"), ["hot"], ["id"], 2
    )
    assert_rows_equal(top_n_df, [(True, 0, 1), (True, 1, 2), (False, 99, 1)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_n_df)


@pytest.mark.parametrize("links_per_batch", [4, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, links_per_batch):
    chain = random.Random(3).sample([f"chain {n}" for n in range(80)], 80)
    star = [f"leaf {n}" for n in range(40)]
    cycle = ["", "a\0b", "a\0c"]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", leaf) for leaf in star * 2),
        *combinations(cycle, 2),
        ("loop", "loop"),
        ("loose", None),
    ]
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_batch)}
    with session_settings(spark, arrow_conf):
        actual = collect_rows(
            connected_components(make_df(spark, edges, "a string, b string"))
        )
    nodes_by_component = defaultdict(list)
    for node, component in actual:
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, [*star, "hub"], cycle))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("min_support", [1, 4])
def test_frequent_itemsets_match_brute_force(spark, min_support):
    rng = random.Random(4)
    baskets = {
        f"b{n}": set(rng.sample("abcdefghij", rng.randint(1, 7))) for n in range(25)
    }
    support_counts = Counter(
        subset
        for items in baskets.values()
        for size in (1, 2, 3)
        for subset in combinations(sorted(items), size)
    )
    itemset_dfs = find_frequent_itemsets(
        _make_basket_items(spark, baskets), min_support, max_size=3
    )
    actual = [
        (tuple(items), support)
        for df in itemset_dfs
        for items, support in collect_rows(df)
    ]
    assert_rows_equal(
        actual, [entry for entry in support_counts.items() if entry[1] >= min_support]
    )


def test_chunked_basket_generates_each_candidate_itemset_once(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "RUN_SETS", 2)
    items = "abcdefghijklm"
    *_, triples_df = find_frequent_itemsets(
        _make_basket_items(spark, dict.fromkeys("xyz", set(items))), 2, max_size=3
    )
    actual = [(tuple(triple), support) for triple, support in collect_rows(triples_df)]
    assert_rows_equal(actual, [(triple, 3) for triple in combinations(items, 3)])


@pytest.mark.parametrize(
    ("threshold", "min_size", "max_listed"),
    [
        (Fraction(7, 10), 5, 256),
        (Fraction(7, 10), 5, 7),
        (Fraction(1, 3), 1, 9),
        (Fraction(1), 1, 4),
    ],
)
def test_similar_baskets_match_brute_force(spark, threshold, min_size, max_listed):
    rng = random.Random(5)
    contents = [set(rng.sample("abcdefghijklm", rng.randint(1, 12))) for _ in range(70)]
    baskets = {
        f"b{n:03}": items for n, items in enumerate(contents + contents[:12] * 2)
    }
    expected = [
        (a, b, len(items_a & items_b), len(items_a & items_b) / len(items_a | items_b))
        for (a, items_a), (b, items_b) in combinations(baskets.items(), 2)
        if min(len(items_a), len(items_b)) >= min_size
        and len(items_a & items_b) >= threshold * len(items_a | items_b)
    ]
    assert_rows_equal(
        find_similar_baskets(
            _make_basket_items(spark, baskets), threshold, min_size, max_listed
        ),
        expected,
    )


def test_detects_planted_communities_despite_hub_item(spark):
    rng = random.Random(6)
    communities = [[f"{prefix}{n}" for n in range(10)] for prefix in "abcdef"]
    baskets = {
        f"b{n}": {*rng.sample(communities[n % 6], 5), "everywhere"} for n in range(180)
    }
    baskets["apart"] = {"lonely"}
    labels_df = detect_communities(_make_basket_items(spark, baskets), resolution=2.0)
    labels = dict(collect_rows(labels_df.select("item", "label")))
    assert len(labels) == 62
    assert all(
        len({labels[item] for item in community}) == 1 for community in communities
    )
    assert (
        len({labels[community[0]] for community in communities} | {labels["lonely"]})
        == 7
    )
