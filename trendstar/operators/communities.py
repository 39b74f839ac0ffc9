"""Community detection by modularity optimisation on the bipartite basket-item graph.

Alternates label propagation for bipartite modularity (Barber and Clark, 2009) with community
merging (Liu and Murata, 2010). Nodes on the same side are never adjacent, so an entire side can
be updated synchronously without conflicts.
Every step is linear in the number of (basket, item) rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count, totals
from trendstar.operators.bipartite import BipartiteGraph
from trendstar.operators.joins import lookup_join, make_lookup_joiner
from trendstar.storage import drop_materialized, materialize


def detect_communities(
    basket_items_df: DataFrame, resolution: float, merge_rounds: int = 2
) -> DataFrame:
    """Return each item's numeric community `label` and its `degree` (basket count).

    `basket_items_df` must hold distinct, materialized (basket, item) rows. A higher `resolution`
    or fewer `merge_rounds` gives smaller communities. The result does not depend on row order or
    partitioning.
    """
    graph = BipartiteGraph.of(basket_items_df)
    detector = _CommunityDetector(graph, resolution)
    item_label_counts_df = detector.ties("item", detector.seeded_baskets())
    for _ in range(merge_rounds):
        item_labels_df = materialize(detector.best_labels(item_label_counts_df, "item"))
        community_edges_df = detector.edges_between(
            item_labels_df, item_label_counts_df
        )
        basket_label_counts_df = detector.ties(
            "basket", detector.merged(item_labels_df, community_edges_df)
        )
        drop_materialized(item_label_counts_df, item_labels_df, community_edges_df)
        item_label_counts_df = detector.ties(
            "item", detector.best_labels(basket_label_counts_df, "basket")
        )
        drop_materialized(basket_label_counts_df)
    return graph.with_item_names(detector.best_labels(item_label_counts_df, "item"))


class _CommunityDetector:
    """Label propagation and community merge steps for one graph."""

    def __init__(self, graph: BipartiteGraph, resolution: float):
        self._nodes = graph.nodes
        self._across = {
            side: make_lookup_joiner(graph.edges, graph.nodes[other_side], [other_side])
            for side, other_side in (("item", "basket"), ("basket", "item"))
        }
        # Expected edge count between two degree-1 nodes under the null model, times the resolution.
        self._chance = resolution / max(graph.edges.count(), 1)

    def seeded_baskets(self) -> DataFrame:
        """Seed each basket with the label of its item whose degree is nearest sqrt(basket count).

        Distance is measured on a log scale. Rare items would seed many tiny communities, and the
        most common items carry little information.
        """
        target_degree = math.sqrt(max(self._nodes["basket"].count(), 1))
        labels_df = self._nodes["item"].select(
            "item", F.xxhash64("name").alias("label")
        )
        score = -F.abs(F.log(F.col("item_degree") / target_degree))
        return (
            self._across["basket"](labels_df)
            .groupBy("basket")
            .agg(_argmax_label("label", score))
        )

    def ties(self, side: str, neighbour_labels_df: DataFrame) -> DataFrame:
        """Count the `edges` from each node on `side` to each label on the opposite side."""
        labelled_df = self._across[side](neighbour_labels_df.drop("degree"))
        node_cols = [side, F.col(f"{side}_degree").alias("degree")]
        return materialize(
            labelled_df.groupBy(*node_cols, "label").agg(row_count("edges"))
        )

    def best_labels(self, label_counts_df: DataFrame, side: str) -> DataFrame:
        """Assign each node the label with the highest modularity gain."""
        volumes_df = label_counts_df.groupBy("label").agg(F.sum("edges").alias("mass"))
        gain = F.col("edges") - self._chance * F.col("degree") * F.col("mass")
        candidates_df = lookup_join(label_counts_df, volumes_df, ["label"])
        return candidates_df.groupBy(side, "degree").agg(_argmax_label("label", gain))

    def edges_between(
        self, item_labels_df: DataFrame, label_counts_df: DataFrame
    ) -> DataFrame:
        """Count edges from the items of community `a` to the baskets of `b`, and vice versa."""
        communities_df = item_labels_df.select("item", F.col("label").alias("home"))
        both_directions = F.expr(
            "stack(2, home, label, edges, 0L, label, home, 0L, edges) AS (a, b, outward, inward)"
        )
        edges_df = lookup_join(label_counts_df, communities_df, ["item"]).select(
            both_directions
        )
        return materialize(edges_df.groupBy("a", "b").agg(*totals("outward", "inward")))

    def merged(self, item_labels_df: DataFrame, between: DataFrame) -> DataFrame:
        """Merge each community into the larger one with the highest positive gain, if any."""
        materialized_df = between
        volumes_df = materialized_df.groupBy("a").agg(*totals("outward", "inward"))
        for endpoint in "ab":
            lookup_df = volumes_df.toDF(
                endpoint, f"items_{endpoint}", f"baskets_{endpoint}"
            )
            between = lookup_join(
                between, lookup_df, [endpoint], keys_from=materialized_df
            )
        expected = F.expr("double(items_a) * baskets_b + double(items_b) * baskets_a")
        gain = F.expr("outward + inward") - self._chance * expected
        merges_df = (
            between.filter(gain > 0)
            .filter("array(items_a + baskets_a, a) < array(items_b + baskets_b, b)")
            .groupBy(F.col("a").alias("label"))
            .agg(_argmax_label("b", gain))
        )
        joined_df = lookup_join(item_labels_df, merges_df, ["label"], "left")
        return joined_df.select("item", F.coalesce("b", "label").alias("label"))


def _argmax_label(label_col: str, score: Column) -> Column:
    """Return the label with the highest score, breaking ties by the larger label."""
    return F.max(F.struct(score, label_col))[label_col].alias(label_col)
