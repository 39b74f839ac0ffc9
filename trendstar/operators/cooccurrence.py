"""Operators on the co-occurrence graph, where two items are adjacent if they share a basket.

A basket of n items implies n * (n - 1) edges, so the graph is never materialized. These operators
work directly on the bipartite basket-item edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count, totals
from trendstar.operators.bipartite import BipartiteGraph
from trendstar.operators.joins import lookup_join, make_lookup_joiner, skew_join
from trendstar.storage import drop_materialized, materialize

ITERATIONS_PER_CHECKPOINT = 3


def compute_centrality(
    basket_items_df: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the number of `neighbours` and the PageRank `score` of each non-isolated item.

    `basket_items_df` must hold distinct, materialized (basket, item) rows. Edges are weighted by
    the number of shared baskets.
    """
    graph = BipartiteGraph.of(basket_items_df)
    multi_item_edges_df = graph.edges.filter("basket_degree > 1")
    signature_hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), "basket")).alias(salt)
        for salt in ("high", "low")
    )
    items_df = materialize(
        multi_item_edges_df.groupBy("item").agg(
            row_count("baskets"),
            F.expr("sum(basket_degree - 1) AS strength"),
            F.max_by("basket", "basket_degree").alias("home"),
            F.max("basket_degree").alias("home_size"),
            F.struct(*signature_hashes).alias("signature"),
        )
    )
    edges_df = multi_item_edges_df.select("basket", "item")
    scores_df = _compute_page_rank(edges_df, items_df, iterations, damping)
    return graph.with_item_names(
        _count_neighbours(edges_df, items_df).join(scores_df, "item")
    )


def _count_neighbours(edges_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Count each item's distinct neighbours.

    Items with the same baskets share a `signature` and collapse into one weighted equivalence
    class. Neighbours in its largest basket (`home`) are counted without enumerating pairs. This
    keeps the cost linear in the edges for one huge basket or many baskets with a huge overlap.
    """
    representatives_df = materialize(
        items_df.groupBy("signature").agg(
            F.min("item").alias("item"), row_count("weight")
        )
    )
    classes_df = materialize(
        representatives_df.join(items_df.select("item", "home", "home_size"), "item")
    )
    class_edges_df = materialize(
        lookup_join(edges_df, classes_df.drop("signature"), ["item"])
    )
    secondary_edges_df = class_edges_df.filter("basket <> home").select(
        "basket", "item", "home"
    )
    neighbours_df = class_edges_df.selectExpr("basket", "item AS other", "weight")
    pairs_df = (
        skew_join(secondary_edges_df, neighbours_df, ["basket"], spread_by="item")
        .drop("basket")
        .distinct()
    )
    already_counted_df = neighbours_df.selectExpr("basket AS home", "other")
    extra_pairs_df = pairs_df.join(already_counted_df, ["home", "other"], "left_anti")
    class_counts_df = materialize(
        classes_df.selectExpr("item", "home_size - 1 AS neighbours")
        .union(extra_pairs_df.select("item", "weight"))
        .groupBy("item")
        .agg(*totals("neighbours"))
        .join(representatives_df, "item")
        .select("signature", "neighbours")
    )
    return lookup_join(items_df, class_counts_df, ["signature"]).select(
        "item", "neighbours"
    )


def _compute_page_rank(
    edges_df: DataFrame, items_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank by aggregating contributions per basket.

    Each item contributes `score / strength` to each of its baskets, then sums their totals. To
    cancel its own contributions, it also gets a synthetic basket with a negative weight (`draws`).
    """
    num_nodes = max(items_df.count(), 1)
    weighted_edges_df = lookup_join(
        edges_df, items_df.select("item", "strength"), ["item"]
    )
    corrections_df = items_df.selectExpr(
        "-1 - item AS basket", "item", "strength", "-baskets AS draws"
    )
    flows_df = materialize(
        weighted_edges_df.withColumn("draws", F.lit(1)).unionByName(corrections_df)
    )
    join_scores = make_lookup_joiner(flows_df, items_df, ["item"])
    join_basket_totals = make_lookup_joiner(flows_df, flows_df, ["basket"])

    scores_df = checkpoint_df = items_df.select(
        "item", F.lit(1 / num_nodes).alias("score")
    )
    next_score = (1 - damping) / num_nodes + damping * F.expr("sum(pot * draws)")
    for iteration in range(1, iterations + 1):
        totals_df = (
            join_scores(scores_df)
            .groupBy("basket")
            .agg(F.expr("sum(score / strength) AS pot"))
        )
        scores_df = (
            join_basket_totals(totals_df).groupBy("item").agg(next_score.alias("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores_df = materialize(scores_df)
            drop_materialized(checkpoint_df)
            checkpoint_df = scores_df
    return scores_df
