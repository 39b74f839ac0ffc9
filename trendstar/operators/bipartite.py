"""A compact bipartite basket-item graph for iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count
from trendstar.operators.joins import lookup_join
from trendstar.session import run_concurrently
from trendstar.storage import materialize

SIDES = ("item", "basket")


@dataclass(frozen=True)
class BipartiteGraph:
    """A graph that replaces node names with numeric ids to reduce join and shuffle sizes.

    `nodes[side]` has the columns `<side>` (the id), `name` and `<side>_degree`. `edges` has the
    ids and degrees of both endpoints. Ids are non-negative.
    """

    nodes: dict[str, DataFrame]
    edges: DataFrame

    @classmethod
    def of(cls, basket_items_df: DataFrame) -> BipartiteGraph:
        """Build the graph from distinct, materialized (basket, item) rows."""

        def build_nodes(side: str) -> DataFrame:
            degrees_df = basket_items_df.groupBy(F.col(side).alias("name")).agg(
                row_count(f"{side}_degree")
            )
            return materialize(
                degrees_df.withColumn(side, F.monotonically_increasing_id())
            )

        nodes = run_concurrently(basket_items_df.sparkSession, build_nodes, SIDES)
        edges_df = named_edges_df = basket_items_df.withColumnsRenamed(
            {side: f"{side}_name" for side in SIDES}
        )
        for side in SIDES:
            name_col = f"{side}_name"
            ids_df = nodes[side].withColumnRenamed("name", name_col)
            edges_df = lookup_join(
                edges_df, ids_df, [name_col], keys_from=named_edges_df
            ).drop(name_col)
        return cls(nodes, materialize(edges_df))

    def with_item_names(self, df: DataFrame) -> DataFrame:
        """Replace item ids with their names in a DataFrame with one row per `item`."""
        names_df = self.nodes["item"].select("item", "name")
        return df.join(names_df, "item").withColumn("item", F.col("name")).drop("name")
