"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.operators.joins import lookup_join
from trendstar.storage import drop_materialized, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign each node in the edge list (`a`, `b`) a `component`, identified by one of its nodes.

    Each round contracts every node into its lowest-hash reachable node. This shrinks the graph by
    a constant factor regardless of topology, so a chain of n nodes takes at most about log n
    rounds, each cheaper than the last. Nodes with only self-loops are omitted.
    """
    edges_df = _materialize_canonical_edges(edges_df)
    mappings = []
    while not edges_df.isEmpty():
        mapping_df = materialize(
            _find_min_reachable_nodes(edges_df, seed=len(mappings))
        )
        mappings.append(mapping_df)
        contracted_df = _relabel_merged_nodes(
            _relabel_merged_nodes(edges_df, "a", mapping_df, edges_df),
            "b",
            mapping_df,
            edges_df,
        )
        edges_df, stale_df = _materialize_canonical_edges(contracted_df), edges_df
        drop_materialized(stale_df)
    if not mappings:
        return edges_df.selectExpr("a AS node", "b AS component")
    drop_materialized(edges_df)
    components_df = mappings.pop()
    for prev_mapping_df in reversed(mappings):
        resolved_df = _relabel_merged_nodes(
            prev_mapping_df, "component", components_df, prev_mapping_df
        ).select("node", "component")
        components_df, stale_df = materialize(resolved_df), components_df
        drop_materialized(stale_df, prev_mapping_df)
    return components_df


def _materialize_canonical_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_df.distinct())


def _find_min_reachable_nodes(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable directly or within a single Arrow batch."""

    def to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sort so that each component's lowest-hash node gets its lowest dictionary index.
            sorted_batch = batch.sort_by("rank")
            encoded = pa.concat_arrays(
                [sorted_batch["a"], sorted_batch["b"]]
            ).dictionary_encode()
            a, b = np.split(encoded.indices.to_numpy(), 2)
            root = np.arange(len(encoded.dictionary))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"a": encoded.dictionary.take(root), "b": encoded.dictionary}
            )

    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    lower = F.least(*endpoints)
    higher = F.greatest(*endpoints)
    return (
        edges_df.withColumns(
            {"a": lower["node"], "b": higher["node"], "rank": lower["rank"]}
        )
        .mapInArrow(to_star_edges, edges_df.schema)
        .groupBy(F.col("b").alias("node"))
        .agg(F.min(endpoints[0])["node"].alias("component"))
    )


def _relabel_merged_nodes(
    df: DataFrame, node_col: str, mapping_df: DataFrame, materialized_df: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its merge target, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_into")
    )
    joined_df = lookup_join(
        df, lookup_df, [node_col], "left", keys_from=materialized_df
    )
    return joined_df.withColumn(node_col, F.coalesce("_into", node_col)).drop("_into")
