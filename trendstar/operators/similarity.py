"""Exact Jaccard similarity join using prefix and positional filtering.

The filters follow Xiao et al. (WWW 2008), with the extended prefix of Wang, Li and Feng
(SIGMOD 2012), in which similar sets share two items rather than one.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count
from trendstar.operators.joins import lookup_join, skew_join
from trendstar.operators.ranking import with_group_row_number
from trendstar.storage import materialize


def find_similar_baskets(
    basket_items: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    max_array_size: int = 256,
) -> DataFrame:
    """Return pairs `basket_a` < `basket_b` with `similarity` >= `threshold`, and a `shared` count.

    `basket_items` must be materialized and contain distinct (basket, item) rows. Baskets of up to
    `max_array_size` items are compared as arrays. Larger baskets are joined item by item and are
    never collected into a single row.
    """
    sizes = basket_items.groupBy("basket").agg(row_count("size"))
    largest = materialize(
        sizes.filter(F.col("size") > math.floor(threshold * max_array_size))
    )
    oversized = largest.filter(F.col("size") > max_array_size)
    small_basket_items = lookup_join(basket_items, oversized, ["basket"], "left_anti")
    pairs = _match_small_baskets(small_basket_items, threshold, min_size)
    if not oversized.isEmpty():
        items_with_size = lookup_join(
            basket_items, largest.filter(F.col("size") >= min_size), ["basket"]
        )
        pairs = pairs.unionByName(
            _match_large_baskets(
                materialize(items_with_size), threshold, max_array_size
            )
        )
    return pairs.selectExpr(
        "least(basket_a, basket_b) AS basket_a",
        "greatest(basket_a, basket_b) AS basket_b",
        "int(shared) AS shared",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def _match_small_baskets(
    basket_items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Match baskets by deduplicating on content and comparing only the pairs from `_candidates`."""
    baskets = materialize(_collect_basket_items(basket_items, min_size))
    itemsets = materialize(
        baskets.groupBy("content", "size", "items").agg(row_count("copies"))
    )
    pairs = candidates = materialize(_candidates(itemsets, threshold))
    for side in "ab":
        items = _add_column_suffix(itemsets.drop("copies"), side)
        pairs = lookup_join(pairs, items, [f"content_{side}"], keys_from=candidates)
    matches = (
        pairs.withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
        .filter(_meets_similarity_threshold("shared", threshold))
        .drop("items_a", "items_b")
    )

    baskets_a, baskets_b = (
        _add_column_suffix(baskets.select("content", "basket"), side) for side in "ab"
    )
    matches_with_basket_a = lookup_join(baskets_a, materialize(matches), ["content_a"])
    return (
        skew_join(matches_with_basket_a, baskets_b, ["content_b"], spread_by="basket_a")
        .filter("content_a <> content_b OR basket_a < basket_b")
        .drop("content_a", "content_b")
    )


def _match_large_baskets(
    items_with_size: DataFrame, threshold: Fraction, max_array_size: int
) -> DataFrame:
    """Match baskets larger than `max_array_size` to those of similar size by counting shared items.

    A pair is a candidate only if the baskets' prefixes (their rarest items) overlap.
    """
    frequencies = items_with_size.groupBy("item").agg(row_count("frequency"))
    with_frequency = lookup_join(items_with_size, frequencies, ["item"])
    ranked = with_group_row_number(with_frequency, ["basket"], ["frequency", "item"])
    with_remaining = ranked.selectExpr(
        "basket", "item", "size", "size - position + 1 AS rest"
    )
    in_prefix = f"rest * {threshold.denominator} >= size * {threshold.numerator}"
    prefixes = materialize(with_remaining.filter(in_prefix))
    oversized_prefixes = _add_column_suffix(
        prefixes.filter(F.col("size") > max_array_size), "a", but="item"
    )
    pair_cols = ["basket_a", "basket_b", "size_a", "size_b"]
    candidates = materialize(
        skew_join(
            oversized_prefixes,
            _add_column_suffix(prefixes, "b", but="item"),
            ["item"],
            spread_by="basket_a",
        )
        .filter("size_a > size_b OR (size_a = size_b AND basket_a < basket_b)")
        .filter(_meets_similarity_threshold("least(rest_a, rest_b)", threshold))
        .select(*pair_cols)
        .distinct()
    )
    items_a, items_b = (
        items_with_size.selectExpr(f"basket AS basket_{side}", "item") for side in "ab"
    )
    return (
        skew_join(items_a, candidates, ["basket_a"], spread_by="item")
        .join(items_b, ["basket_b", "item"])
        .groupBy(*pair_cols)
        .agg(row_count("shared"))
        .filter(_meets_similarity_threshold("shared", threshold))
    )


def _collect_basket_items(basket_items: DataFrame, min_size: int) -> DataFrame:
    """Return each basket's `size`, its `items` sorted rarest first, and their hash as `content`."""
    frequencies = materialize(basket_items.groupBy("item").agg(row_count("frequency")))
    items_by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "item")))[
        "item"
    ]
    return (
        lookup_join(basket_items, frequencies, ["item"])
        .groupBy("basket")
        .agg(row_count("size"), items_by_frequency.alias("items"))
        .filter(F.col("size") >= min_size)
        .withColumn("content", F.unhex(F.sha2(F.to_json("items"), 224)))
    )


def _candidates(itemsets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate itemset pairs, including self-pairs only for duplicated itemsets.

    Similar itemsets share two items in their prefixes (their rarest items). The join key is a
    two-item signature, so a single common item does not generate candidates.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_unmatched = f"size - (size * {numerator} + {denominator - 1}) div {denominator}"
    # If one shared item is enough, `second` goes out of bounds and only the first item is hashed.
    signatures = (
        itemsets.withColumn(
            "second", F.expr(f"explode(sequence(1, int({max_unmatched}) + 1))")
        )
        .withColumn("first_item", F.expr("explode(slice(items, 1, second))"))
        .withColumn("signature", F.expr("xxhash64(first_item, get(items, second))"))
        .select("content", "copies", "size", "second", "signature")
    )
    left, right = (
        _add_column_suffix(signatures, side, but="signature") for side in "ab"
    )
    # Positional filter: if these are the first two shared items, the remaining items bound overlap.
    max_overlap = "1 + least(size_a - second_a, size_b - second_b)"
    return (
        skew_join(left, right, ["signature"], spread_by="content_a")
        .filter("content_a < content_b OR (content_a = content_b AND copies_a > 1)")
        .filter(_meets_similarity_threshold(max_overlap, threshold))
        .select("content_a", "content_b")
        .distinct()
    )


def _meets_similarity_threshold(overlap_sql: str, threshold: Fraction) -> Column:
    """Check the Jaccard threshold for sets of `size_a` and `size_b`, using integer arithmetic."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return F.expr(
        f"bigint({overlap_sql}) * {numerator + denominator} >= (size_a + size_b) * {numerator}"
    )


def _add_column_suffix(df: DataFrame, suffix: str, but: str | None = None) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != but}
    )
