"""Level-wise frequent itemset mining based on Eclat (Zaki, 2000)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count
from trendstar.operators.joins import lookup_join, skew_join
from trendstar.storage import materialize

# Each bitmask-encoded basket takes one bit of a 64-bit integer.
MAX_BITMASK_BASKETS = 63
# Maximum length of a sorted run of itemsets that share a basket and prefix.
RUN_SETS = 128


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> list[DataFrame]:
    """Return the itemsets in at least `min_support` baskets, as one DataFrame per size from 1.

    Each result has the sorted `items` and their `support`. `basket_items` must be materialized
    and contain distinct (basket, item) rows. The result is exact. Three optimizations keep the
    work close to the output size:

    - An itemset is a candidate in a basket only if both parents, one item shorter, are frequent.
    - The min_support - 1 largest baskets generate no candidates, since every frequent itemset
      also occurs in another basket. They contribute to its support through a per-item bitmask.
    - Any other large basket is split across tasks.
    """
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(row_count("support"))
        .filter(f"support >= {min_support}")
    )
    levels = [frequent_items.select(F.array("item").alias("items"), "support")]
    filtered_items = lookup_join(
        basket_items, frequent_items.select("item"), ["item"], "left_semi"
    )
    itemsets = _encode_largest_baskets(
        filtered_items, min(min_support - 1, MAX_BITMASK_BASKETS)
    )
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(itemsets)
        frequent = (
            candidates.groupBy("stem", "item", "aside")
            .agg(F.expr("count(1) + bit_count(aside) AS support"))
            .filter(f"support >= {min_support}")
        )
        if size < max_size:
            frequent = materialize(frequent)
            frequent_keys = frequent.select("stem", "item")
            itemsets = lookup_join(
                candidates, frequent_keys, frequent_keys.columns, "left_semi"
            )
        levels.append(
            frequent.selectExpr("array_append(stem, item) AS items", "support")
        )
    return levels


def _encode_largest_baskets(basket_items: DataFrame, num_baskets: int) -> DataFrame:
    """Encode the largest baskets as bitmasks and return the remaining rows as 1-itemsets.

    Each itemset is an `item` with an empty prefix (`stem`). The `aside` bitmask has a bit set for
    each of the largest baskets that contains the item.
    """
    basket_sizes = (
        basket_items.groupBy("basket").count().orderBy(F.desc("count"), "basket")
    )
    largest_ids = [row.basket for row in basket_sizes.take(num_baskets)]
    basket_bit = F.coalesce(
        *(
            F.when(F.col("basket") == basket, 1 << i)
            for i, basket in enumerate(largest_ids)
        ),
        F.lit(0).cast("bigint"),
    )
    is_encoded = F.col("basket").isin(largest_ids)
    masks = (
        basket_items.filter(is_encoded)
        .groupBy("item")
        .agg(F.bit_or(basket_bit).alias("aside"))
    )
    with_masks = lookup_join(
        basket_items.filter(~is_encoded), materialize(masks), ["item"], "left"
    )
    return with_masks.selectExpr(
        "basket",
        "slice(array(item), 1, 0) AS stem",
        "item",
        "coalesce(aside, 0) AS aside",
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate (k+1)-itemsets by joining a basket's k-itemsets that differ only in the last item.

    An itemset is paired only with those later in its own run or in later runs, so each pair is
    generated once, in sorted order.
    """
    rank = F.row_number().over(Window.partitionBy("basket", "stem").orderBy("item"))
    runs = materialize(
        itemsets.withColumn("run", F.ceil(rank / RUN_SETS))
        .groupBy("basket", "stem", "run")
        .agg(F.sort_array(F.collect_list(F.struct("item", "aside"))).alias("ends"))
    )
    next_runs = runs.withColumnsRenamed({"run": "next_run", "ends": "next_ends"})
    later_items_sql = f"slice(next_ends, if(run = next_run, place + 2, 1), {RUN_SETS})"
    return (
        skew_join(runs, next_runs, ["basket", "stem"], spread_by="run", rows_per_key=4)
        .filter("run <= next_run")
        .selectExpr("*", "posexplode(ends) AS (place, own)")
        .selectExpr("basket", "stem", "own", f"inline({later_items_sql})")
        .selectExpr(
            "basket",
            "array_append(stem, own.item) AS stem",
            "item",
            "own.aside & aside AS aside",
        )
    )
