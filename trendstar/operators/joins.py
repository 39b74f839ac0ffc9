"""Equi-joins that check a table's size before broadcasting and salt hot keys to avoid skew."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from trendstar.storage import estimate_memory_bytes, input_files_fit_in

# Only the most frequent keys are salted; any key beyond this limit has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key right at the hot-key threshold.
SAMPLED_ROWS_PER_KEY = 100

Joiner = Callable[[DataFrame], DataFrame]


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a materialized table: by broadcast if it is small, else by salted shuffle.

    A table is small if both its files and its decoded rows fit within the broadcast threshold.
    Measuring the rows evaluates them, so `materialize` a join result first. A table with no input
    files is never broadcast here. `how` is inner, left, left_semi or left_anti. Pass `keys_from`
    to detect hot keys from a DataFrame that is cheaper to scan than `df`.
    """
    return make_lookup_joiner(df, table, on, how, keys_from=keys_from)(table)


def make_lookup_joiner(
    df: DataFrame,
    reference_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> Joiner:
    """Choose a `lookup_join` strategy once, for reuse with tables no larger than `reference_df`."""
    broadcast_threshold = BROADCAST_BYTES.of(df.sparkSession)
    if not input_files_fit_in(reference_df, broadcast_threshold):
        return _make_shuffle_joiner(df, on, how, keys_from)
    if estimate_memory_bytes(reference_df) <= broadcast_threshold:
        return lambda table: df.join(F.broadcast(table), list(on), how)
    # Force a sort-merge join, or Spark would auto-broadcast the table based on its file size.
    join = _make_shuffle_joiner(df, on, how, keys_from)
    return lambda table: join(table.hint("merge"))


def _make_shuffle_joiner(
    df: DataFrame, on: Sequence[str], how: str, keys_from: DataFrame | None
) -> Joiner:
    if df.isStreaming:
        return lambda table: df.join(table, list(on), how)
    spark = df.sparkSession
    min_rows = HOT_KEY_ROWS.of(spark)
    total_rows, hot_keys = _estimate_hot_keys(
        df if keys_from is None else keys_from, on, min_rows
    )
    # Size salt buckets at half an average shuffle partition, but no smaller than `min_rows`.
    bucket_size = max(min_rows, total_rows / SHUFFLE_PARTITIONS.of(spark) / 2)
    salt_counts = {
        key: math.ceil(size / bucket_size)
        for key, size in hot_keys.items()
        if size > bucket_size
    }
    # Hashing row values spreads a key within an input partition, and the partition id separates
    # identical rows across partitions. Both are deterministic across task retries.
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    salt_cols = [f"`{name}`" for name in hashable_cols if df.columns.count(name) == 1]
    return _make_salted_joiner(
        df, on, how, salt_counts, F.xxhash64(F.spark_partition_id(), *salt_cols)
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    rows_per_key: int = 500,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their matches across tasks.

    These keys are small in bytes, so Spark's own skew handling does not detect them. `spread_by`
    is a column of `left` whose values vary within a join key.
    """
    num_partitions = SHUFFLE_PARTITIONS.of(left.sparkSession)
    _, hot_keys = _estimate_hot_keys(left, on, rows_per_key)
    salt_counts = {
        key: min(num_partitions, math.ceil(size / rows_per_key))
        for key, size in hot_keys.items()
    }
    return _make_salted_joiner(
        left, on, "inner", salt_counts, F.xxhash64(spread_by), num_partitions
    )(right)


def _hash_join_key(on: Sequence[str]) -> Column:
    """Return a null-safe hash of the join key that is independent of integer width."""
    return F.xxhash64(*(F.col(name).cast("string") for name in on))


def _estimate_hot_keys(
    df: DataFrame, on: Sequence[str], min_rows: int
) -> tuple[float, dict[int, float]]:
    """Estimate the total row count and the row count of each key hash that exceeds `min_rows`."""
    fraction = min(1.0, SAMPLED_ROWS_PER_KEY / min_rows)
    top_keys = (
        df.select(*on)
        .sample(fraction, seed=0)
        .select(_hash_join_key(on).alias("key"))
        .rollup("key")
        .count()
        .filter(F.col("count") > fraction * min_rows)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    estimated_counts = {key: sample_count / fraction for key, sample_count in top_keys}
    return estimated_counts.pop(None, 0), estimated_counts


def _make_salted_joiner(
    df: DataFrame,
    on: Sequence[str],
    how: str,
    salt_counts: Mapping[int, int],
    salt_hash: Column,
    num_partitions: int | None = None,
) -> Joiner:
    """Build a joiner that salts hot-key rows in `df` and replicates their matches once per salt."""
    if not salt_counts:
        return lambda table: df.join(table, list(on), how)
    values_sql = ", ".join(
        f"({key}L, {num_salts})" for key, num_salts in salt_counts.items()
    )
    hot_keys_df = F.broadcast(
        df.sparkSession.sql(f"VALUES {values_sql} AS hot(_key, _salts)")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.withColumn("_key", _hash_join_key(on)).join(
            hot_keys_df, "_key", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    salted = with_salt(df, F.pmod(salt_hash, num_salts))
    if num_partitions:
        salted = salted.repartition(num_partitions, *on, "_salt")

    def join(table: DataFrame) -> DataFrame:
        replicated = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")

    return join
