"""Incremental star schema updates that preserve existing surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.operators.joins import lookup_join
from trendstar.plans.star import (
    get_distinct_dimension_values,
    fact_measures,
    assign_dimension_keys,
)
from trendstar.schemas import DATE_DIM, VIDEO_DIM, VIDEO_FACT, StarTable
from trendstar.storage import materialize


def assign_incremental_keys(
    df: DataFrame, dimension: StarTable, existing_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return a dimension row per natural key in `df`, flagged `is_new` if not in `existing_df`.

    If a natural key has several surrogate keys, the smallest is used. New keys start after the
    maximum key in the dimension or fact table, so orphaned facts are never linked to a new
    dimension row.
    """
    natural_keys = get_distinct_dimension_values(df, dimension)
    key = dimension.key
    if dimension == DATE_DIM:
        existing_rows = existing_df.select(key, F.lit(False).alias("is_new"))
        return (
            assign_dimension_keys(natural_keys, dimension)
            .join(existing_rows, key, "left")
            .fillna(True, ["is_new"])
        )

    min_keys = existing_df.groupBy(*dimension.attributes).agg(F.min(key).alias(key))
    joined = materialize(natural_keys.join(min_keys, dimension.attributes, "left"))
    max_key = (
        existing_df.select(key).union(fact_df.select(key)).agg(F.max(key)).first()[0]
        or 0
    )
    new_rows = assign_dimension_keys(
        joined.filter(F.isnull(key)), dimension, max_key + 1
    )
    existing_rows = joined.filter(F.isnotnull(key)).withColumn("is_new", F.lit(False))
    return new_rows.withColumn("is_new", F.lit(True)).unionByName(existing_rows)


def merge_facts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert facts into one row per key, with its `outcome`: inserted, updated or unchanged."""
    measures = VIDEO_FACT.attributes
    previous_cols = [f"stored_{name}" for name in measures]
    outcome = (
        F.when(F.isnull(previous_cols[0]), "inserted")
        .when(F.struct(*measures) == F.struct(*previous_cols), "unchanged")
        .otherwise("updated")
    )
    return (
        existing_df.withColumns(
            {alias: F.col(name) for alias, name in zip(previous_cols, measures)}
        )
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*VIDEO_FACT.primary_key)
        .agg(*fact_measures(), *(F.max(name).alias(name) for name in previous_cols))
        .select(*VIDEO_FACT.columns, outcome.alias("outcome"))
    )


def detect_key_drift(existing_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Map existing video dimension keys to rebuilt keys: same, renumbered, removed or added.

    This is a full outer join, written as two joins because Spark cannot split a hot key in a full
    outer join. Many existing rows may have the same natural key, or a null one.
    """
    join_keys = VIDEO_DIM.attributes
    old_df = existing_df.withColumnRenamed("video_key", "old_key")
    new_df = rebuilt_df.withColumnRenamed("video_key", "new_key")
    added_df = new_df.join(old_df.select(*join_keys).distinct(), join_keys, "left_anti")
    status = (
        F.when(F.isnull("old_key"), "added")
        .when(F.isnull("new_key"), "removed")
        .when(F.col("old_key") == F.col("new_key"), "same")
        .otherwise("renumbered")
    )
    return (
        lookup_join(old_df, new_df, join_keys, "left")
        .unionByName(added_df, allowMissingColumns=True)
        .select("old_key", "new_key", *join_keys, status.alias("status"))
    )
