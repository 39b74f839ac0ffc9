"""Jobs that incrementally merge new rows into stored tables instead of rebuilding them.

Each job rewrites only the affected partitions and is safe to rerun if interrupted at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendstar.plans import increments, listings
from trendstar.plans.cleaning import clean
from trendstar.plans.star import (
    FACT_NATURAL_KEY,
    StarSchema,
    build_fact,
    denormalize_facts,
    summarize,
)
from trendstar.schemas import (
    BIGINT,
    CLEANED_SCHEMA,
    CLEANED_PARTITION_COLUMNS,
    DATE_DIM,
    DIMENSIONS,
    KEY_BLOCK,
    PUBLISH_MONTH,
    VIDEO_FACT,
    StarTable,
    struct_of,
)
from trendstar.session import run_concurrently
from trendstar.sinks.tables import StoredTable
from trendstar.storage import frees_scratch, materialize

log = logging.getLogger(__name__)

# Stored dimensions are partitioned by key range, so new keys only affect the last partitions.
KEYS_PER_BLOCK = 50_000_000

DEDUPED = StructType([*CLEANED_SCHEMA, *struct_of(copies=BIGINT, versions=BIGINT)])


def stored_star_table(
    spark: SparkSession, name: str, location: str, table: StarTable
) -> StoredTable:
    """Define a star schema table in the data lake, partitioned to keep merges small."""
    if table == DATE_DIM:
        return StoredTable(spark, name, location, table.schema, ("year",))
    if table == VIDEO_FACT:
        partition_exprs = {PUBLISH_MONTH: "left(publish_time_key, 6)"}
    else:
        partition_exprs = {KEY_BLOCK: f"{table.key} div {KEYS_PER_BLOCK}"}
    return StoredTable(
        spark, name, location, table.schema, tuple(partition_exprs), partition_exprs
    )


def deduped_table(spark: SparkSession, name: str, location: str) -> StoredTable:
    """Define a cleaned table with one row per listing, plus its copy and version counts."""
    return StoredTable(spark, name, location, DEDUPED, CLEANED_PARTITION_COLUMNS)


def write_deduplicated(cleaned_df: DataFrame, table: StoredTable) -> None:
    """Write the preferred row of each listing to a `deduped_table`."""
    table.create().overwrite(listings.dedupe(cleaned_df))


@frees_scratch
def merge_deliveries(
    records: DataFrame,
    categories: DataFrame,
    table: StoredTable,
    *,
    is_deduped: bool = False,
) -> None:
    """Upsert incoming records into the cleaned table, keeping one row per listing.

    A row whose publish month was corrected is removed from its old partition. The whole table is
    scanned for duplicates by default. If it is already deduplicated, as it is after a merge, set
    `is_deduped` to scan and shuffle only the incoming regions and date range.
    """
    table.create().finish_rewrite()
    incoming_df = materialize(clean(records, categories, keep=["delivered_at"]))
    merge_filter = _region_date_range_filter(incoming_df) if is_deduped else F.lit(True)
    affected_df = listings.find_affected_partitions(
        table.read().filter(merge_filter), incoming_df
    )
    partitions = table.partitions_of(affected_df)
    existing_df = table.read(partitions)
    merged_df = listings.get_latest_listings(
        existing_df.filter(merge_filter), incoming_df
    )
    table.rewrite(
        merged_df.union(existing_df.filter(~merge_filter)), may_empty=partitions
    )


@frees_scratch
def extend_dimension(
    cleaned_df: DataFrame, dimension: StarTable, table: StoredTable, facts: DataFrame
) -> DataFrame:
    """Insert new dimension members from cleaned rows; return the full dimension with `is_new`."""
    table.create().finish_rewrite()
    return _insert_new_rows(
        increments.assign_incremental_keys(cleaned_df, dimension, table.read(), facts),
        table,
    )


@frees_scratch
def merge_into_star(
    cleaned_df: DataFrame,
    tables: Mapping[StarTable, StoredTable],
    *,
    is_deduped: bool = False,
) -> DataFrame:
    """Upsert cleaned rows into a stored star schema, preserving its surrogate keys.

    Dimensions are merged before the fact table. Each row counts toward every title its video has
    in the input. Existing facts are deduplicated; set `is_deduped` to skip the duplicate scan if
    the fact table is already deduplicated, as it is after a merge.
    Returns all facts with their `outcome`.
    """
    return _merge_summary(materialize(summarize(cleaned_df)), tables, is_deduped)


@frees_scratch
def merge_stars(
    source_star: StarSchema,
    tables: Mapping[StarTable, StoredTable],
    *,
    is_deduped: bool = False,
) -> DataFrame:
    """Like `merge_into_star`, but for a star schema with its own keys, such as a backfill.

    Facts are matched by natural key. Those with a null natural key column, title or measure are
    dropped, and their count is logged as a warning.
    """
    denormalized_df = materialize(
        denormalize_facts(source_star).withColumnRenamed("video_title", "title")
    )
    summary = denormalized_df.select(
        *FACT_NATURAL_KEY, "title", *VIDEO_FACT.attributes
    ).dropna()
    if dropped_count := denormalized_df.count() - summary.count():
        log.warning(
            "%d facts lack a name or a value, and cannot be merged", dropped_count
        )
    return _merge_summary(summary, tables, is_deduped)


def _region_date_range_filter(df: DataFrame) -> Column:
    """Build a predicate matching the regions and the overall trending date range of `df`."""
    date_col = F.col("trending_date")
    regions, min_date, max_date = df.agg(
        F.collect_set("region"), F.min(date_col), F.max(date_col)
    ).first()
    return F.col("region").isin(regions) & date_col.between(min_date, max_date)


def _merge_summary(
    summary: DataFrame, tables: Mapping[StarTable, StoredTable], is_deduped: bool
) -> DataFrame:
    for table in tables.values():
        table.create().finish_rewrite()
    fact_table = tables[VIDEO_FACT]
    existing_facts = fact_table.read()

    def merge_dimension(dimension: StarTable) -> DataFrame:
        keyed_df = increments.assign_incremental_keys(
            summary, dimension, tables[dimension].read(), existing_facts
        )
        _insert_new_rows(keyed_df, tables[dimension])
        return keyed_df

    incoming_facts = materialize(
        build_fact(
            summary, run_concurrently(fact_table.spark, merge_dimension, DIMENSIONS)
        )
    )
    partitions = fact_table.partitions_of(incoming_facts)
    if not is_deduped:
        key_counts = existing_facts.groupBy(*VIDEO_FACT.primary_key).count()
        partitions |= fact_table.partitions_of(key_counts.filter("count > 1"))
    rewritten_facts = fact_table.rewrite(
        increments.merge_facts(fact_table.read(partitions), incoming_facts)
    )
    return rewritten_facts.union(
        fact_table.read_except(partitions).withColumn("outcome", F.lit("unchanged"))
    )


def _insert_new_rows(keyed_df: DataFrame, table: StoredTable) -> DataFrame:
    """Insert the rows flagged `is_new` and return the full dimension with that flag."""
    new_df = keyed_df.filter("is_new")
    partitions = table.partitions_of(new_df)
    unaffected_df = table.read_except(partitions).withColumn("is_new", F.lit(False))
    if not partitions:
        return unaffected_df
    existing_df = table.read(partitions).withColumn("is_new", F.lit(False))
    return table.rewrite(existing_df.unionByName(new_df)).union(unaffected_df)
