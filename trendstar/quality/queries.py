"""Data quality queries for a dataset's raw deliveries, cleaned table and warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendstar.plans.cleaning import clean
from trendstar.quality import deliveries, partitions
from trendstar.sandbox import Sandbox
from trendstar.schemas import STAR_TABLES
from trendstar.session import run_concurrently
from trendstar.sinks.tables import read_catalog_table
from trendstar.sources import dataset
from trendstar.sources.dataset import (
    categories,
    cleaned_videos,
    read_raw_records,
    read_warehouse_tables,
)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per source file to show where a malformed cell forces a string type."""
    return deliveries.infer_types(read_raw_records(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length per region and raw column."""
    return deliveries.profile_columns(read_raw_records(spark, data_dir))


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily deliveries per region, showing missing dates and late-arriving data."""
    return deliveries.build_delivery_calendar(read_raw_records(spark, data_dir))


def clean_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw, dropped and cleaned row counts for each source file."""
    return deliveries.reconcile_row_counts(
        read_raw_records(spark, data_dir), categories(spark, data_dir)
    )


def category_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag category ids that are missing, duplicated, unused or named differently across regions."""
    return deliveries.audit_categories(
        read_raw_records(spark, data_dir), categories(spark, data_dir)
    )


def catalog_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned table through the catalog and report each partition's size and date range."""
    table = Sandbox(spark, data_dir).filled_cleaned_table()
    return partitions.build_partition_inventory(read_catalog_table(spark, table.name))


def overwrite_loss_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the partitions a rerun would create, keep or replace, and the listings it would lose."""
    new_df = clean(read_raw_records(spark, data_dir), categories(spark, data_dir))
    return partitions.preview_overwrite(cleaned_videos(spark, data_dir), new_df)
