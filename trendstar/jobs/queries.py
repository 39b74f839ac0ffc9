"""Queries that run a job end to end on a sandboxed dataset and return its stored output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.jobs import compact, merge, purge, repair
from trendstar.jobs.releases import Releases
from trendstar.jobs.resumable import CLEAN, FACT, ResumableRun
from trendstar.operators.joins import lookup_join
from trendstar.plans.star import denormalize_facts
from trendstar.sandbox import Sandbox
from trendstar.schemas import (
    CHANNEL_DIM,
    CLEANED_SCHEMA,
    CLEANED_PARTITION_COLUMNS,
    STAR_TABLES,
    VIDEO_DIM,
    VIDEO_FACT,
    StarTable,
)
from trendstar.session import run_concurrently
from trendstar.sinks.csv_files import write_csv
from trendstar.sinks.warehouse import Warehouse, with_table_name
from trendstar.sources.dataset import (
    categories,
    cleaned_videos,
    read_raw_records,
    read_warehouse_tables,
)
from trendstar.storage import frees_scratch, materialize


def merge_video_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new videos and titles to the warehouse's video dimension, preserving existing keys."""
    table = Sandbox(spark, data_dir).star_tables(VIDEO_DIM)[VIDEO_DIM]
    (facts,) = read_warehouse_tables(spark, data_dir, VIDEO_FACT)
    return merge.extend_dimension(
        cleaned_videos(spark, data_dir), VIDEO_DIM, table, facts
    )


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned rows into the warehouse, preserving keys; return facts with their outcome."""
    tables = Sandbox(spark, data_dir).star_tables(*STAR_TABLES)
    return merge.merge_into_star(cleaned_videos(spark, data_dir), tables)


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected deliveries into the cleaned table, preserving earlier snapshots."""
    table = Sandbox(spark, data_dir).filled_cleaned_table()
    merge.merge_deliveries(
        read_raw_records(spark, data_dir), categories(spark, data_dir), table
    )
    return table.read()


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned rows by listing, with counts that identify conflicting duplicates."""
    table = Sandbox(spark, data_dir).table("deduped_videos", merge.deduped_table)
    merge.write_deduplicated(cleaned_videos(spark, data_dir), table)
    return table.read()


def compact_cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the cleaned table's weekly files; return its rows with per-partition file counts."""
    table = Sandbox(spark, data_dir).weekly_cleaned_table()
    file_counts = compact.compact_table(spark, table.name)
    return lookup_join(table.read(), file_counts, CLEANED_PARTITION_COLUMNS).select(
        *CLEANED_SCHEMA.fieldNames(), "files_before", "files_after"
    )


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a sandbox copy of the warehouse's star schema and return its denormalized facts."""
    sandbox = Sandbox(spark, data_dir)
    tables = sandbox.star_tables(*STAR_TABLES)
    repair.repair_star(tables, sandbox.folder("repairs"))
    return denormalize_facts(
        {table: stored_table.read() for table, stored_table in tables.items()}
    )


def purge_channel(
    spark: SparkSession, data_dir: str, channel_title: str = "Quorvelle Daily"
) -> DataFrame:
    """Purge a channel and its videos from five sandbox tables; return row counts per video."""
    sandbox = Sandbox(spark, data_dir)
    star = sandbox.star_tables(VIDEO_FACT, VIDEO_DIM, CHANNEL_DIM)
    lake = purge.Lake(
        sandbox.filled_raw_table(), sandbox.filled_cleaned_table(), *star.values()
    )
    return purge.purge_channel(lake, channel_title, sandbox.folder("journal"))


def _read_denormalised_facts(warehouse: Warehouse) -> DataFrame:
    """Denormalize facts from materialized table copies, so the result outlives the database."""
    star = run_concurrently(
        warehouse.spark, lambda table: materialize(warehouse.read(table)), STAR_TABLES
    )
    return denormalize_facts(star)
