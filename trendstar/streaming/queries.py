"""Queries that replay a dataset through a streaming job and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstar.sandbox import Sandbox, files_per_batch
from trendstar.sinks.tables import StoredTable
from trendstar.sources.csv_files import read_lines
from trendstar.sources.dataset import cleaned_videos, read_raw_records
from trendstar.storage import literal_path
from trendstar.streaming import ingest, summaries


def stream_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean source files as they arrive, appending each row exactly once to a new cleaned table."""
    sandbox = Sandbox(spark, data_dir)
    landing = sandbox.landing_of_records()
    table = sandbox.new_cleaned_table()
    stream = landing.arriving_records(
        files_per_batch(read_lines(spark, [landing.root]))
    )
    config = sandbox.stream_run()
    ingest.append_cleaned(
        stream, landing.categories(), table, config
    ).awaitTermination()
    return table.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records, regardless of how often or how late they are redelivered."""
    sandbox = Sandbox(spark, data_dir)
    stream = sandbox.replay(
        read_raw_records(spark, data_dir).select(*ingest.DEDUP_KEY_COLUMNS)
    )
    output_dir = sandbox.folder("first_deliveries")
    config = sandbox.stream_run()
    ingest.append_deduplicated(stream, output_dir, config).awaitTermination()
    return spark.read.schema(stream.schema).parquet(literal_path(output_dir))


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert peak counts and trending dates into the fact table as cleaned rows arrive."""
    facts = _replay_cleaned(spark, data_dir, "facts")
    facts.settle()
    return facts.read()


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by region and category over a sliding seven-day window."""
    return _replay_cleaned(spark, data_dir, "windows").read()


def stream_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trending dates by region and channel, with a maximum gap of three days."""
    return _replay_cleaned(spark, data_dir, "sessions").read()


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the date and region in which each video first reached each view milestone."""
    return _replay_cleaned(spark, data_dir, "milestones").read()


def stream_daily_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each region's daily top ten videos as new and corrected rows arrive."""
    return _replay_cleaned(spark, data_dir, "top").read()


def _replay_cleaned(
    spark: SparkSession, data_dir: str, summary_name: str
) -> StoredTable:
    start_query, table_spec = summaries.SUMMARIES[summary_name]
    sandbox = Sandbox(spark, data_dir)
    stream = sandbox.replay(cleaned_videos(spark, data_dir))
    table = sandbox.table("summary", table_spec)
    start_query(stream, table, sandbox.stream_run()).awaitTermination()
    return table
