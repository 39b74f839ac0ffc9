"""Streaming ingestion jobs that append records to file sinks with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendstar.errors import SettingError
from trendstar.functions.paths import escape_partition_columns
from trendstar.plans.cleaning import clean
from trendstar.schemas import COUNT_COLUMNS
from trendstar.sinks.tables import StoredTable
from trendstar.storage import HadoopPath
from trendstar.streaming.runner import StreamRun, deduplicate_stream

# Two rows are duplicates if the raw string values of these columns are equal.
DEDUP_KEY_COLUMNS = (
    "region",
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    *COUNT_COLUMNS,
)


def append_cleaned(
    records: DataFrame, categories: DataFrame, table: StoredTable, config: StreamRun
) -> StreamingQuery:
    """Clean incoming records and append them to `table`. This stream must be its only writer.

    Restart the stream to pick up a new or changed category document.
    """
    table.create()
    if (
        HadoopPath(table.spark, table.location).subfolders()
        and not table.is_fed_by_stream()
    ):
        raise SettingError(
            f"{table.name} holds rows from batch jobs, which a stream would hide"
        )
    cleaned_df = escape_partition_columns(
        clean(records, categories), table.partition_by
    )
    cleaned_df = cleaned_df.hint("rebalance", *table.partition_by)
    writer = cleaned_df.writeStream.format("parquet").partitionBy(*table.partition_by)
    return config.start(table.spark, writer.option("path", table.location))


def append_deduplicated(
    records: DataFrame, output_dir: str, config: StreamRun
) -> StreamingQuery:
    """Deduplicate records on `DEDUP_KEY_COLUMNS` and append those columns to a Parquet directory."""
    deduplicated_df = deduplicate_stream(records.select(*DEDUP_KEY_COLUMNS))
    writer = deduplicated_df.writeStream.format("parquet").option("path", output_dir)
    return config.start(records.sparkSession, writer)
