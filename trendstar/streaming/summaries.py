"""Streaming queries that incrementally update summary tables from cleaned rows.

Every summary is a mergeable aggregate. Each micro-batch is therefore pre-aggregated, and its cost
is proportional to its own size and to the partitions it updates.
Each table is partitioned by a `period`: month, week or day. Tables that grow with the number of
videos or channels are also hash-partitioned into `buckets`. Tune both for a few files per partition.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from trendstar.functions.measures import max_counts, row_count, totals
from trendstar.operators.ranking import get_top_n_per_group
from trendstar.plans.star import FACT_NATURAL_KEY, to_daily_facts, fact_measures
from trendstar.schemas import (
    BIGINT,
    CLEANED_SCHEMA,
    DATE,
    INT,
    TEXT,
    VIDEO_FACT,
    struct_of,
)
from trendstar.sinks.tables import Partition, StoredTable
from trendstar.streaming.runner import (
    StreamRun,
    foreach_batch_idempotent,
    deduplicate_stream,
    merge_batches,
)

NAMED_FACTS_SCHEMA = StructType(
    [CLEANED_SCHEMA[name] for name in FACT_NATURAL_KEY]
    + [VIDEO_FACT.schema[name] for name in VIDEO_FACT.attributes]
    + [StructField("is_pending", BooleanType())]
)
WINDOWS_SCHEMA = struct_of(
    window_start=DATE,
    window_end=DATE,
    region=TEXT,
    category_title=TEXT,
    listings=BIGINT,
    max_views=BIGINT,
)
SESSIONS_SCHEMA = struct_of(
    region=TEXT,
    channel_title=TEXT,
    start_date=DATE,
    end_date=DATE,
    row_count=BIGINT,
    max_views=BIGINT,
)
MILESTONES_SCHEMA = struct_of(
    video_id=TEXT, milestone=BIGINT, reached_on=DATE, region=TEXT, views=BIGINT
)
DAILY_TOP_SCHEMA = struct_of(
    region=TEXT, trending_date=DATE, place=INT, video_id=TEXT, views=BIGINT
)

VIEW_MILESTONES = (100_000, 1_000_000, 10_000_000, 100_000_000, 1_000_000_000)

# SQL templates that truncate a date to the start of its period.
PERIOD_START_TEMPLATES = {
    "month": "trunc({}, 'month')",
    "week": "trunc({}, 'week')",
    "day": "{}",
}
NUM_BUCKETS = 8


class FactsTable(StoredTable):
    """Merge-on-read table of facts and their pending updates, identified by natural key.

    `read` merges the updates. Direct file readers must take each fact's maxima to do the same.
    """

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        return _aggregate_facts(super().read(partitions))

    def absorb(
        self, updates_df: DataFrame, batch_label: str | None, max_pending_ratio: float
    ) -> None:
        """Append updates, or compact a partition instead if it would exceed `max_pending_ratio`."""
        pending_counts = self.rows_by_partition(updates_df)
        existing_df = super().read(pending_counts)
        compacted_counts = self.rows_by_partition(existing_df.filter("NOT is_pending"))
        pending_counts += self.rows_by_partition(existing_df.filter("is_pending"))
        to_compact = {
            partition
            for partition, count in pending_counts.items()
            if count > max_pending_ratio * compacted_counts[partition]
        }
        if pending_counts.keys() - to_compact:
            append_df = updates_df.filter(~self.belongs_in(to_compact))
            self.append(append_df.withColumn("is_pending", F.lit(True)))
        self._fold(
            to_compact, updates_df.filter(self.belongs_in(to_compact)), batch_label
        )

    def settle(self) -> None:
        """Compact all pending updates, leaving one stored row per fact."""
        self.finish_rewrite()
        if to_compact := self.partitions_of(super().read().filter("is_pending")):
            self._fold(to_compact, self.read(()), self.last_label())

    def _fold(
        self, partitions: set[Partition], updates_df: DataFrame, batch_label: str | None
    ) -> None:
        combined_df = (
            super().read(partitions).drop("is_pending").unionByName(updates_df)
        )
        self.rewrite(
            _aggregate_facts(combined_df).withColumn("is_pending", F.lit(False)),
            label=batch_label,
        )


def facts_table(
    spark: SparkSession,
    name: str,
    location: str,
    period: str = "month",
    buckets: int = 1,
) -> FactsTable:
    """Return the target table for `track_facts`."""
    partition_exprs = _build_partition_exprs(
        {period: "publish_time"}, period, "video_id", buckets
    )
    return FactsTable(
        spark,
        name,
        location,
        NAMED_FACTS_SCHEMA,
        tuple(partition_exprs),
        partition_exprs,
    )


def track_facts(
    cleaned: DataFrame,
    table: FactsTable,
    run: StreamRun,
    max_pending_ratio: float = 0.5,
) -> StreamingQuery:
    """Maintain each fact's peak counts and first and last trending dates, by natural key.

    A daily trending list has videos from all publish periods, so merging each batch in place would
    rewrite most of the table. A partition is compacted only when its ratio of pending updates to
    facts exceeds `max_pending_ratio`, which bounds write amplification. Replays are safe because
    duplicate updates do not change any maximum.
    """

    def write_batch(updates_df: DataFrame, batch_label: str) -> None:
        table.absorb(updates_df, batch_label, max_pending_ratio)

    return foreach_batch_idempotent(
        to_daily_facts(cleaned), table, run, _aggregate_facts, write_batch
    )


def _aggregate_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*FACT_NATURAL_KEY).agg(*fact_measures())


def windows_table(
    spark: SparkSession,
    name: str,
    location: str,
    period: str = "month",
    buckets: int = 1,
) -> StoredTable:
    """Return the target table for `track_category_windows`."""
    partition_exprs = _build_partition_exprs(
        {period: "window_start"}, period, "region", buckets
    )
    return StoredTable(
        spark, name, location, WINDOWS_SCHEMA, tuple(partition_exprs), partition_exprs
    )


def track_category_windows(
    cleaned: DataFrame, table: StoredTable, run: StreamRun, days: int = 7
) -> StreamingQuery:
    """Maintain listing counts and max views per region and category in windows that slide daily.

    Deduplicating listings requires streaming state. Spark emits the windows updated by each
    batch; neither metric ever decreases, so the maximum is always the latest value.
    """
    group_cols = ["region", "category_title"]
    new_listings_df = deduplicate_stream(
        cleaned.select(*group_cols, "trending_date", "video_id")
    )
    updated_windows_df = (
        cleaned.select(*group_cols, "trending_date", "views")
        .unionByName(new_listings_df, allowMissingColumns=True)
        .withColumn("midnight", F.col("trending_date").cast("timestamp_ntz"))
        .groupBy(F.window("midnight", f"{days} days", "1 day"), *group_cols)
        .agg(F.count("video_id").alias("listings"), F.max("views").alias("max_views"))
    )

    def flatten_window(batch_df: DataFrame) -> DataFrame:
        bounds = {
            f"window_{bound}": F.col("window")[bound].cast("date")
            for bound in ("start", "end")
        }
        return batch_df.withColumns(bounds).drop("window")

    def merge_windows(windows_df: DataFrame) -> DataFrame:
        grouped = windows_df.groupBy("window_start", "window_end", *group_cols)
        return grouped.agg(*max_counts("listings", "max_views"))

    merge_keys = ["window_start", *group_cols]
    return merge_batches(
        updated_windows_df,
        table,
        run,
        key=merge_keys,
        summarize=flatten_window,
        combine=merge_windows,
    )


def sessions_table(
    spark: SparkSession,
    name: str,
    location: str,
    period: str = "month",
    buckets: int = NUM_BUCKETS,
) -> StoredTable:
    """Return the target table for `track_channel_sessions`."""
    date_cols = {"last_period": "end_date", "first_period": "start_date"}
    partition_exprs = _build_partition_exprs(
        date_cols, period, "channel_title", buckets
    )
    return StoredTable(
        spark, name, location, SESSIONS_SCHEMA, tuple(partition_exprs), partition_exprs
    )


def track_channel_sessions(
    cleaned: DataFrame, table: StoredTable, run: StreamRun, max_gap_days: int = 3
) -> StreamingQuery:
    """Maintain activity sessions per channel and region, including open sessions.

    Each day starts as its own session and is merged with any within `max_gap_days`, so
    late-arriving data can also merge two stored sessions. The table is partitioned by session start
    and end, so only partitions that overlap a batch's dates are read.
    """
    channel_keys = ["region", "channel_title"]

    def build_daily_sessions(batch_df: DataFrame) -> DataFrame:
        grouped = batch_df.groupBy(
            *channel_keys, F.col("trending_date").alias("start_date")
        )
        daily_df = grouped.agg(
            row_count("row_count"), F.max("views").alias("max_views")
        )
        return daily_df.withColumn("end_date", F.col("start_date"))

    def read_candidate_sessions(updates_df: DataFrame) -> DataFrame:
        padded_df = updates_df.withColumns(
            {
                "start_date": F.date_sub("start_date", max_gap_days),
                "end_date": F.date_add("end_date", max_gap_days),
            }
        )
        return table.read_where(
            _overlaps_any(table.partitions_of(padded_df), table.partition_by)
        )

    def merge_sessions(sessions_df: DataFrame) -> DataFrame:
        channel_window = Window.partitionBy(*channel_keys).orderBy(
            "start_date", "end_date"
        )
        prev_max_end = F.max("end_date").over(
            channel_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "after_gap", F.datediff("start_date", prev_max_end) > max_gap_days
            )
            .withColumn("session", F.count_if("after_gap").over(channel_window))
            .groupBy(*channel_keys, "session")
            .agg(
                F.min("start_date").alias("start_date"),
                *max_counts("end_date", "max_views"),
                *totals("row_count"),
            )
        )

    return merge_batches(
        cleaned,
        table,
        run,
        key=channel_keys,
        summarize=build_daily_sessions,
        combine=merge_sessions,
        reach=read_candidate_sessions,
    )


def _overlaps_any(
    intervals: Collection[Partition], partition_by: Sequence[str]
) -> Column:
    """Return a predicate for session partitions that overlap any interval in the same bucket."""

    def overlaps(interval: Column) -> Column:
        periods_overlap = (interval.first_period <= F.col("last_period")) & (
            interval.last_period >= F.col("first_period")
        )
        return (
            periods_overlap & (interval.bucket == F.col("bucket"))
            if "bucket" in partition_by
            else periods_overlap
        )

    json_schema = (
        "array<struct<first_period: string, last_period: string, bucket: string>>"
    )
    return F.exists(
        F.from_json(F.lit(f"[{','.join(intervals)}]"), json_schema), overlaps
    )


def milestones_table(
    spark: SparkSession,
    name: str,
    location: str,
    period: str = "month",
    buckets: int = NUM_BUCKETS,
) -> StoredTable:
    """Return the target table for `track_view_milestones`."""
    partition_exprs = _build_partition_exprs(
        {period: "reached_on"}, period, "video_id", buckets
    )
    return StoredTable(
        spark,
        name,
        location,
        MILESTONES_SCHEMA,
        tuple(partition_exprs),
        partition_exprs,
    )


def track_view_milestones(
    cleaned: DataFrame,
    table: StoredTable,
    run: StreamRun,
    milestones: Sequence[int] = VIEW_MILESTONES,
) -> StreamingQuery:
    """Maintain each video's first record at or above each milestone, correcting for late data.

    Records are ordered by date, then region, then descending views. The streaming state holds
    the dates of all qualifying records, which determine the partitions to read.
    """
    merge_keys = ["video_id", "milestone"]
    reached_df = (
        cleaned.withColumnRenamed("trending_date", "reached_on")
        .withColumn(
            "milestone", F.explode(F.lit(list(milestones)).cast("array<bigint>"))
        )
        .filter("views >= milestone")
    )

    first_record = F.min(
        F.struct("reached_on", "region", F.bitwise_not("views"), "views")
    ).alias("first")
    output_cols = [*merge_keys, "first.reached_on", "first.region", "first.views"]
    running_agg_df = reached_df.groupBy(*merge_keys).agg(
        first_record, F.collect_set("reached_on").alias("seen_on")
    )

    def read_candidate_milestones(updates_df: DataFrame) -> DataFrame:
        exploded_df = updates_df.withColumn("reached_on", F.explode("seen_on"))
        return table.read(table.partitions_of(exploded_df))

    return merge_batches(
        running_agg_df,
        table,
        run,
        key=merge_keys,
        summarize=lambda batch_df: batch_df.select(*output_cols, "seen_on"),
        combine=lambda df: df.groupBy(*merge_keys)
        .agg(first_record)
        .select(*output_cols),
        reach=read_candidate_milestones,
    )


def daily_top_table(
    spark: SparkSession,
    name: str,
    location: str,
    period: str = "month",
    buckets: int = 1,
) -> StoredTable:
    """Return the target table for `track_daily_top_videos`."""
    partition_exprs = _build_partition_exprs(
        {period: "trending_date"}, period, "region", buckets
    )
    return StoredTable(
        spark, name, location, DAILY_TOP_SCHEMA, tuple(partition_exprs), partition_exprs
    )


def track_daily_top_videos(
    cleaned: DataFrame, table: StoredTable, run: StreamRun, top_n: int = 10
) -> StreamingQuery:
    """Maintain the `top_n` most viewed videos per region and day.

    A video's daily view count is a maximum, so it never decreases. A video that drops out of the
    top N can only re-enter through a new row, so only the top N rows need to be stored.
    """
    group_cols = ["region", "trending_date"]

    def get_top_videos(df: DataFrame) -> DataFrame:
        videos_df = df.groupBy(*group_cols, "video_id").agg(*max_counts("views"))
        return get_top_n_per_group(
            videos_df, group_cols, [F.desc("views"), "video_id"], top_n
        )

    return merge_batches(
        cleaned,
        table,
        run,
        key=group_cols,
        summarize=get_top_videos,
        combine=get_top_videos,
    )


def _build_partition_exprs(
    days: dict[str, str], period: str, bucket_col: str, buckets: int
) -> dict[str, str]:
    """Map partition columns to SQL: a period start per entry in `days`, and an optional bucket."""
    period_exprs = {
        name: PERIOD_START_TEMPLATES[period].format(date_col)
        for name, date_col in days.items()
    }
    return period_exprs | (
        {"bucket": f"pmod(xxhash64({bucket_col}), {buckets})"} if buckets > 1 else {}
    )


# Maps each summary name to its streaming query function and target table factory.
SUMMARIES = {
    "facts": (track_facts, facts_table),
    "windows": (track_category_windows, windows_table),
    "sessions": (track_channel_sessions, sessions_table),
    "milestones": (track_view_milestones, milestones_table),
    "top": (track_daily_top_videos, daily_top_table),
}
