"""Delete a channel and all its videos from the data lake to fulfill a takedown request."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.measures import row_count
from trendstar.operators.joins import lookup_join
from trendstar.schemas import CHANNEL_DIM, VIDEO_DIM, VIDEO_FACT
from trendstar.sinks.tables import StoredTable
from trendstar.sources.dataset import CLEANED_TABLE, RAW_TABLE, warehouse_table_name
from trendstar.storage import frees_scratch, literal_path, materialize


class Lake(NamedTuple):
    """The stored tables that contain channel or video data."""

    raw: StoredTable
    cleaned: StoredTable
    fact: StoredTable
    video_dim: StoredTable
    channel_dim: StoredTable


@frees_scratch
def purge_channel(lake: Lake, channel_title: str, journal_folder: str) -> DataFrame:
    """Delete all rows for a channel and its videos, even if listed under another channel.

    Only partitions with deleted rows are rewritten, and no staged data is left behind. The purge
    also deletes the rows that link videos to the channel, so the video IDs are journaled first.
    Rerun an interrupted purge with the same `journal_folder`.

    Returns `rows_before` and `rows_after` for each `table_name` and `video_id`.
    """
    for table in lake:
        table.create().finish_rewrite()
    video_keys = materialize(lake.video_dim.read().select("video_key", "video_id"))
    counts_before = materialize(_count_rows_by_video(lake, video_keys, "rows_before"))

    title_df = lake.raw.spark.range(1).select(
        F.lit(channel_title).alias("channel_title")
    )
    channel_df = lake.channel_dim.read().filter(F.col("channel_title") == channel_title)
    channel_keys = materialize(channel_df.select("channel_key").distinct())
    title_hash = hashlib.sha256(channel_title.encode()).hexdigest()
    matched_video_ids = _find_videos_to_purge(
        lake, channel_title, channel_keys, video_keys
    )
    video_ids = _merge_with_journal(matched_video_ids, f"{journal_folder}/{title_hash}")
    purge_values = {
        "channel_title": materialize(title_df),
        "channel_key": channel_keys,
        "video_id": video_ids,
        "video_key": materialize(
            video_keys.join(video_ids, "video_id").select("video_key")
        ),
    }
    # Purge the dimensions last, because they supply the keys of the facts to delete.
    for table in lake:
        _delete_matching_rows(table, _narrow_purge_values(table.read(), purge_values))

    counts_after = _count_rows_by_video(lake, video_keys, "rows_after")
    return materialize(
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy("table_name", "video_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            )
        )
    )


def _find_videos_to_purge(
    lake: Lake, channel_title: str, channel_keys: DataFrame, video_keys: DataFrame
) -> DataFrame:
    is_target_channel = F.col("channel_title") == channel_title
    listing_dfs = [
        table.read().filter(is_target_channel).select("video_id")
        for table in (lake.raw, lake.cleaned)
    ]
    channel_facts = lookup_join(
        lake.fact.read(), channel_keys, ["channel_key"], "left_semi"
    )
    videos_with_facts = video_keys.join(
        channel_facts.select("video_key").distinct(), "video_key"
    )
    video_ids = reduce(
        DataFrame.union, listing_dfs, videos_with_facts.select("video_id")
    )
    return video_ids.filter("video_id <> ''").distinct()


def _merge_with_journal(video_ids: DataFrame, folder: str) -> DataFrame:
    video_ids.write.mode("append").parquet(folder)
    journal_df = video_ids.sparkSession.read.schema(video_ids.schema).parquet(
        literal_path(folder)
    )
    return materialize(journal_df.distinct())


def _narrow_purge_values(
    df: DataFrame, purge_values: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Reduce the purge values to a subset that deletes the same rows and can usually be broadcast.

    A channel may have millions of videos, but only those also listed under another channel need
    to be looked up by ID. Finding them shuffles at most the IDs, never full rows.
    """
    first_col, *other_cols = (name for name in purge_values if name in df.columns)
    required_values = {first_col: purge_values[first_col]}
    for name in other_cols:
        remaining_df = lookup_join(
            df.select(first_col, name),
            purge_values[first_col],
            [first_col],
            "left_anti",
        )
        matched_df = lookup_join(
            remaining_df.select(name), purge_values[name], [name], "left_semi"
        )
        required_values[name] = materialize(matched_df.distinct())
    return required_values


def _delete_matching_rows(
    table: StoredTable, purge_values: Mapping[str, DataFrame]
) -> None:
    """Delete rows where any column matches one of its purge values."""

    def flag_matching_rows(df: DataFrame) -> DataFrame:
        purge_cols = [name for name in df.columns if name in purge_values]
        joined_df = df
        for name in purge_cols:
            flagged_values = purge_values[name].withColumn(f"bans_{name}", F.lit(True))
            joined_df = lookup_join(
                joined_df, flagged_values, [name], "left", keys_from=df
            )
        should_delete = F.coalesce(
            *(f"bans_{name}" for name in purge_cols), F.lit(False)
        )
        return joined_df.select(*df.columns, should_delete.alias("is_banned"))

    if partitions := table.partitions_of(
        flag_matching_rows(table.read()).filter("is_banned")
    ):
        retained_df = flag_matching_rows(table.read(partitions)).filter("NOT is_banned")
        table.rewrite(retained_df.drop("is_banned"), may_empty=partitions)
    table.forget_staged_rows()


def _count_rows_by_video(lake: Lake, video_keys: DataFrame, alias: str) -> DataFrame:
    facts = lookup_join(lake.fact.read(), video_keys, ["video_key"], "left")
    dfs_by_table = {
        RAW_TABLE: lake.raw.read(),
        CLEANED_TABLE: lake.cleaned.read(),
        warehouse_table_name(VIDEO_FACT): facts,
        warehouse_table_name(VIDEO_DIM): lake.video_dim.read(),
        warehouse_table_name(CHANNEL_DIM): lake.channel_dim.read(),
    }
    labeled_dfs = (
        df.withColumn("table_name", F.lit(name)) for name, df in dfs_by_table.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.groupBy("table_name", "video_id").agg(row_count(alias))
