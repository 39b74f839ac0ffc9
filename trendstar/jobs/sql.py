"""Reference DuckDB queries for each job's expected output, used to test the jobs."""

from trendstar.plans.sql import (
    CLEANED_DELIVERIES,
    CLEANED_RECORDS,
    FACT_KEYS,
    FACT_MEASURES,
    PEAK_COUNTS,
    TYPED_RECORDS,
    facts,
    keyed_rows_sql,
)
from trendstar.sources.sql import CATEGORY_ITEMS


def _partition_overwrite_sql(new_rows: str) -> str:
    return f"""
    WITH new_rows AS ({new_rows})
    FROM new_rows
    UNION ALL BY NAME
    FROM cleaned_videos ANTI JOIN new_rows USING (region, year, month)
    """


def _extended_dimension_sql(dimension: str, key: str, natural_key: str) -> str:
    """Build SQL that appends new dimension members, keyed after the highest surrogate key in use."""
    return f"""
    SELECT *, false AS is_new FROM {dimension}
    UNION ALL
    SELECT row_number() OVER (ORDER BY {natural_key}) + (
               SELECT coalesce(max({key}), 0)
               FROM (SELECT {key} FROM {dimension} UNION ALL SELECT {key} FROM dw_video_fact)
           ), {natural_key}, true
    FROM (SELECT DISTINCT {natural_key} FROM (SELECT *, title AS video_title FROM cleaned_videos))
    ANTI JOIN {dimension} USING ({natural_key})
    """


def _min_keys_sql(dimension: str, key: str, natural_key: str) -> str:
    extended = _extended_dimension_sql(dimension, key, natural_key)
    return f"SELECT {natural_key}, min({key}) AS {key} FROM ({extended}) GROUP BY ALL"


CLEANED_ROWS = "SELECT * FROM cleaned_videos"
CLEANED_AFTER_REGION_RERUN = _partition_overwrite_sql(
    f"FROM ({CLEANED_RECORDS}) WHERE region = 'US'"
)
FACTS_OF_DELIVERIES = facts(CLEANED_RECORDS)
FACTS_AFTER_FULL_RERUN = facts(_partition_overwrite_sql(CLEANED_RECORDS))

FACTS_WITH_NAMES = f"""
SELECT {FACT_KEYS}, {FACT_MEASURES},
       video_id, video_title, channel_title, category_title, region, publish_time
FROM ({keyed_rows_sql("FROM cleaned_videos")})
GROUP BY ALL
"""

REJECTED_RECORDS = f"""
WITH known AS (
    SELECT DISTINCT region, category_id, true AS is_known
    FROM ({CATEGORY_ITEMS}) WHERE category_title IS NOT NULL
), judged AS (
    SELECT *, CASE
        WHEN video_id IS NULL THEN 'video_id'
        WHEN title IS NULL THEN 'title'
        WHEN channel_title IS NULL THEN 'channel_title'
        WHEN is_known IS NULL THEN 'category_id'
        WHEN publish_time IS NULL THEN 'publish_time'
        WHEN trending_date IS NULL THEN 'trending_date'
        WHEN views IS NULL THEN 'views'
        WHEN likes IS NULL THEN 'likes'
        WHEN dislikes IS NULL THEN 'dislikes'
        WHEN comment_count IS NULL THEN 'comment_count'
    END AS bad_column
    FROM ({TYPED_RECORDS}) LEFT JOIN known USING (region, category_id)
)
SELECT region, source_file, cells.video_id AS video_id, bad_column,
       json_extract_string(to_json(cells), bad_column) AS bad_value,
       CASE WHEN coalesce(bad_value, '') = '' THEN 'missing'
            WHEN bad_column = 'category_id' AND category_id IS NOT NULL THEN 'unknown'
            ELSE 'unreadable' END AS problem
FROM judged WHERE bad_column IS NOT NULL
"""

MERGED_VIDEO_DIMENSION = _extended_dimension_sql(
    "dw_video_dim", "video_key", "video_id, video_title"
)

MERGED_FACTS = f"""
WITH both_sides AS (
    FROM dw_video_fact
    UNION ALL
    SELECT video_key, category_key, channel_key, strftime(publish_time, '%Y%m%d'), region_key,
           views, likes, dislikes, comment_count, trending_date, trending_date
    FROM cleaned_videos
    JOIN (SELECT DISTINCT video_id, title AS video_title FROM cleaned_videos) USING (video_id)
    JOIN ({_min_keys_sql("dw_video_dim", "video_key", "video_id, video_title")})
        USING (video_id, video_title)
    JOIN ({_min_keys_sql("dw_channel_dim", "channel_key", "channel_title")}) USING (channel_title)
    JOIN ({_min_keys_sql("dw_category_dim", "category_key", "category_title")})
        USING (category_title)
    JOIN ({_min_keys_sql("dw_region_dim", "region_key", "region")}) USING (region)
), merged AS (
    SELECT {FACT_KEYS}, {PEAK_COUNTS}, min(start_trending_date) AS start_trending_date,
           max(end_trending_date) AS end_trending_date
    FROM both_sides GROUP BY ALL
)
SELECT merged.*,
       CASE WHEN stored.views IS NULL THEN 'inserted' WHEN stored = merged THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged LEFT JOIN (SELECT DISTINCT * FROM dw_video_fact) AS stored USING ({FACT_KEYS})
"""

_DEDUP_ORDER = """
views DESC, likes DESC, dislikes DESC, comment_count DESC, title DESC, channel_title DESC,
category_title DESC, publish_time DESC, year DESC, month DESC
"""

MERGED_LISTINGS = f"""
SELECT * EXCLUDE (delivered_at)
FROM (FROM cleaned_videos UNION ALL BY NAME {CLEANED_DELIVERIES})
QUALIFY 1 = row_number() OVER (
    PARTITION BY region, video_id, trending_date
    ORDER BY delivered_at DESC NULLS LAST, {_DEDUP_ORDER}
)
"""

DEDUPED_LISTINGS = f"""
SELECT *, count(*) OVER listing AS copies, count(DISTINCT cleaned_videos) OVER listing AS versions
FROM cleaned_videos
WINDOW listing AS (PARTITION BY region, video_id, trending_date)
QUALIFY 1 = row_number() OVER (listing ORDER BY {_DEDUP_ORDER})
"""

_KEY_NAMES = (
    "video_id, video_title, channel_title, category_title, region, publish_time"
)
_MEASURES = (
    "views, likes, dislikes, comment_count, start_trending_date, end_trending_date"
)


def _named_facts(cleaned_sql: str) -> str:
    return f"SELECT {_KEY_NAMES}, {FACT_MEASURES} FROM ({keyed_rows_sql(cleaned_sql)}) GROUP BY ALL"


CHANGES_BETWEEN_RELEASES = f"""
WITH earlier AS ({_named_facts("FROM cleaned_videos")}),
later AS ({_named_facts(_partition_overwrite_sql(CLEANED_RECORDS))})
SELECT {_KEY_NAMES}, if(is_in_both, 'before', 'removed') AS change, {_MEASURES}
FROM (FROM earlier EXCEPT FROM later)
LEFT JOIN (SELECT {_KEY_NAMES}, true AS is_in_both FROM later) USING ({_KEY_NAMES})
UNION ALL
SELECT {_KEY_NAMES}, if(is_in_both, 'after', 'added'), {_MEASURES}
FROM (FROM later EXCEPT FROM earlier)
LEFT JOIN (SELECT {_KEY_NAMES}, true AS is_in_both FROM earlier) USING ({_KEY_NAMES})
"""

COMPACTED_ROWS = """
SELECT *, count(DISTINCT date_trunc('week', trending_date)) OVER folder AS files_before,
       ceil(count(*) OVER folder / 1000000)::bigint AS files_after
FROM cleaned_videos WINDOW folder AS (PARTITION BY region, year, month)
"""


def _repaired_dimension_sql(dimension: str, *columns: str) -> str:
    """Build a join that maps each key in use (`old_key`) to its repaired key and attributes."""
    key = f"{dimension}_key"
    column_list = ", ".join(columns)
    coalesced_columns = ", ".join(
        f"coalesce({name}, '(unknown)') AS {name}" for name in columns
    )
    return f"""
    JOIN (
        SELECT {key} AS old_key, {column_list},
               if('(unknown)' IN ({column_list}), {key}, min({key}) OVER (PARTITION BY {column_list})) AS key
        FROM (
            SELECT {key}, {coalesced_columns}
            FROM dw_{dimension}_dim
            FULL JOIN (SELECT DISTINCT {key} FROM dw_video_fact) USING ({key})
        )
    ) AS {dimension}_row ON {dimension}_row.old_key = fact.{key}
    """


REPAIRED_FACTS = f"""
SELECT video_row.key AS video_key, category_row.key AS category_key, channel_row.key AS channel_key,
       publish_time_key, region_row.key AS region_key, {PEAK_COUNTS},
       min(start_trending_date) AS start_trending_date, max(end_trending_date) AS end_trending_date,
       {_KEY_NAMES}
FROM (
    SELECT dw_video_fact.*, coalesce(publish_time, if(
        publish_time_key SIMILAR TO '[0-9]{{8}}',
        try_strptime(publish_time_key, '%Y%m%d')::date, NULL
    )) AS publish_time
    FROM dw_video_fact LEFT JOIN dw_date_dim USING (publish_time_key)
) AS fact
{_repaired_dimension_sql("video", "video_id", "video_title")}
{_repaired_dimension_sql("channel", "channel_title")}
{_repaired_dimension_sql("category", "category_title")}
{_repaired_dimension_sql("region", "region")}
WHERE publish_time IS NOT NULL
GROUP BY ALL
"""


def purge_counts_sql(channel_title: str) -> str:
    """Build SQL for row counts per table and video, before and after a channel is purged."""
    channel_predicate = f"channel_title = '{channel_title}'"
    return f"""
    WITH held AS (
        SELECT 'raw_snapshots' AS table_name, video_id, {channel_predicate} AS is_own FROM raw_snapshots
        UNION ALL SELECT 'cleaned_videos', video_id, {channel_predicate} FROM cleaned_videos
        UNION ALL SELECT 'dw_video_dim', video_id, false FROM dw_video_dim
        UNION ALL SELECT 'dw_channel_dim', NULL, {channel_predicate} FROM dw_channel_dim
        UNION ALL SELECT 'dw_video_fact', video_id, {channel_predicate} FROM dw_video_fact
        LEFT JOIN dw_video_dim USING (video_key) LEFT JOIN dw_channel_dim USING (channel_key)
    )
    SELECT table_name, video_id, count(*) AS rows_before, count(*) FILTER (
        (is_own OR video_id IN (SELECT video_id FROM held WHERE is_own AND video_id <> ''))
        IS NOT TRUE
    ) AS rows_after
    FROM held GROUP BY ALL
    """


PURGE_COUNTS = purge_counts_sql("Quorvelle Daily")
