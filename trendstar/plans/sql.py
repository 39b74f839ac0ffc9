"""Simple DuckDB SQL reference implementations for testing the cleaning and star schema plans."""

from trendstar.schemas import COUNT_COLUMNS
from trendstar.sources.sql import (
    CATEGORY_ITEMS,
    PUBLISH_TIME_EXPR,
    TRENDING_DATE_EXPR,
    parse_integer_sql,
)

TYPED_RECORDS = f"""
SELECT region, source_file, delivered_at, record AS cells,
       nullif(video_id, '') AS video_id,
       trim(nullif(title, ''), ' ') AS title,
       nullif(channel_title, '') AS channel_title,
       {parse_integer_sql("category_id", "int")} AS category_id,
       ({PUBLISH_TIME_EXPR})::date AS publish_time,
       {TRENDING_DATE_EXPR} AS trending_date,
       {parse_integer_sql("views")} AS views,
       {parse_integer_sql("likes")} AS likes,
       {parse_integer_sql("dislikes")} AS dislikes,
       {parse_integer_sql("comment_count")} AS comment_count
FROM raw_snapshots AS record
"""

VALID_CELLS_PREDICATE = """
video_id IS NOT NULL AND title IS NOT NULL AND channel_title IS NOT NULL
AND publish_time IS NOT NULL AND trending_date IS NOT NULL AND views IS NOT NULL
AND likes IS NOT NULL AND dislikes IS NOT NULL AND comment_count IS NOT NULL
"""

CLEANED_DELIVERIES = f"""
SELECT video_id, title, channel_title, category_title, publish_time, trending_date,
       views, likes, dislikes, comment_count, region,
       year(publish_time)::int AS year, month(publish_time)::int AS month, delivered_at
FROM ({TYPED_RECORDS}) JOIN ({CATEGORY_ITEMS}) USING (region, category_id)
WHERE category_title IS NOT NULL AND {VALID_CELLS_PREDICATE}
"""

CLEANED_RECORDS = f"SELECT * EXCLUDE (delivered_at) FROM ({CLEANED_DELIVERIES})"

_REGION_INDEPENDENT_COLUMNS = (*COUNT_COLUMNS, "title", "channel_title", "publish_time")
_COALESCED_COLUMNS = ", ".join(
    f"coalesce(own.{name}, donor.{name}) AS {name}"
    for name in _REGION_INDEPENDENT_COLUMNS
)
_NULL_COLUMN_LABELS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in _REGION_INDEPENDENT_COLUMNS
)

REPAIRED_ROWS = f"""
WITH typed AS (SELECT *, concat_ws(',', {_NULL_COLUMN_LABELS}) AS faults FROM ({TYPED_RECORDS})),
donor AS (
    FROM typed WHERE faults = ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY video_id, trending_date ORDER BY ({", ".join(_REGION_INDEPENDENT_COLUMNS)}) DESC
    )
), filled AS (
    SELECT video_id, trending_date, own.region, own.category_id, own.faults, {_COALESCED_COLUMNS}
    FROM typed AS own JOIN donor USING (video_id, trending_date) WHERE own.faults <> ''
)
SELECT video_id, title, channel_title, category_title, publish_time, trending_date,
       views, likes, dislikes, comment_count, region, year(publish_time)::int AS year,
       month(publish_time)::int AS month, faults AS repaired_columns
FROM filled JOIN ({CATEGORY_ITEMS}) USING (region, category_id) WHERE category_title IS NOT NULL
"""


def _video_dimension_sql(cleaned_table: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY video_id, title) AS video_key, video_id, title AS video_title
    FROM (SELECT DISTINCT video_id, title FROM {cleaned_table})
    """


def _name_dimension_sql(cleaned_table: str, key_col: str, name_col: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {name_col}) AS {key_col}, {name_col}
    FROM (SELECT DISTINCT {name_col} FROM {cleaned_table})
    """


def keyed_rows_sql(cleaned_query: str) -> str:
    """Return SQL that joins the rows of `cleaned_query` to the dimensions built from them."""
    return f"""
    WITH cleaned AS ({cleaned_query})
    SELECT *, strftime(publish_time, '%Y%m%d') AS publish_time_key
    FROM cleaned
    JOIN ({_video_dimension_sql("cleaned")}) USING (video_id)
    JOIN ({_name_dimension_sql("cleaned", "channel_key", "channel_title")}) USING (channel_title)
    JOIN ({_name_dimension_sql("cleaned", "category_key", "category_title")}) USING (category_title)
    JOIN ({_name_dimension_sql("cleaned", "region_key", "region")}) USING (region)
    """


FACT_KEYS = "video_key, category_key, channel_key, publish_time_key, region_key"
PEAK_COUNTS = """
max(views) AS views, max(likes) AS likes, max(dislikes) AS dislikes,
max(comment_count) AS comment_count
"""
FACT_MEASURES = f"""
{PEAK_COUNTS}, min(trending_date) AS start_trending_date, max(trending_date) AS end_trending_date
"""


def facts(cleaned_query: str) -> str:
    """Return SQL that builds the fact table from the rows of `cleaned_query`."""
    return f"SELECT {FACT_KEYS}, {FACT_MEASURES} FROM ({keyed_rows_sql(cleaned_query)}) GROUP BY ALL"


VIDEO_DIMENSION = _video_dimension_sql("cleaned_videos")
CHANNEL_DIMENSION = _name_dimension_sql(
    "cleaned_videos", "channel_key", "channel_title"
)
CATEGORY_DIMENSION = _name_dimension_sql(
    "cleaned_videos", "category_key", "category_title"
)
REGION_DIMENSION = _name_dimension_sql("cleaned_videos", "region_key", "region")

DATE_DIMENSION = """
SELECT DISTINCT strftime(publish_time, '%Y%m%d') AS publish_time_key, publish_time,
       year(publish_time)::int AS year, month(publish_time)::int AS month,
       day(publish_time)::int AS day
FROM cleaned_videos
"""

DAILY_ROWS_WITH_KEYS = f"""
SELECT {FACT_KEYS}, trending_date, views, likes, dislikes, comment_count
FROM ({keyed_rows_sql("FROM cleaned_videos")})
"""

FACTS_BY_VIDEO = facts("FROM cleaned_videos")

FACTS_BY_TITLE = f"""
SELECT {FACT_KEYS}, {FACT_MEASURES}
FROM ({keyed_rows_sql("FROM cleaned_videos")})
WHERE title = video_title
GROUP BY ALL
"""

VIDEO_KEY_DRIFT = f"""
SELECT stored.video_key AS old_key, rebuilt.video_key AS new_key, video_id, video_title,
       CASE WHEN new_key IS NULL THEN 'removed' WHEN old_key IS NULL THEN 'added'
            WHEN old_key = new_key THEN 'same' ELSE 'renumbered' END AS status
FROM dw_video_dim AS stored FULL JOIN ({VIDEO_DIMENSION}) AS rebuilt USING (video_id, video_title)
"""

VIDEO_TITLE_HISTORY = """
WITH days AS (
    SELECT video_id, trending_date, first(title ORDER BY views DESC, title) AS title
    FROM cleaned_videos GROUP BY ALL
), changes AS (
    FROM days
    QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY video_id ORDER BY trending_date)
)
SELECT video_id, (row_number() OVER by_day)::int AS version, title AS video_title,
       trending_date AS valid_from, lead(trending_date) OVER by_day AS valid_to
FROM changes WINDOW by_day AS (PARTITION BY video_id ORDER BY trending_date)
"""
