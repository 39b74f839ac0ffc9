"""DuckDB batch queries that define the expected final output of each streaming job."""

from trendstar.plans.sql import FACT_MEASURES

DISTINCT_RECORDS = """
SELECT DISTINCT region, video_id, trending_date, title, channel_title, category_id, publish_time,
       views, likes, dislikes, comment_count
FROM raw_snapshots
"""

FACTS_BY_NAME = f"""
SELECT video_id, category_title, channel_title, publish_time, region, {FACT_MEASURES}
FROM cleaned_videos GROUP BY ALL
"""

CATEGORY_WINDOWS = """
SELECT window_start, window_start + 7 AS window_end, region, category_title,
       count(DISTINCT (video_id, trending_date)) AS listings, max(views) AS max_views
FROM (SELECT *, trending_date - unnest(range(7))::int AS window_start FROM cleaned_videos)
GROUP BY ALL
"""

CHANNEL_SESSIONS = """
WITH gaps AS (
    SELECT *, trending_date - lag(trending_date) OVER by_day AS gap
    FROM cleaned_videos WINDOW by_day AS (PARTITION BY region, channel_title ORDER BY trending_date)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER so_far AS spell
    FROM gaps WINDOW so_far AS (PARTITION BY region, channel_title ORDER BY trending_date)
)
SELECT region, channel_title, min(trending_date) AS start_date, max(trending_date) AS end_date,
       count(*) AS row_count, max(views) AS max_views
FROM numbered GROUP BY region, channel_title, spell
"""

VIEW_MILESTONES = """
SELECT video_id, milestone, trending_date AS reached_on, region, views
FROM (SELECT *, unnest([1e5, 1e6, 1e7, 1e8, 1e9])::bigint AS milestone FROM cleaned_videos)
WHERE views >= milestone
QUALIFY 1 = row_number() OVER (
    PARTITION BY video_id, milestone ORDER BY trending_date, region, views DESC
)
"""

DAILY_TOP_VIDEOS = """
SELECT region, trending_date, (row_number() OVER chart)::int AS place, video_id, views
FROM (SELECT region, trending_date, video_id, max(views) AS views FROM cleaned_videos GROUP BY ALL)
WINDOW chart AS (PARTITION BY region, trending_date ORDER BY views DESC, video_id)
QUALIFY place <= 10
"""
