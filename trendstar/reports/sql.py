"""Straightforward DuckDB SQL reference implementations used to test the reports."""

from trendstar.plans.sql import PEAK_COUNTS
from trendstar.reports.categories import MAIN_REGIONS
from trendstar.sources.sql import PUBLISH_TIME_EXPR, parse_integer_sql

# Maps each attribute to its dimension table and join key.
_DIMENSION_JOINS = {
    "video_id": "dw_video_dim USING (video_key)",
    "channel_title": "dw_channel_dim USING (channel_key)",
    "category_title": "dw_category_dim USING (category_key)",
    "region": "dw_region_dim USING (region_key)",
    "publish_time": "dw_date_dim USING (publish_time_key)",
}


def _denormalized_facts_sql(*extra_columns: str) -> str:
    columns = ("video_id", *extra_columns)
    joins = " ".join(f"JOIN {_DIMENSION_JOINS[column]}" for column in columns)
    return f"(FROM dw_video_fact {joins} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in columns)})"


_FLOORED_PEAKS = """
greatest(max(views), 0) AS views, greatest(max(likes), 0) AS likes,
greatest(max(dislikes), 0) AS dislikes, greatest(max(comment_count), 0) AS comment_count
"""
_INTEREST_AGGREGATES = """
count(*) AS videos, sum(views)::bigint AS views, sum(likes)::bigint AS likes,
sum(dislikes)::bigint AS dislikes
"""
_LISTINGS = f"""
(SELECT region, video_id, trending_date, {PEAK_COUNTS} FROM cleaned_videos GROUP BY ALL)
"""
_DEBUTS = "(SELECT video_id, region, min(trending_date) AS debut FROM cleaned_videos GROUP BY ALL)"
_CATEGORY_VIDEOS = f"""
(SELECT category_title, video_id, {_FLOORED_PEAKS} FROM cleaned_videos GROUP BY 1, 2)
"""

TOP_VIDEOS = f"""
WITH titles AS (
    SELECT video_id, first(video_title ORDER BY video_key) AS video_title
    FROM dw_video_dim GROUP BY ALL
), peaks AS (
    FROM (SELECT video_id, {PEAK_COUNTS} FROM {_denormalized_facts_sql()} GROUP BY ALL)
    UNPIVOT (peak FOR metric IN (views, likes, dislikes))
)
SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY peak DESC, video_id))::int AS place,
       video_id, video_title, peak
FROM peaks JOIN titles USING (video_id) QUALIFY place <= 10
"""

CATEGORY_INTEREST = f"""
SELECT category_title, {_INTEREST_AGGREGATES}, sum(comment_count)::bigint AS comment_count
FROM (SELECT category_title, video_id, {PEAK_COUNTS} FROM {_denormalized_facts_sql("category_title")} GROUP BY ALL)
GROUP BY ALL
"""

LIKE_RATIO = f"""
SELECT region, category_title, sum(likes)::bigint AS likes, sum(dislikes)::bigint AS dislikes,
       sum(likes) / nullif(sum(likes + dislikes), 0) AS like_share
FROM (
    SELECT region, category_title, video_id, {_FLOORED_PEAKS}
    FROM {_denormalized_facts_sql("category_title", "region")} GROUP BY 1, 2, 3
)
GROUP BY 1, 2
"""

TRENDING_SPAN = f"""
SELECT region, video_id, min(start_trending_date) AS start_trending_date,
       max(end_trending_date) AS end_trending_date,
       (max(end_trending_date) - min(start_trending_date))::int AS span_days,
       (min(start_trending_date) - min(publish_time))::int AS wait_days
FROM {_denormalized_facts_sql("region", "publish_time")} GROUP BY 1, 2
"""

TOP_CHANNELS = f"""
WITH videos AS (
    SELECT region, channel_title, video_id, {PEAK_COUNTS}
    FROM {_denormalized_facts_sql("region", "channel_title")} GROUP BY ALL
)
SELECT region, (row_number() OVER by_views)::int AS place, * EXCLUDE (region)
FROM (SELECT region, channel_title, {_INTEREST_AGGREGATES} FROM videos GROUP BY ALL)
WINDOW by_views AS (PARTITION BY region ORDER BY views DESC, channel_title)
QUALIFY place <= 20
"""

INTEREST_CUBE = f"""
SELECT level, region, category_title, publish_month, {_INTEREST_AGGREGATES}
FROM (
    SELECT level, if(level & 4 = 0, region, NULL) AS region,
           if(level & 2 = 0, category_title, NULL) AS category_title,
           if(level & 1 = 0, date_trunc('month', publish_time)::date, NULL) AS publish_month,
           video_id, {PEAK_COUNTS}
    FROM (
        SELECT *, unnest(range(8))::int AS level
        FROM {_denormalized_facts_sql("region", "category_title", "publish_time")}
    )
    GROUP BY 1, 2, 3, 4, 5
)
GROUP BY ALL
"""

MOST_DISPUTED_VIDEOS = f"""
SELECT category_title, (row_number() OVER by_share)::int AS place, video_id, likes, dislikes,
       dislikes / (likes + dislikes) AS dislike_share
FROM (
    SELECT category_title, video_id, {_FLOORED_PEAKS} FROM {_denormalized_facts_sql("category_title")} GROUP BY 1, 2
)
WHERE likes + dislikes >= 1000
WINDOW by_share AS (
    PARTITION BY category_title ORDER BY dislikes / (likes + dislikes) DESC, video_id
)
QUALIFY place <= 10
"""

VIEW_RANKING = f"""
SELECT video_id, views, rank() OVER (ORDER BY views DESC) AS view_rank,
       cume_dist() OVER (ORDER BY views) AS percentile,
       sum(views) OVER (ORDER BY views DESC) / nullif(sum(views) OVER (), 0) AS cumulative_share
FROM (SELECT video_id, {_FLOORED_PEAKS} FROM {_denormalized_facts_sql()} GROUP BY 1)
"""

DAILY_RANKS = f"""
WITH placed AS (
    SELECT region, trending_date, video_id, views, row_number() OVER chart AS place
    FROM {_LISTINGS}
    WINDOW chart AS (PARTITION BY region, trending_date ORDER BY views DESC, video_id)
), day_before AS (
    SELECT region, trending_date + 1 AS trending_date, video_id, place AS previous_place FROM placed
)
SELECT *, previous_place - place AS places_gained
FROM placed LEFT JOIN day_before USING (region, trending_date, video_id)
"""

COUNT_GAINS = f"""
SELECT *, view_gain / days_since AS views_per_day,
       coalesce(least(view_gain, like_gain, dislike_gain, comment_gain) < 0, false) AS went_back
FROM (
    SELECT region, video_id, trending_date,
           (trending_date - lag(trending_date) OVER days)::int AS days_since,
           views - lag(views) OVER days AS view_gain,
           likes - lag(likes) OVER days AS like_gain,
           dislikes - lag(dislikes) OVER days AS dislike_gain,
           comment_count - lag(comment_count) OVER days AS comment_gain
    FROM {_LISTINGS} WINDOW days AS (PARTITION BY region, video_id ORDER BY trending_date)
)
"""

STREAKS = f"""
WITH anchored AS (
    SELECT *, trending_date - (row_number() OVER by_day)::int AS anchor
    FROM {_LISTINGS} WINDOW by_day AS (PARTITION BY region, video_id ORDER BY trending_date)
), runs AS (
    SELECT region, video_id, min(trending_date) AS start_date, max(trending_date) AS end_date,
           count(*)::int AS days, max(views) AS peak_views
    FROM anchored GROUP BY region, video_id, anchor
)
SELECT region, video_id, (row_number() OVER by_start)::int AS streak, start_date, end_date, days,
       peak_views, (start_date - lag(end_date) OVER by_start - 1)::int AS days_away
FROM runs WINDOW by_start AS (PARTITION BY region, video_id ORDER BY start_date)
"""

TURNOVER = f"""
WITH lists AS (
    SELECT region, trending_date, list(video_id) AS videos,
           count(*) FILTER (debut = trending_date) AS debuts
    FROM {_LISTINGS} JOIN {_DEBUTS} USING (region, video_id) GROUP BY ALL
), compared AS (
    SELECT *, lag(videos, 1, []) OVER (PARTITION BY region ORDER BY trending_date) AS earlier
    FROM lists
)
SELECT region, trending_date, len(videos) AS listed, len(list_intersect(videos, earlier)) AS stayed,
       len(earlier) - stayed AS exited, debuts, listed - stayed - debuts AS returned
FROM compared
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY region, cohort_week) AS cohort_videos
    FROM (SELECT *, date_trunc('week', debut)::date AS cohort_week FROM {_DEBUTS})
)
SELECT region, cohort_week, (trending_date - debut)::int AS age_days, cohort_videos,
       count(*) AS listed_videos, count(*) / cohort_videos AS retention
FROM {_LISTINGS} JOIN cohorts USING (region, video_id) GROUP BY 1, 2, 3, 4
"""

VIEWS_AT_AGE = f"""
WITH ages AS (
    SELECT video_id, min(publish_time) AS published, unnest([1, 3, 7, 14]) AS age_days
    FROM cleaned_videos GROUP BY video_id
), days AS (SELECT video_id, trending_date, {PEAK_COUNTS} FROM cleaned_videos GROUP BY ALL)
SELECT ages.video_id, age_days, trending_date AS observed_on, views, likes
FROM ages ASOF LEFT JOIN days
    ON ages.video_id = days.video_id AND published + age_days >= trending_date
"""

_VIDEOS_BY_REGION = ", ".join(
    f"count(DISTINCT video_id) FILTER (region = '{region}') AS videos_{region.lower()}"
    for region in MAIN_REGIONS
)

REGION_MATRIX = f"""
SELECT category_title, {_VIDEOS_BY_REGION}, count(DISTINCT video_id) AS videos_all
FROM cleaned_videos GROUP BY ALL
"""

DAYS_TO_TREND = """
SELECT region, category_title, count(*) AS videos, avg(wait) AS mean_days,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days, max(wait) AS max_days
FROM (
    SELECT region, category_title, video_id, (min(trending_date) - min(publish_time))::int AS wait
    FROM cleaned_videos GROUP BY 1, 2, 3
)
GROUP BY 1, 2
"""

WEEKLY_SHARE = """
WITH weekly AS (
    SELECT region, date_trunc('week', trending_date)::date AS week_start, category_title,
           count(DISTINCT (video_id, trending_date)) AS listings
    FROM cleaned_videos GROUP BY ALL
), shares AS (
    SELECT *, listings / sum(listings) OVER (PARTITION BY region, week_start) AS share FROM weekly
)
SELECT *, (
    SELECT sum(if(earlier.category_title = this.category_title, earlier.share, 0))
    FROM shares AS earlier
    WHERE earlier.region = this.region AND earlier.week_start = this.week_start - 7
) AS previous_share
FROM shares AS this
"""

TITLE_KEYWORDS = r"""
WITH words AS (
    SELECT category_title, video_id,
           unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM cleaned_videos
)
SELECT category_title, (row_number() OVER by_score)::int AS place, word, videos, all_videos,
       videos * videos / all_videos AS score
FROM (SELECT category_title, word, count(DISTINCT video_id) AS videos FROM words GROUP BY ALL)
JOIN (SELECT word, count(DISTINCT video_id) AS all_videos FROM words GROUP BY ALL) USING (word)
WINDOW by_score AS (PARTITION BY category_title ORDER BY videos * videos / all_videos DESC, word)
QUALIFY place <= 20
"""

CHANNEL_CONCENTRATION = """
WITH weights AS (
    SELECT region, category_title, channel_title,
           count(DISTINCT (video_id, trending_date)) AS weight
    FROM cleaned_videos GROUP BY ALL
), running AS (
    SELECT *, sum(weight) OVER chart AS total,
           sum(weight) OVER (chart ORDER BY weight DESC, channel_title) AS so_far
    FROM weights WINDOW chart AS (PARTITION BY region, category_title)
)
SELECT region, category_title, count(*) AS channels,
       first(channel_title ORDER BY so_far) AS top_channel, max(weight / total) AS top_share,
       sum((weight / total) ** 2) AS hhi,
       1 + count(*) FILTER (2 * so_far < total) AS channels_for_half
FROM running GROUP BY 1, 2
"""

ROLLING_ACTIVITY = """
SELECT channel_title, day AS trending_date, count(DISTINCT video_id) AS videos_28d,
       count(DISTINCT region) AS regions_28d,
       count(DISTINCT (region, video_id, cleaned_videos.trending_date)) AS listings_28d
FROM (SELECT DISTINCT channel_title, trending_date AS day FROM cleaned_videos)
JOIN cleaned_videos USING (channel_title)
WHERE cleaned_videos.trending_date BETWEEN day - 27 AND day
GROUP BY 1, 2
"""

ALIAS_GROUPS = """
WITH RECURSIVE used AS (SELECT DISTINCT video_id, channel_title FROM cleaned_videos),
links AS (
    SELECT DISTINCT a.channel_title AS reached, b.channel_title AS further
    FROM used AS a JOIN used AS b USING (video_id)
), reach (channel_title, reached) AS (
    SELECT reached, reached FROM links
    UNION
    SELECT channel_title, further FROM reach JOIN links USING (reached)
), members AS (SELECT channel_title, min(reached) AS group_title FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_title, count(DISTINCT channel_title) AS group_names,
           count(DISTINCT video_id) AS group_videos
    FROM members JOIN used USING (channel_title) GROUP BY ALL
)
FROM members JOIN sizes USING (group_title)
"""

ENGAGEMENT_CORRELATION = f"""
SELECT category_title, count(*) AS videos,
       nullif(corr(ln(1 + views), ln(1 + likes)), 'NaN') AS likes_corr,
       nullif(corr(ln(1 + views), ln(1 + dislikes)), 'NaN') AS dislikes_corr,
       nullif(corr(ln(1 + views), ln(1 + comment_count)), 'NaN') AS comments_corr
FROM {_CATEGORY_VIDEOS} GROUP BY 1
"""

ENGAGEMENT_OUTLIERS = f"""
WITH rates AS (
    SELECT category_title, metric, video_id, amount / views AS rate
    FROM {_CATEGORY_VIDEOS} UNPIVOT (amount FOR metric IN (likes, dislikes, comment_count))
    WHERE views > 0
), quartiles AS (
    SELECT category_title, metric, list(rate ORDER BY rate)[(count(*) + 3) // 4] AS q1,
           list(rate ORDER BY rate)[(3 * count(*) + 3) // 4] AS q3
    FROM rates GROUP BY 1, 2
)
SELECT rates.*, q3 + 3 * (q3 - q1) AS fence
FROM rates JOIN quartiles USING (category_title, metric) WHERE rate > fence
"""

PUBLISH_HOUR_PROFILE = f"""
WITH readable AS (
    SELECT region, video_id, {PUBLISH_TIME_EXPR} AS instant, {parse_integer_sql("views")} AS seen
    FROM raw_snapshots WHERE video_id <> '' AND instant IS NOT NULL AND seen IS NOT NULL
)
SELECT region, isodow(instant)::int AS weekday, hour(instant)::int AS hour, count(*) AS videos,
       sum(seen)::bigint AS views, list(seen ORDER BY seen)[(count(*) + 1) // 2] AS median_views
FROM (
    SELECT region, video_id, min(instant) AS instant, max(seen) AS seen FROM readable GROUP BY ALL
)
GROUP BY 1, 2, 3
"""

REGION_SPREAD = f"""
SELECT video_id, first(region ORDER BY debut, region) AS origin_region,
       string_agg(region, '>' ORDER BY debut, region) AS route, count(*)::int AS regions,
       min(debut) AS first_date, (max(debut) - min(debut))::int AS spread_days
FROM {_DEBUTS} GROUP BY 1
"""

REGION_OVERLAP = f"""
WITH sets AS (SELECT region, list(video_id) AS videos FROM {_DEBUTS} GROUP BY ALL)
SELECT a.region AS region_a, b.region AS region_b, len(a.videos) AS videos_a,
       len(b.videos) AS videos_b, len(list_intersect(a.videos, b.videos)) AS shared_videos,
       shared_videos / (videos_a + videos_b - shared_videos) AS jaccard
FROM sets AS a JOIN sets AS b ON a.region < b.region
"""

REGION_LEAD_LAG = f"""
SELECT a.region, b.region AS other_region, count(*) FILTER (b.debut > a.debut) AS ahead,
       count(*) FILTER (b.debut = a.debut) AS same_day,
       count(*) FILTER (b.debut < a.debut) AS behind,
       avg(b.debut - a.debut) FILTER (b.debut > a.debut) AS mean_lead_days
FROM {_DEBUTS} AS a JOIN {_DEBUTS} AS b ON a.video_id = b.video_id AND a.region <> b.region
GROUP BY ALL
"""

LINK_HOSTS = r"""
SELECT regexp_replace(rtrim(lower(run), '.'), '^www\.', '') AS host,
       count(DISTINCT video_id) AS videos, count(DISTINCT region) AS regions,
       count(DISTINCT nullif(channel_title, '')) AS channels
FROM (
    SELECT *,
           unnest(regexp_extract_all(
               description, '[hH][tT][tT][pP][sS]?://([A-Za-z0-9.-]+)', 1)) AS run
    FROM raw_snapshots WHERE video_id <> ''
)
WHERE host <> '' GROUP BY 1
"""
