"""Brute-force DuckDB SQL reference implementations for testing the tag queries."""

from trendstar.sources.sql import TRENDING_DATE_EXPR, parse_integer_sql

_TAGS_CTE = """
WITH record_tags AS (
    SELECT DISTINCT record, video_id, trending_date, lower(trim(piece, ' "')) AS tag
    FROM (
        SELECT *, unnest(string_split(tags, '|')) AS piece
        FROM (SELECT *, row_number() OVER () AS record FROM raw_snapshots)
    )
    WHERE tag NOT IN ('', '[none]')
),
video_tags AS (SELECT DISTINCT video_id, tag FROM record_tags WHERE video_id <> ''),
tagged AS (SELECT count(DISTINCT video_id) FROM video_tags)
"""

TAG_INTEREST = f"""
{_TAGS_CTE}, videos AS (
    SELECT video_id, coalesce(max({parse_integer_sql("views")}), 0) AS views,
           coalesce(max({parse_integer_sql("likes")}), 0) AS likes,
           coalesce(max({parse_integer_sql("dislikes")}), 0) AS dislikes
    FROM raw_snapshots GROUP BY video_id
)
SELECT tag, count(*) AS videos, sum(views)::bigint AS views, sum(likes)::bigint AS likes,
       sum(dislikes)::bigint AS dislikes
FROM video_tags JOIN videos USING (video_id) GROUP BY tag
"""

RISING_TAGS = f"""
{_TAGS_CTE}, weekly AS (
    SELECT date_trunc('week', {TRENDING_DATE_EXPR})::date AS week_start, tag,
           count(DISTINCT video_id) AS videos
    FROM record_tags WHERE video_id <> '' AND week_start IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(earlier.videos, 0) AS previous_videos
    FROM weekly AS this LEFT JOIN weekly AS earlier
        ON earlier.tag = this.tag AND earlier.week_start = this.week_start - 7
)
SELECT week_start, (row_number() OVER by_gain)::int AS place, tag, videos, previous_videos
FROM compared WHERE videos > previous_videos
WINDOW by_gain AS (PARTITION BY week_start ORDER BY videos - previous_videos DESC, tag)
QUALIFY place <= 20
"""

FREQUENT_TAGS = f"""
{_TAGS_CTE}
SELECT tag, count(*) AS estimated_rows FROM record_tags
GROUP BY tag HAVING count(*) >= 0.004 * (SELECT count(*) FROM raw_snapshots)
"""

TAG_PAIRS = f"""
{_TAGS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS own FROM video_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos, a.own AS videos_a, b.own AS videos_b,
       count(*) * (FROM tagged) / (a.own * b.own) AS lift
FROM counted AS a JOIN counted AS b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.own, b.own HAVING count(*) >= 3
"""


def _build_tag_sets_sql(size: int) -> str:
    tag_cols = ", ".join(f"t{i}.tag" for i in range(size))
    joins = " ".join(
        f"JOIN common AS t{i} ON t{i}.video_id = t0.video_id "
        f"AND t{i}.tag > t{i - 1}.tag"
        for i in range(1, size)
    )
    return f"SELECT concat_ws('|', {tag_cols}) AS tag_set, {size} AS size FROM common AS t0 {joins}"


FREQUENT_TAG_SETS = f"""
{_TAGS_CTE}, needed AS (SELECT greatest(5, (FROM tagged) / 1000)),
common AS (FROM video_tags QUALIFY count(*) OVER (PARTITION BY tag) >= (FROM needed))
SELECT tag_set, size, count(*) AS videos
FROM ({" UNION ALL ".join(_build_tag_sets_sql(size) for size in (1, 2, 3, 4))})
GROUP BY ALL HAVING count(*) >= (FROM needed)
"""

RELATED_VIDEOS = f"""
{_TAGS_CTE}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS size FROM video_tags QUALIFY size >= 5
)
SELECT a.video_id AS video_a, b.video_id AS video_b, count(*)::int AS shared_tags,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.tag = b.tag AND a.video_id < b.video_id
GROUP BY a.video_id, b.video_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
"""

TAG_CENTRALITY = f"""
{_TAGS_CTE}, links AS MATERIALIZED (
    SELECT a.tag, b.tag AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.tag) AS part
    FROM video_tags AS a JOIN video_tags AS b ON a.video_id = b.video_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag
),
nodes AS MATERIALIZED (SELECT tag, count(*) AS neighbours FROM links GROUP BY tag)
SELECT tag, neighbours, score
FROM (
    WITH RECURSIVE scores (iteration, tag, score) AS (
        SELECT 0, tag, 1 / (SELECT count(*) FROM nodes) FROM nodes
        UNION ALL
        SELECT iteration + 1, neighbour,
               0.15::double / (SELECT count(*) FROM nodes) + 0.85 * sum(score * part)
        FROM scores JOIN links USING (tag) WHERE iteration < 15 GROUP BY iteration, neighbour
    )
    FROM scores WHERE iteration = 15
)
JOIN nodes USING (tag)
"""
