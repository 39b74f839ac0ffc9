"""DuckDB SQL reference queries used to test the data quality checks."""

from trendstar.plans.sql import VALID_CELLS_PREDICATE, CLEANED_RECORDS, TYPED_RECORDS
from trendstar.schemas import BIGINT, DIMENSIONS, STAR_TABLES, TEXT, StarTable
from trendstar.sources.sql import CATEGORY_ITEMS, TRENDING_DATE_EXPR, parse_integer_sql

_REQUIRED_COLUMNS = """
video_id, title, channel_title, category_id, publish_time, trending_date,
views, likes, dislikes, comment_count
"""

INFERRED_TYPES = rf"""
WITH cells AS (
    SELECT source_file, column_name, trim(nullif(cell, ''), ' ') AS cell
    FROM raw_snapshots UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({_REQUIRED_COLUMNS}))
)
SELECT source_file, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count({parse_integer_sql("cell", "int")}) THEN 'int'
           WHEN count({parse_integer_sql("cell")}) THEN 'bigint'
           WHEN count_if(regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
           WHEN count_if(regexp_full_match(cell, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')
                         AND try_cast(cell AS timestamp) IS NOT NULL) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS cells
FROM cells GROUP BY source_file, column_name
"""

COLUMN_PROFILE = f"""
SELECT region, column_name, count(*) AS row_count, count(*) - count(cell) AS null_cells,
       count(*) FILTER (cell = '') AS empty_cells, count(DISTINCT cell) AS distinct_values,
       max(length(cell))::int AS max_length
FROM raw_snapshots
UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({_REQUIRED_COLUMNS}, tags, description))
GROUP BY ALL
"""

DELIVERY_CALENDAR = f"""
WITH dated AS (
    SELECT region, {TRENDING_DATE_EXPR} AS day, delivered_at::date - day AS delay FROM raw_snapshots
), calendar AS (
    SELECT region, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS day
    FROM dated GROUP BY region
)
SELECT region, day AS trending_date, count(delay) AS row_count,
       count(*) FILTER (delay > 1) AS late_rows, max(delay)::int AS max_delay_days
FROM calendar LEFT JOIN dated USING (region, day)
GROUP BY ALL
"""

_CATEGORY_MATCH_COUNTS = f"""
SELECT region, category_id, count(category_title) AS items FROM ({CATEGORY_ITEMS}) GROUP BY ALL
"""

RECONCILIATION = f"""
SELECT region, source_file, count(*) AS raw_rows, count(*) FILTER (gives = 0) AS dropped_rows,
       sum(gives)::bigint AS cleaned_rows, sum(greatest(gives - 1, 0))::bigint AS extra_rows
FROM (
    SELECT *, if({VALID_CELLS_PREDICATE}, coalesce(items, 0), 0) AS gives
    FROM ({TYPED_RECORDS}) LEFT JOIN ({_CATEGORY_MATCH_COUNTS}) USING (region, category_id)
)
GROUP BY ALL
"""

CATEGORY_AUDIT = f"""
WITH used AS (SELECT region, category_id, count(*) AS records FROM ({TYPED_RECORDS}) GROUP BY ALL),
named AS (
    SELECT category_id, count(DISTINCT category_title) AS titles
    FROM ({CATEGORY_ITEMS}) GROUP BY ALL
)
SELECT region, category_id, coalesce(items, 0) AS titled_items, coalesce(records, 0) AS raw_rows,
       CASE WHEN titled_items = 0 THEN 'missing' WHEN titled_items > 1 THEN 'repeated'
            WHEN raw_rows = 0 THEN 'unused' ELSE 'ok' END AS status,
       coalesce(titles, 0) AS titles_worldwide
FROM (FROM used FULL JOIN ({_CATEGORY_MATCH_COUNTS}) USING (region, category_id))
LEFT JOIN named USING (category_id)
WHERE category_id IS NOT NULL
"""

PARTITION_INVENTORY = """
SELECT region, year, month, count(*) AS row_count, count(DISTINCT video_id) AS videos,
       min(trending_date) AS first_trending_date, max(trending_date) AS last_trending_date
FROM cleaned_videos GROUP BY ALL
"""

OVERWRITE_PREVIEW = f"""
WITH arriving AS ({CLEANED_RECORDS}),
stored AS (SELECT region, year, month, count(*) AS stored_n FROM cleaned_videos GROUP BY ALL),
added AS (SELECT region, year, month, count(*) AS added_n FROM arriving GROUP BY ALL),
lost AS (
    SELECT region, year, month, count(DISTINCT (video_id, trending_date)) AS lost_n
    FROM cleaned_videos ANTI JOIN arriving USING (region, video_id, trending_date) GROUP BY ALL
)
SELECT region, year, month, coalesce(stored_n, 0) AS stored_rows, coalesce(added_n, 0) AS new_rows,
       CASE WHEN stored_rows = 0 THEN 'create' WHEN new_rows = 0 THEN 'keep'
            ELSE 'replace' END AS effect,
       if(effect = 'replace', coalesce(lost_n, 0), 0) AS lost_listings
FROM (FROM stored FULL JOIN added USING (region, year, month))
LEFT JOIN lost USING (region, year, month)
"""


def _constraint_check_sql(table: StarTable) -> str:
    length_exprs = ", ".join(
        f"length({c.name})" for c in table.schema if c.dataType == TEXT
    )
    overflow_checks = [
        f"try_cast({c.name} AS int) IS NULL"
        for c in table.schema
        if c.dataType == BIGINT
    ]
    null_check = " OR ".join(f"{name} IS NULL" for name in table.columns)
    return f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count,
           count(*) FILTER ({null_check}) AS null_rows,
           count(*) - count(DISTINCT row({", ".join(table.primary_key)})) AS duplicate_keys,
           count(*) FILTER (greatest({length_exprs}) > 255) AS long_text_rows,
           count(*) FILTER ({" OR ".join(overflow_checks) or "false"}) AS int_overflow_rows
    FROM dw_{table.name}
    """


def _unmatched_keys_sql(table: StarTable) -> str:
    label = table.name.removesuffix("_dim")
    key = table.key
    dimension = f"dw_{table.name}"
    return f"""
    SELECT '{label}' AS dimension, {key}::varchar AS key_value, 'orphan' AS problem,
           count(*) AS fact_rows
    FROM dw_video_fact ANTI JOIN {dimension} USING ({key}) GROUP BY {key}
    UNION ALL
    SELECT '{label}', {key}::varchar, 'unused', 0
    FROM {dimension} ANTI JOIN dw_video_fact USING ({key})
    """


CONSTRAINT_REPORT = " UNION ALL ".join(map(_constraint_check_sql, STAR_TABLES))
ORPHAN_KEYS = " UNION ALL ".join(map(_unmatched_keys_sql, DIMENSIONS))
