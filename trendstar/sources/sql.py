"""DuckDB SQL equivalents of the source queries, and shared expressions for parsing columns."""


def parse_integer_sql(expr: str, sql_type: str = "bigint") -> str:
    """Return SQL that parses a string expression as an integer, or yields null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast(trim({expr}, ' ') AS {sql_type}) END"
    )


TRENDING_DATE_EXPR = r"""
CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
     THEN try_strptime('20' || trending_date, '%Y.%d.%m')::date END
"""

PUBLISH_TIME_EXPR = r"""
CASE WHEN regexp_full_match(
         publish_time, '\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
     THEN if(regexp_matches(publish_time, 'T.*[+-]'),
             make_timestamp(epoch_us(try_cast(publish_time AS timestamptz))),
             try_cast(publish_time AS timestamp)) END
"""

CATEGORY_ITEMS = f"""
SELECT region,
       {parse_integer_sql("json_extract_string(item, '$.id')", "int")} AS category_id,
       json_extract_string(item, '$.snippet.title') AS category_title
FROM (
    SELECT region, unnest(json_extract(if(json_valid(body), body, NULL), '$.items[*]')) AS item
    FROM category_files
)
"""
