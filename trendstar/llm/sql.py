"""DuckDB SQL reference implementations used to test the three deduplication operators."""

from string import ascii_lowercase, ascii_uppercase

from trendstar.llm.corpus import NON_WHITESPACE, WHITESPACE


def _words(text_expr: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{NON_WHITESPACE}+')"


EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, min(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = keep_id AS kept, sha256(evened) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '{WHITESPACE}+', ' ', 'g') AS evened FROM documents
)
WINDOW same_text AS (PARTITION BY evened)
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_words(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")} AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * common >= 80 * (one.size + other.size - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

TEXTS_WITHOUT_REPEATS = f"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_words("text")} AS words FROM documents)
), spelled AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, max(n) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS goes
    FROM (SELECT * EXCLUDE passage, count(passage) OVER (PARTITION BY passage) AS n FROM spelled)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY ALL
"""
