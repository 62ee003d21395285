"""Reference SQL for the reports over the landing area."""


NAME = "regexp_extract(path, '([^/]*)$', 1)"
MATCHES = f"coalesce(regexp_full_match({NAME}, 'chart_[^/]*\\.json'), false)"
SNAPSHOT_DATE = (
    f"try_strptime(nullif(regexp_extract({NAME}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:_1)?\\.json$', 1), ''),"
    " '%Y-%m-%d')::DATE"
)

LISTING_SQL = f"""
SELECT path, size, modified_at, {SNAPSHOT_DATE} AS snapshot_date, {MATCHES} AS matches FROM stage_files
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT path, {SNAPSHOT_DATE} AS snapshot_date, modified_at FROM stage_files WHERE {MATCHES})
SELECT path, snapshot_date, modified_at, CAST(CAST(modified_at AS DATE) - snapshot_date AS INT) AS days_late
FROM d WHERE CAST(modified_at AS DATE) - snapshot_date >= 1
"""

DUPLICATE_CONTENTS_SQL = f"""
WITH m AS (SELECT path, modified_at, content FROM stage_files WHERE {MATCHES}),
g AS (
    SELECT content, arg_min(path, (modified_at, path)) AS first_path, CAST(count(*) AS INT) AS n_in_group
    FROM m GROUP BY content HAVING count(*) >= 2
)
SELECT m.path, g.first_path, g.n_in_group FROM m JOIN g ON m.content = g.content
"""

VALIDATION_SQL = f"""
WITH f AS (
    SELECT path, size, modified_at, content, {MATCHES} AS matches,
           CASE WHEN json_valid(content) AND json_type(CAST(content AS JSON)) = 'ARRAY'
                THEN CAST(json_array_length(CAST(content AS JSON)) AS INT) END AS n
    FROM stage_files
),
firsts AS (SELECT content, arg_min(path, (modified_at, path)) AS first_path FROM f WHERE matches GROUP BY content)
SELECT f.path,
    CASE WHEN NOT f.matches THEN 'ignored' WHEN f.n IS NULL THEN 'malformed' WHEN f.n = 0 THEN 'empty'
         WHEN fi.first_path <> f.path THEN 'copy' ELSE 'ok' END AS status,
    f.n AS n_elements,
    f.size = octet_length(encode(f.content)) AS size_ok
FROM f LEFT JOIN firsts fi ON fi.content = f.content
"""
