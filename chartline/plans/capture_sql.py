"""Reference SQL for the reports over captured responses and chart snapshots."""

PARSED_CAPTURES = """
SELECT *, CAST(requested_at AS DATE) AS snapshot_date,
       CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
FROM playlist_captures
"""

USABLE = """
SELECT *, CAST(doc ->> 'offset' AS INT) AS page_offset, CAST(doc ->> 'total' AS INT) AS total,
       CAST(doc -> 'items' AS JSON[]) AS items
FROM parsed
WHERE http_status = 200 AND json_type(doc) = 'OBJECT' AND json_type(doc -> 'items') = 'ARRAY'
"""

KEPT = """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY playlist_id, snapshot_date, page_offset ORDER BY requested_at DESC, capture_id
    ) AS rn
    FROM usable
) WHERE rn = 1
"""

SNAPSHOTS = """
SELECT playlist_id, snapshot_date,
       max(total) FILTER (WHERE page_offset = 0) AS total,
       CAST(count(*) AS INT) AS n_pages,
       list_sort(list(capture_id)) AS capture_ids,
       CAST(sum(len(items)) AS INT) AS n_items,
       list_sort(list(page_offset)) AS offsets,
       count(*) FILTER (WHERE page_offset IS NULL) AS null_offsets
FROM kept GROUP BY playlist_id, snapshot_date
"""

ASSEMBLY = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}), snaps AS ({SNAPSHOTS})
SELECT playlist_id, snapshot_date, total, n_pages, capture_ids, n_items,
       coalesce(null_offsets = 0
                AND list_transform(offsets, lambda x: CAST(x AS BIGINT))
                    = CASE WHEN total > 0 THEN range(0, total, 50) ELSE [] END
                AND n_items = total, false) AS complete
FROM snaps
"""

PAGE_ASSEMBLY_SQL = ASSEMBLY

POSITIONS = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
assembly AS ({ASSEMBLY})
SELECT k.playlist_id, k.snapshot_date, CAST(k.page_offset + i AS INT) AS position,
       k.items[i] -> 'track' ->> 'id' AS track_id,
       k.items[i] -> 'track' ->> 'name' AS track_name,
       TRY_CAST(k.items[i] -> 'track' ->> 'explicit' AS BOOLEAN) AS explicit,
       ((k.items[i] -> 'track') IS NULL OR json_type(k.items[i] -> 'track') = 'NULL') AS null_track
FROM kept k JOIN assembly a USING (playlist_id, snapshot_date), range(1, len(k.items) + 1) r(i)
WHERE a.complete
"""

POSITIONS_SQL = f"SELECT playlist_id, snapshot_date, position, track_id, track_name, explicit FROM ({POSITIONS})"

TRACK_POSITIONS = f"""
SELECT playlist_id, snapshot_date, track_id, min(position) AS position
FROM ({POSITIONS}) WHERE track_id IS NOT NULL GROUP BY ALL
"""

PREVIOUS = f"""
SELECT playlist_id, snapshot_date,
       lag(snapshot_date) OVER (PARTITION BY playlist_id ORDER BY snapshot_date) AS previous_date,
       row_number() OVER (PARTITION BY playlist_id ORDER BY snapshot_date) AS snap_idx
FROM (SELECT DISTINCT playlist_id, snapshot_date FROM ({ASSEMBLY}) WHERE complete)
"""

NEW_ENTRIES_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
tp AS ({TRACK_POSITIONS}), prev AS ({PREVIOUS})
SELECT c.playlist_id, c.snapshot_date, c.track_id, p.previous_date, c.position
FROM tp c JOIN prev p USING (playlist_id, snapshot_date)
WHERE p.previous_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM tp o WHERE o.playlist_id = c.playlist_id AND o.snapshot_date = p.previous_date
      AND o.track_id = c.track_id)
"""

DROPOUTS_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
tp AS ({TRACK_POSITIONS}), prev AS ({PREVIOUS})
SELECT p.playlist_id, p.snapshot_date, o.track_id, p.previous_date, o.position AS last_position
FROM prev p JOIN tp o ON o.playlist_id = p.playlist_id AND o.snapshot_date = p.previous_date
WHERE NOT EXISTS (
    SELECT 1 FROM tp c WHERE c.playlist_id = p.playlist_id AND c.snapshot_date = p.snapshot_date
      AND c.track_id = o.track_id)
"""

POSITION_MOVES_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
tp AS ({TRACK_POSITIONS}), prev AS ({PREVIOUS})
SELECT c.playlist_id, c.snapshot_date, c.track_id, c.position, o.position AS previous_position,
       CAST(o.position - c.position AS INT) AS move
FROM tp c JOIN prev p USING (playlist_id, snapshot_date)
JOIN tp o ON o.playlist_id = c.playlist_id AND o.snapshot_date = p.previous_date AND o.track_id = c.track_id
"""

PEAK_POSITIONS_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
pos AS (SELECT * FROM ({POSITIONS}) WHERE track_id IS NOT NULL)
SELECT playlist_id, track_id, min(position) AS peak,
       arg_min(snapshot_date, (position, snapshot_date)) AS peak_date,
       count(DISTINCT snapshot_date) AS n_snapshots,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM pos GROUP BY playlist_id, track_id
"""

STREAKS_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
tp AS ({TRACK_POSITIONS}), prev AS ({PREVIOUS}),
listed AS (
    SELECT tp.playlist_id, tp.track_id, tp.snapshot_date, p.snap_idx,
           p.snap_idx - row_number() OVER (PARTITION BY tp.playlist_id, tp.track_id ORDER BY p.snap_idx) AS run
    FROM tp JOIN prev p USING (playlist_id, snapshot_date)
),
runs AS (
    SELECT playlist_id, track_id, run, count(*) AS len, min(snapshot_date) AS s, max(snapshot_date) AS e
    FROM listed GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY len DESC, s) AS rn,
           count(*) OVER (PARTITION BY playlist_id, track_id) AS n
    FROM runs
)
SELECT playlist_id, track_id, CAST(len AS INT) AS longest_streak, s AS streak_start, e AS streak_end,
       CAST(n AS INT) AS n_streaks
FROM ranked WHERE rn = 1
"""

MARKET_OVERLAP_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
s AS (SELECT DISTINCT snapshot_date, playlist_id, track_id FROM ({TRACK_POSITIONS})),
sizes AS (SELECT snapshot_date, playlist_id, count(*) AS n FROM s GROUP BY ALL),
common AS (
    SELECT a.snapshot_date, a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS n_common
    FROM s a JOIN s b ON a.snapshot_date = b.snapshot_date AND a.track_id = b.track_id
     AND a.playlist_id < b.playlist_id
    GROUP BY ALL
)
SELECT c.snapshot_date, c.playlist_a, c.playlist_b, CAST(c.n_common AS INT) AS n_common,
       CAST(sa.n + sb.n - c.n_common AS INT) AS n_union, c.n_common / (sa.n + sb.n - c.n_common) AS jaccard
FROM common c
JOIN sizes sa ON sa.snapshot_date = c.snapshot_date AND sa.playlist_id = c.playlist_a
JOIN sizes sb ON sb.snapshot_date = c.snapshot_date AND sb.playlist_id = c.playlist_b
"""

EXPLICIT_SHARE_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
pos AS ({POSITIONS})
SELECT playlist_id, snapshot_date,
       CAST(count(*) FILTER (WHERE NOT null_track) AS INT) AS n_tracks,
       CAST(count(*) FILTER (WHERE explicit) AS INT) AS n_explicit,
       CASE WHEN count(*) FILTER (WHERE NOT null_track) > 0
            THEN count(*) FILTER (WHERE explicit) / count(*) FILTER (WHERE NOT null_track) END AS share
FROM pos GROUP BY ALL
"""

CAPTURE_STATUS_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}),
firsts AS (
    SELECT request_url, body, arg_min(capture_id, (requested_at, capture_id)) AS first_id
    FROM playlist_captures WHERE body IS NOT NULL GROUP BY ALL
)
SELECT p.capture_id,
    CASE
        WHEN p.http_status IS NULL OR p.body IS NULL THEN 'timeout'
        WHEN p.http_status <> 200 THEN 'http_error'
        WHEN p.doc IS NULL OR json_type(p.doc) <> 'OBJECT' OR json_type(p.doc -> 'items') IS DISTINCT FROM 'ARRAY'
            THEN 'malformed'
        WHEN f.first_id <> p.capture_id THEN 'duplicate'
        ELSE 'ok'
    END AS status,
    CASE WHEN p.http_status = 200 AND json_type(p.doc) = 'OBJECT' AND json_type(p.doc -> 'items') = 'ARRAY'
         THEN CAST(json_array_length(p.doc -> 'items') AS INT) END AS n_items
FROM parsed p LEFT JOIN firsts f ON f.request_url = p.request_url AND f.body = p.body
"""

FILE_NAMES_SQL = """
SELECT playlist_id, CAST(requested_at AS DATE) AS capture_date,
       'chart_' || coalesce(lower(min(market)), 'global') || '_' || strftime(CAST(requested_at AS DATE), '%Y-%m-%d')
       || '.json' AS file_name
FROM playlist_captures GROUP BY playlist_id, CAST(requested_at AS DATE)
"""

CAPTURE_DEDUP_SQL = """
SELECT arg_min(capture_id, (requested_at, capture_id)) AS capture_id, request_url,
       min(requested_at) AS requested_at, CAST(count(*) AS INT) AS n_copies
FROM playlist_captures WHERE http_status = 200 AND body IS NOT NULL
GROUP BY request_url, body
"""

TURNOVER_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
tp AS (SELECT DISTINCT playlist_id, snapshot_date, track_id FROM ({TRACK_POSITIONS})),
prev AS (SELECT * FROM ({PREVIOUS}) WHERE previous_date IS NOT NULL)
SELECT p.playlist_id, p.snapshot_date, p.previous_date,
       CAST((SELECT count(*) FROM tp WHERE tp.playlist_id = p.playlist_id AND tp.snapshot_date = p.snapshot_date) AS INT)
           AS n_tracks,
       CAST((SELECT count(*) FROM tp WHERE tp.playlist_id = p.playlist_id AND tp.snapshot_date = p.previous_date) AS INT)
           AS n_previous,
       CAST((SELECT count(*) FROM tp a WHERE a.playlist_id = p.playlist_id AND a.snapshot_date = p.snapshot_date
             AND NOT EXISTS (SELECT 1 FROM tp b WHERE b.playlist_id = p.playlist_id
                             AND b.snapshot_date = p.previous_date AND b.track_id = a.track_id)) AS INT) AS n_entered,
       CAST((SELECT count(*) FROM tp b WHERE b.playlist_id = p.playlist_id AND b.snapshot_date = p.previous_date
             AND NOT EXISTS (SELECT 1 FROM tp a WHERE a.playlist_id = p.playlist_id
                             AND a.snapshot_date = p.snapshot_date AND a.track_id = b.track_id)) AS INT) AS n_left
FROM prev p
"""

TURNOVER_SQL = f"""
SELECT *, CASE WHEN n_tracks > 0 THEN n_entered / n_tracks END AS turnover FROM ({TURNOVER_SQL})
"""

RANK_HISTORY_SQL = f"""
WITH parsed AS ({PARSED_CAPTURES}), usable AS ({USABLE}), kept AS ({KEPT}),
tp AS ({TRACK_POSITIONS}), prev AS ({PREVIOUS}),
listed AS (SELECT tp.*, p.snap_idx FROM tp JOIN prev p USING (playlist_id, snapshot_date)),
spans AS (SELECT playlist_id, track_id, min(snap_idx) AS lo, max(snap_idx) AS hi FROM listed GROUP BY ALL)
SELECT s.playlist_id, s.track_id, p.snapshot_date, l.position, l.position IS NULL AS gap
FROM spans s
JOIN prev p ON p.playlist_id = s.playlist_id AND p.snap_idx BETWEEN s.lo AND s.hi
LEFT JOIN listed l ON l.playlist_id = s.playlist_id AND l.track_id = s.track_id AND l.snap_idx = p.snap_idx
"""
