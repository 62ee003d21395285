"""Reference SQL for the reports over raw track documents."""

from chartline.plans.sql_fragments import RAW_DOCS, chart_duration_of, release_date_of, rounded, week_of

TRACK_KEYS_LIST = (
    "'album', 'artists', 'disc_number', 'duration_ms', 'episode', 'explicit', 'external_ids', "
    "'external_urls', 'href', 'id', 'is_local', 'is_playable', 'name', 'popularity', 'preview_url', "
    "'track', 'track_number', 'type', 'uri'"
)

TYPED_FIELDS_SQL = f"""
WITH docs AS ({RAW_DOCS})
SELECT row_id, t ->> 'id' AS track_id, t ->> 'name' AS song_title,
       {rounded("t ->> 'popularity'")} AS popularity,
       {rounded("t ->> 'track_number'")} AS track_number,
       {release_date_of("(t -> 'album' ->> 'release_date')")} AS release_date
FROM docs WHERE json_type(t) = 'OBJECT'
"""

ARTIST_CREDITS_SQL = f"""
WITH docs AS ({RAW_DOCS}),
arr AS (
    SELECT row_id, t ->> 'id' AS track_id, CAST(t -> 'artists' AS JSON[]) AS a
    FROM docs WHERE json_type(t -> 'artists') = 'ARRAY'
)
SELECT row_id, track_id, CAST(i - 1 AS INT) AS pos, a[i] ->> 'id' AS artist_id, a[i] ->> 'name' AS artist_name
FROM arr, range(1, len(a) + 1) r(i)
"""

ARTIST_NAMES_PER_TRACK_SQL = f"""
WITH docs AS ({RAW_DOCS}),
rows AS (
    SELECT t ->> 'id' AS track_id,
           CASE WHEN json_type(t -> 'artists') = 'ARRAY' THEN CAST(t -> 'artists' AS JSON[]) ELSE [] END AS a
    FROM docs WHERE t ->> 'id' IS NOT NULL
),
names AS (
    SELECT track_id, unnest(CASE WHEN len(a) = 0 THEN [NULL::JSON] ELSE a END) ->> 'name' AS name FROM rows
)
SELECT track_id,
       coalesce(string_agg(DISTINCT name, ', ' ORDER BY name), '') AS artists,
       CAST(count(DISTINCT name) AS INT) AS n_names
FROM names GROUP BY track_id
"""

ALBUM_SCOREBOARD_SQL = f"""
WITH docs AS ({RAW_DOCS}),
rows AS (
    SELECT row_id, load_date, t -> 'album' ->> 'id' AS album_id, t ->> 'id' AS track_id, {rounded("t ->> 'popularity'")} AS popularity,
           CASE WHEN json_type(t -> 'artists') = 'ARRAY' THEN CAST(t -> 'artists' AS JSON[]) ELSE [] END AS a
    FROM docs WHERE (t -> 'album' ->> 'id') IS NOT NULL
),
names AS (SELECT album_id, string_agg(DISTINCT name, ', ' ORDER BY name) AS artists
          FROM (SELECT album_id, unnest(a) ->> 'name' AS name FROM rows) GROUP BY album_id)
SELECT album_id, count(*) AS n_rows, count(DISTINCT track_id) AS n_tracks, coalesce(any_value(artists), '') AS artists,
       max(popularity) AS top_popularity, avg(popularity) AS avg_popularity, max(load_date) AS last_load
FROM rows LEFT JOIN names USING (album_id) GROUP BY album_id
"""

DURATION_TEXTS_SQL = f"""
WITH docs AS ({RAW_DOCS}),
v AS (
    SELECT DISTINCT CAST(round(TRY_CAST(t ->> 'duration_ms' AS DOUBLE)) AS BIGINT) AS duration_ms
    FROM docs WHERE json_type(t) = 'OBJECT'
),
s AS (SELECT duration_ms, CAST(floor(duration_ms / 1000) AS BIGINT) AS secs FROM v WHERE duration_ms IS NOT NULL)
SELECT duration_ms,
       {chart_duration_of("duration_ms")} AS reference_text,
       printf('%02d:%02d:%02d', secs // 3600, (secs // 60) % 60, secs % 60) AS exact_text
FROM s
"""

RELEASE_DATE_TEXTS_SQL = f"""
WITH docs AS ({RAW_DOCS}),
g AS (
    SELECT t -> 'album' ->> 'release_date' AS release_text,
           t -> 'album' ->> 'release_date_precision' AS precision,
           count(*) AS n_rows
    FROM docs GROUP BY ALL
)
SELECT release_text, precision, {release_date_of("release_text")} AS release_date,
       {release_date_of("release_text")} IS NOT NULL AS valid, n_rows
FROM g
"""

SCHEMA_DRIFT_SQL = f"""
WITH docs AS ({RAW_DOCS}),
k AS (
    SELECT unnest(json_keys(t)) AS key, load_date FROM docs WHERE json_type(t) = 'OBJECT'
),
seen AS (
    SELECT key, count(*) AS n_rows, min(load_date) AS first_load, max(load_date) AS last_load FROM k GROUP BY key
),
listed AS (SELECT unnest([{TRACK_KEYS_LIST}]) AS key)
SELECT coalesce(s.key, l.key) AS key, l.key IS NOT NULL AS listed,
       coalesce(s.n_rows, 0) AS n_rows, s.first_load, s.last_load
FROM seen s FULL OUTER JOIN listed l ON s.key = l.key
"""

FIRST_AND_LAST_SEEN_SQL = f"""
WITH docs AS ({RAW_DOCS})
SELECT t ->> 'id' AS track_id, min(load_date) AS first_load, max(load_date) AS last_load,
       count(*) AS n_rows, count(DISTINCT load_date) AS n_loads
FROM docs WHERE t ->> 'id' IS NOT NULL GROUP BY 1
"""

ISRC_RELINKS_SQL = f"""
WITH docs AS ({RAW_DOCS}),
p AS (
    SELECT DISTINCT (t -> 'external_ids' ->> 'isrc') AS isrc, (t ->> 'id') AS track_id FROM docs
    WHERE (t -> 'external_ids' ->> 'isrc') IS NOT NULL AND (t ->> 'id') IS NOT NULL
)
SELECT isrc, CAST(count(*) AS INT) AS n_track_ids, list_sort(list(track_id)) AS track_ids
FROM p GROUP BY isrc HAVING count(*) >= 2
"""

LOAD_VOLUME_SQL = f"""
WITH docs AS ({RAW_DOCS})
SELECT load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE t IS NULL OR json_type(t) = 'NULL') AS n_null_tracks,
       count(*) FILTER (WHERE TRY_CAST(t ->> 'is_local' AS BOOLEAN)) AS n_local,
       count(DISTINCT t ->> 'id') AS n_tracks
FROM docs GROUP BY load_date
"""

REPEATED_LOADS_SQL = """
WITH loads AS (
    SELECT load_date, count(*) AS n_rows, string_agg(track, chr(1) ORDER BY track) AS content
    FROM raw_tracks GROUP BY load_date
),
firsts AS (SELECT content, min(load_date) AS original_load FROM loads GROUP BY content)
SELECT l.load_date, f.original_load, l.n_rows
FROM loads l JOIN firsts f ON l.content = f.content
WHERE l.load_date > f.original_load
"""

COLLABORATION_PAIRS_SQL = f"""
WITH docs AS ({RAW_DOCS}),
credits AS (
    SELECT DISTINCT t ->> 'id' AS track_id, unnest(CAST(t -> 'artists' AS JSON[])) ->> 'id' AS artist_id
    FROM docs WHERE t ->> 'id' IS NOT NULL AND json_type(t -> 'artists') = 'ARRAY'
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(DISTINCT a.track_id) AS n_tracks
FROM credits a JOIN credits b ON a.track_id = b.track_id AND a.artist_id < b.artist_id
GROUP BY 1, 2
"""

ARTIST_NAME_CONFLICTS_SQL = f"""
WITH credits AS ({ARTIST_CREDITS_SQL}),
p AS (
    SELECT DISTINCT artist_name, artist_id FROM credits WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
)
SELECT artist_name, CAST(count(*) AS INT) AS n_ids, list_sort(list(artist_id)) AS artist_ids
FROM p GROUP BY artist_name HAVING count(*) >= 2
"""

LOADS_BY_WEEK_SQL = f"""
SELECT {week_of("load_date")} AS week_ending, count(*) AS n_rows, count(DISTINCT load_date) AS n_loads
FROM raw_tracks GROUP BY 1
"""

RECORD_REASONS_SQL = f"""
WITH docs AS ({RAW_DOCS}),
f AS (
    SELECT row_id, track, t,
           TRY_CAST(t ->> 'duration_ms' AS DOUBLE) AS ms,
           t -> 'album' ->> 'release_date' AS rd
    FROM docs
)
SELECT row_id,
    CASE
        WHEN NOT json_valid(track) THEN 'unparseable'
        WHEN t IS NULL OR json_type(t) <> 'OBJECT' THEN 'null_track'
        WHEN json_type(t -> 'artists') IS DISTINCT FROM 'ARRAY' OR json_array_length(t -> 'artists') = 0
            THEN 'no_artists'
        WHEN coalesce(TRY_CAST(t ->> 'is_local' AS BOOLEAN), false) THEN 'local'
        WHEN t ->> 'id' IS NULL THEN 'no_id'
        WHEN rd IS NOT NULL AND {release_date_of("rd")} IS NULL THEN 'bad_release_date'
        WHEN {chart_duration_of("ms")} IS NULL THEN 'bad_duration'
        ELSE 'ok'
    END AS reason
FROM f
"""

EVENTS_BY_WEEK_SQL = f"""
SELECT {week_of("ts")} AS week_ending, count(*) AS n_rows FROM events GROUP BY 1
"""

STREAM_WEEKLY_COUNTS_SQL = f"""
WITH docs AS ({RAW_DOCS})
SELECT {week_of("load_date")} AS week_ending, count(*) AS n_rows, count(DISTINCT t ->> 'id') AS n_tracks
FROM docs GROUP BY 1
"""

FIRST_SIGHTINGS_SQL = f"""
WITH docs AS ({RAW_DOCS}),
ids AS (SELECT t ->> 'id' AS track_id, load_date, t ->> 'name' AS title FROM docs WHERE t ->> 'id' IS NOT NULL),
firsts AS (SELECT track_id, min(load_date) AS first_load FROM ids GROUP BY track_id)
SELECT f.track_id, f.first_load, min(i.title) AS first_title
FROM firsts f JOIN ids i ON i.track_id = f.track_id AND i.load_date = f.first_load
GROUP BY f.track_id, f.first_load
"""

ARTIST_CREDIT_SHARE_SQL = f"""
WITH docs AS ({RAW_DOCS}),
c AS (
    SELECT {week_of("load_date")} AS week_ending, unnest(CAST(t -> 'artists' AS JSON[])) ->> 'id' AS artist_id
    FROM docs WHERE json_type(t -> 'artists') = 'ARRAY'
),
a AS (SELECT week_ending, artist_id, count(*) AS n_credits FROM c WHERE artist_id IS NOT NULL GROUP BY ALL),
w AS (SELECT week_ending, sum(n_credits) AS total FROM a GROUP BY ALL)
SELECT a.week_ending, a.artist_id, a.n_credits, a.n_credits / w.total AS share
FROM a JOIN w USING (week_ending)
"""

TOP_CREDITED_ARTISTS_SQL = f"""
WITH credits AS ({ARTIST_CREDITS_SQL}),
c AS (SELECT artist_id, count(*) AS est_credits FROM credits WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT artist_id, est_credits FROM c
WHERE est_credits >= (SELECT sum(est_credits) FROM c) * 0.0075
"""

DISTINCT_TRACKS_WEEKLY_SQL = f"""
WITH docs AS ({RAW_DOCS})
SELECT {week_of("load_date")} AS week_ending, count(DISTINCT t ->> 'id') AS est_tracks
FROM docs WHERE (t ->> 'id') IS NOT NULL GROUP BY 1
"""
