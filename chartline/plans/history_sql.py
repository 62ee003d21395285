"""Reference SQL for the reports over the current and history chart tables."""

from chartline.plans.sql_fragments import RAW_DOCS, week_of

COLS = "song_title, artists, track_id, popularity, song_duration_mins, track_number, release_date, load_timestamp"
HISTORY_WEEKS = f"SELECT *, {week_of('load_timestamp')} AS week_ending FROM chart_history"
CURRENT_WEEKS = f"SELECT *, {week_of('load_timestamp')} AS week_ending FROM chart_current"

DEDUP_COUNTS_SQL = f"SELECT {COLS}, count(*) AS n_copies FROM chart_history GROUP BY ALL"

WEEKLY_SUMMARY_SQL = f"""
WITH h AS ({HISTORY_WEEKS})
SELECT week_ending, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {COLS} FROM h h2 WHERE h2.week_ending = h.week_ending)) AS n_distinct_rows,
       count(DISTINCT track_id) AS n_tracks, count(DISTINCT load_timestamp) AS n_runs
FROM h GROUP BY week_ending
"""

WEEKS_ON_CHART_SQL = f"""
WITH w AS (
    SELECT track_id, week_ending FROM ({HISTORY_WEEKS}) UNION SELECT track_id, week_ending FROM ({CURRENT_WEEKS})
)
SELECT track_id, count(DISTINCT week_ending) AS n_weeks, min(week_ending) AS first_week, max(week_ending) AS last_week
FROM w WHERE track_id IS NOT NULL GROUP BY track_id
"""

WEEKLY_POPULARITY = f"""
SELECT track_id, week_ending, arg_max(popularity, (load_timestamp, popularity)) AS popularity
FROM ({HISTORY_WEEKS}) WHERE track_id IS NOT NULL AND popularity IS NOT NULL GROUP BY ALL
"""

POPULARITY_CHANGES_SQL = f"""
WITH wp AS ({WEEKLY_POPULARITY})
SELECT track_id, week_ending, popularity,
       lag(week_ending) OVER w AS previous_week,
       lag(popularity) OVER w AS previous_popularity,
       popularity - lag(popularity) OVER w AS change
FROM wp WINDOW w AS (PARTITION BY track_id ORDER BY week_ending)
"""

POPULARITY_RANK_SQL = f"""
WITH b AS (
    SELECT week_ending, track_id, max(popularity) AS popularity FROM ({HISTORY_WEEKS})
    WHERE track_id IS NOT NULL AND popularity IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY week_ending ORDER BY popularity DESC) AS INT) AS rank FROM b)
SELECT week_ending, track_id, popularity, rank FROM r WHERE rank <= 10
"""

ARTIST_PRESENCE_SQL = f"""
WITH d AS (SELECT DISTINCT {COLS}, {week_of('load_timestamp')} AS week_ending FROM chart_history),
n AS (
    SELECT DISTINCT {COLS}, week_ending, unnest(string_split(coalesce(artists, ''), ', ')) AS artist FROM d
)
SELECT artist, count(DISTINCT track_id) AS n_tracks, count(DISTINCT week_ending) AS n_weeks, count(*) AS n_rows
FROM n WHERE artist <> '' GROUP BY artist
"""

ARTIST_WEEKLY_TOP_SQL = f"""
WITH n AS (
    SELECT week_ending, track_id, unnest(string_split(coalesce(artists, ''), ', ')) AS artist FROM ({HISTORY_WEEKS})
),
c AS (SELECT week_ending, artist, count(DISTINCT track_id) AS n_tracks FROM n WHERE artist <> '' GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY week_ending ORDER BY n_tracks DESC) AS INT) AS rank FROM c)
SELECT week_ending, artist, n_tracks, rank FROM r WHERE rank <= 5
"""

CURRENT_VS_LAST_SQL = f"""
WITH h AS ({HISTORY_WEEKS}),
b AS (
    SELECT track_id, max(popularity) AS popularity_before FROM h
    WHERE week_ending = (SELECT max(week_ending) FROM h) AND track_id IS NOT NULL GROUP BY track_id
),
n AS (SELECT track_id, max(popularity) AS popularity_now FROM chart_current WHERE track_id IS NOT NULL GROUP BY track_id)
SELECT coalesce(n.track_id, b.track_id) AS track_id,
       CASE WHEN n.track_id IS NOT NULL AND b.track_id IS NOT NULL THEN 'stayed'
            WHEN n.track_id IS NOT NULL THEN 'new' ELSE 'gone' END AS status,
       n.popularity_now, b.popularity_before
FROM n FULL OUTER JOIN b ON n.track_id = b.track_id
"""

RELEASE_AGE_SQL = f"""
WITH t AS (
    SELECT week_ending, track_id, min(release_date) AS release_date FROM ({HISTORY_WEEKS})
    WHERE track_id IS NOT NULL AND release_date IS NOT NULL GROUP BY ALL
)
SELECT week_ending, count(*) AS n_tracks, avg(week_ending - release_date) AS avg_age_days,
       count(*) FILTER (WHERE week_ending - release_date <= 28) AS n_fresh
FROM t GROUP BY week_ending
"""

DURATION_HISTOGRAM_SQL = """
SELECT CAST(split_part(song_duration_mins, ':', 2) AS INT) AS minutes, count(DISTINCT track_id) AS n_tracks
FROM chart_history WHERE track_id IS NOT NULL GROUP BY 1
"""

ROLLOVER_SQL = f"""
SELECT {COLS}, {week_of('load_timestamp')} AS week_ending FROM chart_history
UNION ALL
SELECT {COLS}, {week_of('load_timestamp')} AS week_ending FROM chart_current
"""

ARCHIVES_SQL = f"""
SELECT *, CAST(dense_rank() OVER (ORDER BY week_ending) AS INT) AS archive_no FROM ({ROLLOVER_SQL})
"""

TABLE_SETUP_SQL = """
SELECT 'raw_tracks' AS table_name, CAST(0 AS BIGINT) AS rows_after_setup, CAST(0 AS BIGINT) AS rows_after_reset
UNION ALL SELECT 'chart_current', (SELECT count(*) FROM chart_current), 0
UNION ALL SELECT 'chart_history', (SELECT count(*) FROM chart_history), (SELECT count(*) FROM chart_history)
"""

LATEST = """
SELECT track_id,
       arg_min(struct_pack(song_title, artists, popularity, song_duration_mins, track_number, release_date,
                           load_timestamp),
               (-epoch_us(load_timestamp), -coalesce(popularity, -9223372036854775807), song_title)) AS r,
       min(load_timestamp) AS first_seen
FROM {t} WHERE track_id IS NOT NULL GROUP BY track_id
"""

CATALOG_UPSERT_SQL = f"""
WITH h AS ({LATEST.format(t='chart_history')}), c AS ({LATEST.format(t='chart_current')})
SELECT coalesce(c.track_id, h.track_id) AS track_id,
       coalesce(c.r, h.r).song_title AS song_title, coalesce(c.r, h.r).artists AS artists,
       coalesce(c.r, h.r).popularity AS popularity, coalesce(c.r, h.r).song_duration_mins AS song_duration_mins,
       coalesce(c.r, h.r).track_number AS track_number, coalesce(c.r, h.r).release_date AS release_date,
       least(c.first_seen, h.first_seen) AS first_seen,
       coalesce(c.r, h.r).load_timestamp AS last_seen,
       CASE WHEN h.track_id IS NULL THEN 'inserted'
            WHEN c.track_id IS NULL THEN 'kept'
            WHEN h.r.song_title IS DISTINCT FROM c.r.song_title OR h.r.artists IS DISTINCT FROM c.r.artists
              OR h.r.popularity IS DISTINCT FROM c.r.popularity
              OR h.r.song_duration_mins IS DISTINCT FROM c.r.song_duration_mins
              OR h.r.track_number IS DISTINCT FROM c.r.track_number
              OR h.r.release_date IS DISTINCT FROM c.r.release_date THEN 'updated'
            ELSE 'unchanged' END AS action
FROM c FULL OUTER JOIN h ON c.track_id = h.track_id
"""

VERSIONS_SQL = """
WITH rows AS (
    SELECT DISTINCT track_id, load_timestamp, song_title, artists, song_duration_mins, track_number, release_date
    FROM (SELECT * FROM chart_history UNION ALL SELECT * FROM chart_current) WHERE track_id IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                   WHEN (song_title, artists, song_duration_mins, track_number, release_date)
                        IS DISTINCT FROM lag((song_title, artists, song_duration_mins, track_number, release_date)) OVER w
                   THEN 1 ELSE 0 END AS is_start
    FROM rows WINDOW w AS (PARTITION BY track_id ORDER BY load_timestamp, song_title, artists)
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY track_id ORDER BY load_timestamp, song_title, artists
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM marked
),
firsts AS (SELECT * FROM numbered WHERE is_start = 1)
SELECT track_id, CAST(version AS INT) AS version, song_title, artists, song_duration_mins, track_number, release_date,
       load_timestamp AS valid_from,
       lead(load_timestamp) OVER (PARTITION BY track_id ORDER BY version) AS valid_to,
       lead(load_timestamp) OVER (PARTITION BY track_id ORDER BY version) IS NULL AS is_current
FROM firsts
"""

# Every current row once; a table stored as one file is consumed by the first trigger.
CHANGE_FEED_SQL = f"SELECT {COLS}, CAST(0 AS BIGINT) AS batch_id FROM chart_current"

ARTIST_STREAKS_SQL = f"""
WITH b AS (
    SELECT *, {week_of('load_timestamp')} AS week_ending
    FROM (SELECT {COLS} FROM chart_history UNION ALL SELECT {COLS} FROM chart_current)
),
w AS (SELECT week_ending, row_number() OVER (ORDER BY week_ending) AS week FROM (SELECT DISTINCT week_ending FROM b)),
n AS (
    SELECT DISTINCT unnest(string_split(coalesce(artists, ''), ', ')) AS artist, week_ending
    FROM b WHERE track_id IS NOT NULL
),
r AS (
    SELECT artist, week_ending, week - row_number() OVER (PARTITION BY artist ORDER BY week) AS run
    FROM n JOIN w USING (week_ending) WHERE artist <> ''
),
s AS (
    SELECT artist, CAST(count(*) AS INT) AS longest_streak, min(week_ending) AS streak_start, max(week_ending) AS streak_end
    FROM r GROUP BY artist, run
)
SELECT * FROM s
QUALIFY row_number() OVER (PARTITION BY artist ORDER BY longest_streak DESC, streak_start) = 1
"""

# The history with true durations, from the load nearest to each row: the last one before it, else the first after.
REPAIRED_HISTORY_SQL = f"""
WITH docs AS ({RAW_DOCS}),
loads AS (
    SELECT t ->> 'id' AS track_id, load_date, min(CAST(CAST(t ->> 'duration_ms' AS DOUBLE) AS BIGINT)) AS ms
    FROM docs
    WHERE json_type(t -> 'duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND CAST(t ->> 'duration_ms' AS DOUBLE) >= 0 AND CAST(t ->> 'duration_ms' AS DOUBLE) % 1 = 0
    GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER () AS n FROM chart_history),
nearest AS (
    SELECT n, coalesce(
        arg_max(ms, load_date) FILTER (load_date <= load_timestamp),
        arg_min(ms, load_date) FILTER (load_date > load_timestamp)) AS duration_ms
    FROM numbered JOIN loads USING (track_id)
    GROUP BY n
)
SELECT
    song_title, artists, track_id, popularity,
    CASE WHEN duration_ms IS NULL THEN song_duration_mins ELSE printf('%02d:%02d:%02d',
        duration_ms // 3600000, duration_ms // 60000 % 60, duration_ms // 1000 % 60) END AS song_duration_mins,
    track_number, release_date, load_timestamp, song_duration_mins AS old_duration, duration_ms
FROM numbered LEFT JOIN nearest USING (n)
"""
