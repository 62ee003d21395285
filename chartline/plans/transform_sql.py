"""Reference SQL for the chart transform (without the run-time column)."""

from chartline.plans.sql_fragments import RAW_DOCS, chart_duration_of, release_date_of, rounded

CHART_ROWS_SQL = f"""
WITH docs AS ({RAW_DOCS}),
fields AS (
    SELECT
        t ->> 'id' AS track_id,
        t ->> 'name' AS song_title,
        {rounded("t ->> 'popularity'")} AS popularity,
        TRY_CAST(t ->> 'duration_ms' AS DOUBLE) AS ms,
        {rounded("t ->> 'track_number'")} AS track_number,
        t -> 'album' ->> 'release_date' AS rd,
        CAST(t -> 'artists' AS JSON[]) AS artist_list
    FROM docs
    WHERE json_type(t) = 'OBJECT' AND json_type(t -> 'artists') = 'ARRAY'
      AND json_array_length(t -> 'artists') > 0
),
exploded AS (
    SELECT
        song_title, track_id, popularity, {chart_duration_of("ms")} AS song_duration_mins, track_number,
        {release_date_of("rd")} AS release_date,
        unnest(artist_list) ->> 'name' AS artist_name
    FROM fields
)
SELECT
    song_title,
    coalesce(string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name), '') AS artists,
    track_id, popularity, song_duration_mins, track_number, release_date
FROM exploded
GROUP BY ALL
"""

# The backfill over the whole span of loads: chart rows plus the range start.
BACKFILL_SQL = f"""
SELECT *, (SELECT min(load_date) FROM raw_tracks) AS range_start FROM ({CHART_ROWS_SQL})
"""

# Every distinct chart row that the documents give or the chart tables hold, and where it is found.
CHART_AUDIT_SQL = f"""
WITH both_sides AS (
    SELECT *, true AS from_raw, NULL::TIMESTAMP AS load_timestamp FROM ({CHART_ROWS_SQL})
    UNION ALL BY NAME SELECT *, false AS from_raw FROM chart_history
    UNION ALL BY NAME SELECT *, false AS from_raw FROM chart_current
)
SELECT
    song_title, artists, track_id, popularity, song_duration_mins, track_number, release_date,
    CASE WHEN bool_and(from_raw) THEN 'raw_only' WHEN bool_or(from_raw) THEN 'both' ELSE 'chart_only' END AS status,
    count(*) FILTER (NOT from_raw) AS n_chart_rows,
    min(load_timestamp) AS first_charted,
    max(load_timestamp) AS last_charted
FROM both_sides
GROUP BY ALL
"""
