-- Typed chart rows of the raw documents in view `raw_tracks`, in Spark SQL.
-- The same result as chartline.plans.transform.chart_rows without the run
-- time column: one parse per document, fields read by path, tracks without
-- artists dropped, one row per distinct six identifying columns, artist
-- names distinct, in code-point order, joined by ', '.
WITH docs AS (
    SELECT parse_json(track) AS doc FROM raw_tracks
),
fields AS (
    SELECT
        try_variant_get(doc, '$.track.id', 'string') AS track_id,
        try_variant_get(doc, '$.track.name', 'string') AS song_title,
        CAST(try_variant_get(doc, '$.track.popularity', 'decimal(38,0)') AS BIGINT) AS popularity,
        try_variant_get(doc, '$.track.duration_ms', 'double') AS ms,
        CAST(try_variant_get(doc, '$.track.track_number', 'decimal(38,0)') AS BIGINT) AS track_number,
        try_variant_get(doc, '$.track.album.release_date', 'string') AS rd,
        transform(try_variant_get(doc, '$.track.artists', 'array<variant>'),
                  a -> try_variant_get(a, '$.name', 'string')) AS names
    FROM docs
),
typed AS (
    SELECT
        song_title, track_id, popularity, track_number, names,
        CASE
            WHEN ms IS NOT NULL AND floor(ms / 60000) BETWEEN 0 AND 59
             AND CAST(left(CAST(floor(ms / 60) AS STRING), 2) AS INT) BETWEEN 0 AND 59
            THEN format_string('%02d:%02d:%02d', 0, floor(ms / 60000),
                               CAST(left(CAST(floor(ms / 60) AS STRING), 2) AS INT))
        END AS song_duration_mins,
        CASE
            WHEN rd RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(rd, 'yyyy-MM-dd')
            WHEN rd RLIKE '^[0-9]{4}-[0-9]{2}$' THEN try_to_date(rd || '-01', 'yyyy-MM-dd')
            WHEN rd RLIKE '^[0-9]{4}$' THEN try_to_date(rd || '-01-01', 'yyyy-MM-dd')
        END AS rd_date
    FROM fields
),
grouped AS (
    SELECT
        song_title, track_id, popularity, song_duration_mins, track_number,
        CASE WHEN year(rd_date) > 0 THEN rd_date END AS release_date,
        collect_set(CASE WHEN size(names) > 0 THEN names END) AS name_sets,
        max(coalesce(size(names) > 0, false)) AS has_artists
    FROM typed
    GROUP BY song_title, track_id, popularity, song_duration_mins, track_number,
             CASE WHEN year(rd_date) > 0 THEN rd_date END
)
SELECT
    song_title,
    array_join(array_sort(array_distinct(filter(flatten(name_sets), x -> x IS NOT NULL))), ', ') AS artists,
    track_id, popularity, song_duration_mins, track_number, release_date
FROM grouped
WHERE has_artists
