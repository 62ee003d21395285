"""Fixed schemas of the raw, current and history tables."""

from pyspark.sql import types as T

# Columns of the typed chart tables, in table order.
CHART_COLUMNS = [
    "song_title",
    "artists",
    "track_id",
    "popularity",
    "song_duration_mins",
    "track_number",
    "release_date",
    "load_timestamp",
]

# The six columns that identify one chart row within a transform run.
CHART_KEY = [
    "song_title",
    "track_id",
    "popularity",
    "song_duration_mins",
    "track_number",
    "release_date",
]

CHART_SCHEMA = T.StructType(
    [
        T.StructField("song_title", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("song_duration_mins", T.StringType()),
        T.StructField("track_number", T.LongType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("load_timestamp", T.TimestampNTZType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("track", T.StringType()),
        T.StructField("row_id", T.StringType()),
        T.StructField("load_date", T.TimestampNTZType()),
    ]
)

# Raw rows written by the loaders also keep where each element came from.
LOADED_RAW_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("source_path", T.StringType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

STAGE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

CAPTURES_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The fixed list of track keys that the chart pivot turns into columns.
TRACK_KEYS = [
    "album", "artists", "disc_number", "duration_ms", "episode", "explicit",
    "external_ids", "external_urls", "href", "id", "is_local", "is_playable",
    "name", "popularity", "preview_url", "track", "track_number", "type", "uri",
]
