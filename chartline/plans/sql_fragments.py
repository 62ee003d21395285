"""Shared DuckDB SQL fragments used by the reference SQL of the jobs.

The reference SQL states each job's result independently of Spark, over the
input tables registered as views under their own names.
"""


def week_of(ts: str) -> str:
    """Chart week (Friday 17:00 America/Chicago cut-off) of a UTC wall-clock timestamp."""
    return (
        "CAST(date_trunc('week', timezone('America/Chicago', timezone('UTC', "
        + ts
        + ")) - INTERVAL 113 HOUR) + INTERVAL 11 DAY AS DATE)"
    )


def release_date_of(text: str) -> str:
    """Release date text of day, month or year precision to a DATE; invalid gives NULL."""
    parsed = (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({text}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}') THEN try_strptime({text} || '-01', '%Y-%m-%d') "
        f"WHEN regexp_full_match({text}, '[0-9]{{4}}') THEN try_strptime({text} || '-01-01', '%Y-%m-%d') END"
    )
    return f"CASE WHEN year({parsed}) > 0 THEN CAST({parsed} AS DATE) END"


def chart_duration_of(ms: str) -> str:
    """The chart's duration text: 00:MM:SS with seconds = first two digits of floor(ms/60)."""
    minutes = f"floor(({ms}) / 60000)"
    seconds = f"CAST(left(CAST(CAST(floor(({ms}) / 60) AS BIGINT) AS VARCHAR), 2) AS INT)"
    return (
        f"CASE WHEN ({ms}) IS NOT NULL AND {minutes} BETWEEN 0 AND 59 AND {seconds} BETWEEN 0 AND 59 "
        f"THEN printf('00:%02d:%02d', CAST({minutes} AS BIGINT), {seconds}) END"
    )


def rounded(json_text: str) -> str:
    """A JSON number as BIGINT rounded half away from zero."""
    return f"CAST(round(TRY_CAST({json_text} AS DOUBLE)) AS BIGINT)"


# Raw documents with their track value ``t`` (NULL when the text is not JSON).
RAW_DOCS = (
    "SELECT row_id, load_date, track, "
    "CASE WHEN json_valid(track) THEN CAST(track AS JSON) -> 'track' END AS t FROM raw_tracks"
)
