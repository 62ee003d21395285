import decimal

import duckdb

TABLES = [
    "playlist_captures",
    "stage_files",
    "raw_tracks",
    "chart_current",
    "chart_history",
    "events",
    "orders",
    "lineitem",
    "supplier",
]


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def bag(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_rows(con, sql):
    rel = con.execute(sql)
    return [c[0] for c in rel.description], rel.fetchall()
