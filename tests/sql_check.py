"""Compare a Spark result with DuckDB SQL over the same landed tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["feed_files", "activity_lines", "tag_lines", "revenue_lines", "events", "documents"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int)) and not isinstance(v, str):
        try:
            return round(float(v), 6)
        except (TypeError, ValueError):
            return v
    return v


def rows_of(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def compare(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    return got, want
