"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("vehicle_messages", "travel_store", "total_counts_store", "window_counts_store",
          "driver_assessments")


def normalise(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df):
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.sql(sql)
    names = res.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(normalise(r[i]) for i in idx) for r in res.fetchall()), key=repr)
