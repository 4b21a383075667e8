"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as
multisets of rows (floats rounded, time zones normalised to UTC)."""

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def same_rows(df, con, sql):
    spark_rows = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in df.columns]
    duck_rows = Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())
    extra = list((spark_rows - duck_rows).elements())[:3]
    missing = list((duck_rows - spark_rows).elements())[:3]
    return spark_rows == duck_rows, f"only in Spark: {extra}; only in SQL: {missing}"
