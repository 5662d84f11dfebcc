import datetime as dt
import math
import os

import duckdb


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") if abs(v) > 1e-9 else 0.0
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        return norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same_rows(df, base: str, sql: str):
    cols = df.columns
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    names, rows = duck_rows(base, sql)
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=repr)
    return got, want
