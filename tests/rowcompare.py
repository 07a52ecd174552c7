"""Row comparison between a Spark DataFrame and a DuckDB statement over the same tables."""

import datetime as dt
import decimal
import math
import os

TABLES = ["store_weeks", "sales_uploads", "upload_batches", "store_forecasts", "interactions", "hits",
          "visitor_events", "catalog", "brake_tests", "images"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if not math.isinf(v) else str(v)
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.4g}"
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return repr(x)


def _key(row):
    return tuple((x is None, _coarse(x)) for x in row)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(tables_dir, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=_key)


def spark_rows(df):
    return list(df.columns), sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def assert_same(df, tables_dir, sql):
    got_cols, got = spark_rows(df)
    exp_cols, exp = duckdb_rows(tables_dir, sql)
    assert got_cols == exp_cols
    assert len(got) == len(exp)
    assert close(tuple(got), tuple(exp))
