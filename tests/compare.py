"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def duckdb_rows(tables_dir: str, sql: str, names=("impression_log", "click_log",
                                                  "creative_feed", "model_weights")):
    import duckdb

    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty when both results hold the same rows under the same column
    names; otherwise a short description of the difference."""
    scols, srows = spark_result
    dcols, drows = duck_result
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_a}; "
            f"only in DuckDB: {only_b}")
