"""Compare a query's DataFrame with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("register_rows", "postal_ridings", "landed_files", "timeline_posts")


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def compare(df, root: str, sql: str):
    """Return (ok, message): the Spark rows and the DuckDB rows are equal as multisets by column name."""
    cols, rows = duck_rows(root, sql)
    spark_cols = df.columns
    missing = [c for c in spark_cols if c not in cols]
    if missing:
        return False, f"columns missing from the statement: {missing}"
    idx = [cols.index(c) for c in spark_cols]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in rows)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    if want == got:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:3]
    lack = list((want - got).items())[:3]
    return False, f"spark {sum(got.values())} vs duckdb {sum(want.values())}; only spark {extra}; only duckdb {lack}"
