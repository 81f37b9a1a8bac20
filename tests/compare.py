"""Compare a Spark result with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, cols, keep):
    idx = [cols.index(c) for c in keep]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=_key)


def assert_same(df, sql: str, folder: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert the Spark DataFrame and the DuckDB SQL return the same multiset of rows (column names must
    match too). Returns the row count."""
    spark_cols = [c for c in df.columns if c not in ignore]
    rows = [tuple(r) for r in df.select(*spark_cols).collect()]
    db_cols, db_rows = duckdb_rows(sql, folder)
    db_keep = [c for c in db_cols if c not in ignore]
    assert spark_cols == db_keep, f"columns differ: {spark_cols} vs {db_keep}"
    a = normalized(rows, spark_cols, spark_cols)
    b = normalized(db_rows, db_cols, db_keep)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = sorted(sa - sb, key=_key)[:5]
        only_b = sorted(sb - sa, key=_key)[:5]
        raise AssertionError(f"rows differ: spark {len(a)} rows, duckdb {len(b)} rows;\n"
                             f"only in spark: {only_a}\nonly in duckdb: {only_b}")
    return len(a)
