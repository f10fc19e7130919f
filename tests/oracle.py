"""Runs reference DuckDB statements over a data folder and compares row multisets."""

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    desc = con.execute(f"DESCRIBE ({sql})").fetchall()
    ts_cols = [r[0] for r in desc if r[1].startswith("TIMESTAMP")]
    if ts_cols:
        repl = ", ".join(f'epoch_us("{c}") AS "{c}"' for c in ts_cols)
        sql = f"SELECT * REPLACE ({repl}) FROM ({sql})"
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df):
    from pyspark.sql import functions as F
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
            for f in df.schema.fields]
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def assert_same(df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
