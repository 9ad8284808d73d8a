"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["loan_history", "loan_requests", "bureau_reports", "bike_trips"]


SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
    "array<string>": "VARCHAR[]",
}


def duck_types(folder: str, sql: str) -> list[str]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [str(d[1]) for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, float_tol: float = 1e-6):
    cols, expected = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    types = [SPARK_TO_DUCK.get(t, t) for _, t in df.dtypes]
    assert types == duck_types(folder, sql), (types, duck_types(folder, sql))
    got = sorted(rows_of(df), key=_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
