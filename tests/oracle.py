"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_key)


def spark_rows(df):
    return df.columns, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same(df, folder: str, sql: str) -> None:
    got_cols, got = spark_rows(df)
    exp_cols, exp = duckdb_rows(folder, sql)
    assert got_cols == exp_cols
    assert len(got) == len(exp)
    assert got == exp
