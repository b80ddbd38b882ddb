"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import datetime as dt

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _micros(v) -> int:
    if isinstance(v, dt.datetime) or isinstance(v, pd.Timestamp):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    return int(pd.Timestamp(dt.datetime(v.year, v.month, v.day)).value // 1000)


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.floating, float)):
        return None if math.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        return _micros(pd.Timestamp(v) if isinstance(v, np.datetime64) else v)
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([list(r) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same(spark_df, tables_dir: str, sql: str) -> int:
    got = spark_rows(spark_df)
    want = duck(tables_dir, sql)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = normalise(got, cols), normalise(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    if g != w:
        diff = [(a, b) for a, b in zip(g, w) if a != b][:5]
        raise AssertionError(f"rows differ, first: {diff}")
    return len(g)
