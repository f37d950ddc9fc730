"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_equal(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (g, w)
                if a is not None:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def check_against_sql(df, data_dir: str, sql: str):
    want = duck(data_dir).execute(sql).fetchall()
    got = spark_rows(df)
    rows_equal(got, want)
    return got
