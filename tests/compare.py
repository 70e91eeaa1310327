"""Helpers to compare a Spark result with DuckDB expected-result SQL as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    got_n, exp_n = normalise(got), normalise(expected)
    assert len(got_n) == len(exp_n), f"row count {len(got_n)} != {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
