"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("etudiants", "insee_population_enrichi", "geo_ref_department_region", "landing_lines")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, base_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert [c.lower() for c in cols] == [n.lower() for n in names], (cols, names)
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == \
               [tuple(_norm(v, digits) for v in r) for r in want]
    g, w = normalised(got, digits), normalised(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
