"""Compare a Spark result with a DuckDB query stating the expected rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("item_feed", "labelled_points", "point_files", "sketch_specs", "start_centers")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b)
        )
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, sql: str, tables_dir: str, key: list[str], tol: float = 1e-9):
    """Rows of ``spark_df`` equal the rows of ``sql``, matched on ``key``."""
    got = spark_df.toPandas()
    want = duck(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    assert len(got) == len(want), (len(got), len(want))
    g = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(got, cols)}
    w = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(want, cols)}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), (sorted(set(g) - set(w))[:5], sorted(set(w) - set(g))[:5])
    bad = [(k, g[k], w[k]) for k in g if not _close(g[k], w[k], tol)]
    assert not bad, bad[:5]
