"""Order-free comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("links", "nodes", "groupings", "graph_catalog", "link_changes", "source_lines", "run_configs")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return ("null-or-nan",)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating, float)):
        return float(f"{float(v):.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return ("null-or-nan",)
    return v


def rows(values, width: int) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in values]
    assert all(len(r) == width for r in out)
    return sorted(out, key=repr)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, statement: str) -> None:
    """The Spark result and the SQL result hold the same rows, in any order."""
    cur = con.execute(statement)
    cols = spark_df.columns
    names = [d[0] for d in cur.description]
    assert names == cols, (names, cols)
    want = rows(cur.fetchall(), len(cols))
    got = rows([tuple(r) for r in spark_df.collect()], len(cols))
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]
