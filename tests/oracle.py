"""Compare a Spark job's rows with the rows DuckDB computes from SQL."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["studies", "conditions", "brief_summaries", "eligibilities", "designs",
          "calculated_values", "outcomes", "raw_records", "search_responses",
          "field_catalog", "embeddings", "customer", "orders", "documents", "labels"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(df, root: str, sql: str):
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, r)) for r in cur.fetchall()]
    got = [r.asDict() for r in df.collect()]
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    e = rows_of(expected, cols)
    g = rows_of(got, cols)
    assert len(e) == len(g), (len(e), len(g))
    for a, b in zip(g, e):
        assert a == b, (a, b)
