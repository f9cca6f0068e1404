"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os

import duckdb

TABLES = ["order_rows", "request_msgs", "order_msgs", "nested_request_msgs", "feed_responses",
          "user_accounts", "browse_log", "click_log"]


def duck(data_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        try:
            return v.replace(tzinfo=None).isoformat()
        except TypeError:
            return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, json_cols=()) -> list[tuple]:
    out = []
    cols = df.columns
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append(tuple(_norm(json.loads(d[c]) if c in json_cols and d[c] is not None else d[c])
                         for c in cols))
    return out


def sort_key(t):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in t)


def assert_same(df, expected: list[dict], json_cols=()):
    got = sorted(rows_of(df, json_cols), key=sort_key)
    want = sorted((tuple(_norm(json.loads(e[c]) if c in json_cols and e[c] is not None else e[c])
                         for c in df.columns) for e in expected), key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
