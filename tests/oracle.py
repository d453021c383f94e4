"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "stock_ticks price_lines tagged_closes speed_readings speed_limits tweet_records web_sessions "
    "meter_lines feed_lines card_transactions census_puts"
).split()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, (list, tuple)):
        return ("3seq", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return ("4ts", v.tz_localize(None).value // 1000 if v.tzinfo else v.value // 1000)
    if isinstance(v, dict):
        return ("5map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, bool):
        return ("6int", int(v))
    if isinstance(v, int):
        return ("2num", float(v))
    if hasattr(v, "is_finite"):
        return ("2num", float(v))
    return ("7str", str(v))


def rows_of(pdf: pd.DataFrame) -> list:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple, dict, str, bytes)) and hasattr(v, "__float__") and pd.isna(v) and not (isinstance(v, float) and math.isnan(v)):
                v = None
            elif isinstance(v, pd.Timestamp):
                pass
            elif hasattr(v, "item") and not hasattr(v, "tolist"):
                v = v.item()
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out)


def spark_rows(df) -> list:
    out = []
    for r in df.collect():
        row = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            if isinstance(v, __import__("datetime").datetime):
                v = pd.Timestamp(v)
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Same column names and the same multiset of rows (floats to 6 places); returns the row count."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == df.columns, (names, df.columns)
    want = sorted(tuple(_norm(pd.Timestamp(v) if isinstance(v, __import__("datetime").datetime) else v) for v in r) for r in cur.fetchall())
    got = spark_rows(df)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for a, b in zip(got, want):
        assert _close(a, b), (a, b)
    return len(got)


def _sort_key(v):
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    if isinstance(v, float):
        return round(v, 3)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
