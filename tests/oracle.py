"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["markets", "book_deltas", "book_snapshots", "trades", "minute_bars", "order_log_lines",
          "order_updates", "fills", "account_polls", "hedge_requests", "fix_messages"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime as dt
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, pd.Timestamp):
        return v
    try:
        import datetime as dt
        if isinstance(v, dt.datetime):
            return pd.Timestamp(v)
    except Exception:
        pass
    return v


def same_value(a, b, tol=1e-6):
    import decimal
    a, b = _norm(a), _norm(b)
    a = float(a) if isinstance(a, decimal.Decimal) else a
    b = float(b) if isinstance(b, decimal.Decimal) else b
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_matches(spark_df, sql: str, root: str, key: list[str], tol: float = 1e-6):
    got = spark_df.toPandas()
    con = duck(root)
    exp = con.execute(sql).df()
    cols = list(got.columns)
    exp = exp[cols]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    e = {tuple(_norm(r[k]) for k in key): r for _, r in exp.iterrows()}
    assert set(g) == set(e), f"keys differ: {list(set(g) ^ set(e))[:5]}"
    for k, row in e.items():
        other = g[k]
        for c in cols:
            assert same_value(other[c], row[c], tol), f"{k} column {c}: {other[c]!r} != {row[c]!r}"
