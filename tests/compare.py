"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["minute_bars", "market_holidays", "order_history", "order_status_log", "position_snapshots",
          "cash_snapshots", "rule_docs", "model_replies", "bot_log", "ticker_sizes", "pause_flags"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import datetime as dt

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for r in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in r))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in t)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except TypeError:
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff(spark_df, duck_df: pd.DataFrame, rel=1e-9, limit=5) -> list[str]:
    cols = list(spark_df.columns)
    s_pd = spark_df.toPandas()
    a = sorted(rows(s_pd, cols), key=_key)
    b = sorted(rows(duck_df, cols), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    for x, y in zip(a, b):
        if not all(close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"spark={x} duckdb={y}")
            if len(problems) >= limit:
                break
    return problems
