"""Builders of small tick and bar tables for tests, and comparison helpers."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import duckdb
import numpy as np
import pandas as pd

from tickstream.schemas import BAR_SCHEMA, TICK_SCHEMA

DAY = datetime(2024, 1, 2, tzinfo=timezone.utc)


def at(hh: int, mm: int, ss: int = 0) -> datetime:
    """An instant on the test day, UTC."""
    return DAY.replace(hour=hh, minute=mm, second=ss)


def ticks(spark, rows):
    """Tick rows from (ticker, time, close) triples; other columns filled plainly."""
    data = [
        (sym, t, "2024-01-02 00:00:00+00:00", c, c, c, c, 0, 0.0, 0.0)
        for sym, t, c in rows
    ]
    return spark.createDataFrame(data, TICK_SCHEMA)


def bars(spark, rows):
    """Bar rows from (symbol, bar_start, close, fetched_at) tuples."""
    data = [(s, b, c, c, c, c, 0, 0.0, 0.0, f) for s, b, c, f in rows]
    return spark.createDataFrame(data, BAR_SCHEMA)


def rows_by(df, *keys):
    """Collected rows as dicts keyed by the given columns."""
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over the market tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("ticks", "bars", "watchlist"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    """Equal as multisets of rows; doubles compared with a relative tolerance."""
    got, want = _norm(got), _norm(want)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    want = want.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in keys:
        x, y = got[c], want[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xf, yf = x.astype(float), y.astype(float)
            ok = (xf.isna() & yf.isna()) | np.isclose(xf, yf, rtol=1e-9, atol=1e-9)
        else:
            ok = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        assert ok.all(), f"column {c}: {int((~ok).sum())} differing rows"


def minutes(n: int) -> timedelta:
    return timedelta(minutes=n)
