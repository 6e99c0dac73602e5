"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "meter_readings",
    "client_capacity",
    "power_prices",
    "fuel_prices",
    "weather_observed",
    "weather_forecast",
    "station_county_map",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.date)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, rel=1e-6, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=tol)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def differences(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], limit: int = 5) -> list[str]:
    """Describe mismatches between two results keyed by ``keys`` (empty if equal)."""
    out = []
    if sorted(got.columns) != sorted(want.columns):
        return [f"columns differ: {sorted(got.columns)} vs {sorted(want.columns)}"]
    if len(got) != len(want):
        out.append(f"row count {len(got)} vs {len(want)}")
    cols = list(want.columns)
    g = {tuple(_norm(r[k]) for k in keys): r for r in got[cols].to_dict("records")}
    w = {tuple(_norm(r[k]) for k in keys): r for r in want[cols].to_dict("records")}
    for k in list(w)[: 10**9]:
        if k not in g:
            out.append(f"missing key {k}")
        else:
            for c in cols:
                if not _same(_norm(g[k][c]), _norm(w[k][c])):
                    out.append(f"key {k} column {c}: {g[k][c]!r} vs {w[k][c]!r}")
        if len(out) >= limit:
            return out
    for k in g:
        if k not in w:
            out.append(f"extra key {k}")
            if len(out) >= limit:
                break
    return out
