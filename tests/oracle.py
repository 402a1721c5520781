"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bar_updates", "index_bars", "index_lists"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    got, want = _norm(got), _norm(want)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key:
        assert not got.duplicated(key).any(), "duplicate keys in result"
        got = got.sort_values(key).reset_index(drop=True)
        want = want.sort_values(key).reset_index(drop=True)
    else:
        got = got.sort_values(list(got.columns)).reset_index(drop=True)
        want = want.sort_values(list(want.columns)).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            nx, ny = np.isnan(x), np.isnan(y)
            bad = nx != ny
            both = ~nx & ~ny
            inf = both & (np.isinf(x) | np.isinf(y))
            bad |= inf & (x != y)
            fin = both & ~inf
            xf, yf = np.where(fin, x, 0.0), np.where(fin, y, 0.0)
            bad |= fin & (np.abs(xf - yf) > abs_ + rel * np.abs(yf))
            if bad.any():
                i = int(np.argmax(bad))
                raise AssertionError(f"column {c}: {int(bad.sum())} mismatches, first at {got.iloc[i][key].to_dict() if key else i}: {x[i]} vs {y[i]}")
        else:
            xa = a.astype(object).where(a.notna(), None).tolist()
            ya = b.astype(object).where(b.notna(), None).tolist()
            for i, (u, v) in enumerate(zip(xa, ya)):
                if u is None and v is None:
                    continue
                if isinstance(u, float) and isinstance(v, float) and math.isclose(u, v):
                    continue
                if u != v and not (u is not None and v is not None and pd.Timestamp(u) == pd.Timestamp(v) if hasattr(u, "year") else False):
                    raise AssertionError(f"column {c} row {i}: {u!r} vs {v!r}")
