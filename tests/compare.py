"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["shop_events", "event_csv_lines", "model_scores", "tree_nodes", "tree_models"]


def duck(sql: str, data_dir: str, extra_views: dict | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra_views or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, int):
            out.append((1, v))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of(frame: pd.DataFrame, columns) -> list:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-9, abs_tol=1e-9):
    columns = list(columns or expected.columns)
    assert list(actual.columns)[:len(columns)] == columns or set(columns) <= set(actual.columns), \
        f"columns differ: {list(actual.columns)} vs {columns}"
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(columns, ra, re_):
            if va is None or ve is None:
                assert va is None and ve is None, f"row {i} col {c}: {va!r} vs {ve!r}\n{ra}\n{re_}"
            elif isinstance(va, float) or isinstance(ve, float):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), \
                    f"row {i} col {c}: {va!r} vs {ve!r}\n{ra}\n{re_}"
            else:
                assert va == ve, f"row {i} col {c}: {va!r} vs {ve!r}\n{ra}\n{re_}"
