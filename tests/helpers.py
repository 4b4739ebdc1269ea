"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ("feeds", "organisations", "landed_files", "payload_rows", "agreements", "manifests",
          "registrations", "delivery_log", "poll_runs", "error_log")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            out[c] = col.astype("datetime64[us]").astype(str).where(col.notna(), None)
        elif pd.api.types.is_numeric_dtype(col) and not pd.api.types.is_bool_dtype(col):
            out[c] = col.astype("float64").round(6)
        out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and v != v) else
                            (tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else str(v)))
    return out.sort_values(list(out.columns), na_position="first", key=lambda s: s.fillna("")).reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    diff = (a != e) & ~(a.isna() & e.isna())
    if diff.any().any():
        bad = diff.any(axis=1)
        raise AssertionError(f"{int(bad.sum())} rows differ:\n{a[bad].head(5)}\nexpected:\n{e[bad].head(5)}")
