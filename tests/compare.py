"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["results", "captures", "workloads", "thresholds", "clusters", "nodes", "pods", "controllers", "resources",
          "job_polls", "log_lines", "operations"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, bool):
        return v
    if isinstance(v, int) or type(v).__name__.startswith("int"):
        return int(v)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def _with_source(df: pd.DataFrame, columns: list[str]) -> list[tuple[tuple, tuple]]:
    """Rounded rows in order, each with the values it was made from."""
    out = [(tuple(_norm(x) for x in rec), rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r[0]))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [rounded for rounded, _ in _with_source(df, columns)]


def _either_side(a, b) -> bool:
    """Whether two numbers are the same but for float noise, which may round them to different neighbours."""
    return isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-12)


def spark_pandas(sdf, columns: list[str]) -> pd.DataFrame:
    return sdf.select(*columns).toPandas()


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    columns = list(expected.columns)
    got = _with_source(spark_pandas(spark_df, columns), columns)
    want = _with_source(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for (g, g_source), (w, w_source) in zip(got, want):
        same = all(a == b or _either_side(x, y) for a, b, x, y in zip(g, w, g_source, w_source))
        assert same, f"first difference:\n spark {g}\n duckdb {w}"
