"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["regular_games", "tourney_games", "ordinals", "seeds", "conferences", "team_ratings",
          "matchup_ids", "runs", "tourney_days"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = [tuple(_norm(v, 15) for v in row) for row in df.itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, str(type(x)), (round(x, digits) if isinstance(x, float) else x) if x is not None else 0)
                     for x in r)

    return sorted(out, key=key)


def assert_same(spark_df, sql: str, folder: str, digits: int = 5) -> int:
    """Assert equal column names and equal rows (doubles rounded); return the row count."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, digits), rows_of(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
    return len(g)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
    return x == y
