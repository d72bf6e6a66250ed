"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = [
    "slots",
    "players",
    "player_ids",
    "market_values",
    "rankings",
    "rosters",
    "draft_picks",
    "roster_scores",
    "matchups",
    "trade_sides",
    "trade_items",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, repr(float(v)))
    if isinstance(v, bool):
        return (1, repr(v))
    if isinstance(v, int):
        return (1, repr(float(v)) if abs(v) < 2**53 else repr(v))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (1, v.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    return (1, str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(df[columns].notna(), None)
    return sorted(tuple(_norm(v) for v in row) for row in df.itertuples(index=False))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    """Assert equal column names and equal rows, ignoring row order."""
    got = spark_df.toPandas()
    if columns is None:
        got_cols, want_cols = list(got.columns), list(expected.columns)
        assert got_cols == want_cols, (got_cols, want_cols)
        columns = list(got.columns)
    g, e = rows_of(got, columns), rows_of(expected, columns)
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} vs sql {len(e)}; only spark {only_g}; only sql {only_e}"
        )
