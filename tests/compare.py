"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "league_catalog", "team_aliases", "match_results", "elo_intervals", "fixtures", "shot_records",
    "player_match_rows", "match_events", "match_heads", "html_pages", "rating_cells",
    "match_sheets", "report_links", "site_pages",
)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour") and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, root: str, columns: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    columns = columns or list(got.columns)
    missing = [c for c in columns if c not in want.columns]
    assert not missing, f"reference lacks columns {missing}"
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first differing row:\n spark     {a}\n reference {b}"
