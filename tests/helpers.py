"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

RAW_TABLES = ["raw_matches", "raw_lineups", "raw_shotmap", "raw_players_age", "national_teams",
              "calendar_pages", "match_payloads", "lineup_payloads", "shot_payloads", "player_payloads"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got, expected, digits: int = 9, ordered: bool = False):
    g, e = normalise(got, digits), normalise(expected, digits)
    if not ordered:
        g, e = sorted(g, key=sort_key), sorted(e, key=sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        assert a == b, f"row {i}: {a} != {b}"
