"""Comparison helpers: DuckDB views over a data folder and order-insensitive row comparison."""

from __future__ import annotations

import math
import os


def duck(data_dir: str):
    """A DuckDB connection with one view per parquet table of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            path = os.path.join(data_dir, name)
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int = 6):
    return sorted(
        (tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr
    )


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql: str, digits: int = 6):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    mismatches = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
