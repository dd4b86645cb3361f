"""Compare Spark results with plain SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "hazard_event",
    "hazard_tsunami",
    "hazard_damage",
    "hazard_location",
    "catalogue_lines",
]


def duck(tables_dir: str, extra: dict | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (extra or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", x) for x in row)


def same_rows(left: list[tuple], right: list[tuple], ordered: bool = False) -> bool:
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    return a == b


def assert_matches(df, con, sql: str, ordered: bool = False) -> None:
    cols, expected = sql_rows(con, sql)
    got_cols, got = spark_rows(df)
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    if not same_rows(got, expected, ordered):
        a = sorted(map(str, got))
        b = sorted(map(str, expected))
        only_got = [r for r in a if r not in b][:5]
        only_exp = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in result {only_got}; "
            f"only expected {only_exp}"
        )
