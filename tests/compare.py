"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["packages", "resources", "etl_configs", "web_hits", "gauge_sites", "gauge_readings",
          "inspections", "tickets", "permit_extract", "bids", "api_usage", "indicators"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def canon(v):
    """A comparable form of one value: floats rounded, JSON text parsed, times as text."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return json.dumps([canon(x) for x in v], sort_keys=True, default=str)
    if isinstance(v, dict):
        return json.dumps({k: canon(x) for k, x in v.items()}, sort_keys=True, default=str)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v, parse_int=float), sort_keys=True)
        except ValueError:
            return v
    return v


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(canon(x.asDict(recursive=True) if hasattr(x, "asDict") else x)
                         for x in r))
    return out


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(canon(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def _shape(row):
    """The row with floats blanked: rows are matched on this, floats compared closely."""
    return tuple((x is None, "float" if isinstance(x, float) else str(type(x).__name__),
                  "" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and
               isinstance(y, float) else x == y for x, y in zip(a, b))


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the two results; an empty list when they agree.

    Rows are matched as multisets on their non-float fields; within a match,
    floats must agree to a relative 1e-9.
    """
    cols, want = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
        return problems
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs oracle {len(want)}")
    groups: dict = {}
    for r in got:
        groups.setdefault(_shape(r), ([], []))[0].append(r)
    for r in want:
        groups.setdefault(_shape(r), ([], []))[1].append(r)
    only_a, only_b = [], []
    for a_rows, b_rows in groups.values():
        a_rows.sort(key=lambda r: [x for x in r if isinstance(x, float)])
        b_rows.sort(key=lambda r: [x for x in r if isinstance(x, float)])
        if len(a_rows) != len(b_rows) or not all(_close(x, y) for x, y in zip(a_rows, b_rows)):
            only_a += a_rows
            only_b += b_rows
    for r in only_a[:limit]:
        problems.append(f"spark only: {[str(x) for x in r]}")
    for r in only_b[:limit]:
        problems.append(f"oracle only: {[str(x) for x in r]}")
    return problems
