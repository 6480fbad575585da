"""Compare a Spark result with the job's reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from staffbook.plans import reference_sql
from staffbook.sources.schemas import SCHEMAS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the data set at ``root``."""
    con = duckdb.connect()
    for table in SCHEMAS:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v).normalize()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def oracle_rows(name: str, root: str, columns: list[str] | None = None) -> list[tuple]:
    con = duck(root)
    rel = con.execute(reference_sql.sql(name))
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return normalise(rows)


def assert_matches(df, name: str, root: str, columns: list[str] | None = None):
    cols = columns or df.columns
    got = normalise([tuple(r) for r in df.select(*cols).collect()])
    want = oracle_rows(name, root, cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{name}: {g} != {w}"
