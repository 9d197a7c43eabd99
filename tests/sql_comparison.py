"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pyarrow as pa

from servicerlake.sources.tables import LANDING_TABLES


def _canon(v):
    """A value as both engines give it; floats have 9 digits, and NaN is not null."""
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float | decimal.Decimal):
        return "NaN" if math.isnan(v) else float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in v.items())
    return v


def canonical_rows(table: pa.Table) -> list[tuple]:
    rows = [tuple(_canon(v) for v in row) for row in zip(*(column.to_pylist() for column in table.columns), strict=True)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(sql: str, tables_dir: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, tables_dir: str, columns: list[str] | None = None):
    """The Spark result equals the reference SQL result as a multiset of rows; returns it as a pandas frame."""
    got, want = df.toArrow(), duck(sql, tables_dir)
    if columns is not None:
        assert got.column_names == columns
    assert got.column_names == want.column_names, (got.column_names, want.column_names)
    g, w = canonical_rows(got), canonical_rows(want)
    if g != w:
        gs, ws = set(g), set(w)
        extra = [r for r in g if r not in ws][:5]
        missing = [r for r in w if r not in gs][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; extra {extra}; missing {missing}")
    return got.to_pandas(date_as_object=True)
