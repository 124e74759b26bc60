"""Row comparison of a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

MAIL_TABLES = ("mail_files", "mail_store", "mail_store_b", "stream_files")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's mail tables as views under their names."""
    con = duckdb.connect()
    for name in MAIL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name)}.parquet'")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    expected = con.sql(sql)
    assert df.columns == list(expected.columns)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in expected.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
