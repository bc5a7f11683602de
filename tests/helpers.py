"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "bib_records", "dump_chunks", "index_lines", "search_requests", "join_requests",
    "documents", "pages",
)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(folder: str, sql: str, cols=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols] if cols else range(len(names))
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=repr)
