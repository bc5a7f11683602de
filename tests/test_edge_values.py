"""Thresholds between decimals, markup edge cases, merges and stored indexes."""

import pytest

from jacquard.operators import join as jn
from jacquard.operators import search as se
from jacquard.operators.index import build_index, write_index
from jacquard.operators.records import tokenize_records

BIB = ("rec_id long, rec_key string, kind string, venue string, year int, title string, authors array<string>, "
       "modified_at timestamp, delivered_at timestamp")


def bib(spark, folder, titles):
    """A folder with one version of each title as a record."""
    from datetime import datetime

    day = datetime(2024, 1, 1)
    rows = [(i, f"k/{i}", "article", "v", 2020, t, [], day, day) for i, t in enumerate(titles)]
    spark.createDataFrame(rows, BIB).write.parquet(f"{folder}/bib_records.parquet")
    return str(folder)


def test_two_thirds_is_reached(spark):
    recs = spark.createDataFrame([(1, "x y z"), (2, "x y"), (3, "x q r s")], "rec_id long, text string")
    tau = 2 / 3
    for method in ("prefix", "token"):
        index = build_index(recs, method, tau, order="rarest")
        assert [(r[0], r[1]) for r in jn.index_self_join(index, tau).collect()] == [(1, 2)]
    asked = se.prepare_requests(spark.createDataFrame([(1, "x y", tau), (2, "x", 1e-10)], "request_id long, query string, tau double"))
    want = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]
    assert sorted((r[0], r[1]) for r in se.scan_select(tokenize_records(recs), asked).collect()) == want
