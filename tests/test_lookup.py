"""Lookups in a stored index: same rows, however many signatures are asked for."""

import pytest
from pyspark.sql import functions as F

from jacquard.operators import index as ix
from jacquard.sources.tables import new_work_dir


@pytest.fixture(scope="module")
def stored(spark):
    titles = spark.range(20_000).select(F.col("id").alias("rec_id"), F.concat_ws(
        " ", F.concat(F.lit("w"), "id"), F.concat(F.lit("v"), F.col("id") % 900), F.lit("common")).alias("text"))
    return ix.write_index(ix.build_index(titles, "token", buckets=4), new_work_dir(spark, "lookup"))


@pytest.mark.parametrize("asked", [[], [None], ["missing"], ["v7"], ["common", "v7", "v7", None, "w19999"],
                                   [f"w{i}" for i in range(ix.MOST_PUSHED)], [f"w{i}" for i in range(ix.MOST_PUSHED + 1)]])
def test_lookup_equals_filter(spark, stored, asked):
    sigs = spark.createDataFrame([(i, s) for i, s in enumerate(asked)], "request int, sig string")
    expected = []
    for i, sig in enumerate(asked):
        if sig and sig[0] == "w":
            expected.append((i, sig, int(sig[1:])))
        elif sig in ("common", "v7"):
            expected += [(i, sig, r) for r in range(20_000) if sig == "common" or r % 900 == 7]
    got = ix.lookup_postings(stored, sigs).select("request", "sig", "rec_id")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_few_signatures_reach_the_scan(spark, stored):
    sigs = spark.createDataFrame([("v7",), ("w5",)], "sig string")
    plan = ix.lookup_postings(stored, sigs)._jdf.queryExecution().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "v7" in pushed[:200] and "w5" in pushed[:200]
