"""Prefix postings that follow deliveries and are searched. All titles are made up here."""

from datetime import datetime

from pyspark.sql import functions as F

from jacquard.functions.text import distinct_tokens
from jacquard.operators.records import with_tokens
from jacquard.operators.search import prepare_requests

DAY = datetime(2024, 1, 1)
#: "a" comes first by code point and is in all titles.
TITLES = {i: f"a b{i} c{i % 7} d{i % 5} e{i}" for i in range(40)}


def similar(titles, queries, tau):
    words = {i: set(t.split()) for i, t in titles.items()}
    return {(q, i) for q, text in queries.items() for i, own in words.items()
            if len(own & set(text.split())) >= tau * len(own | set(text.split()))}


def test_titles_are_cleaned_once(spark, tmp_path):
    texts = ["a, b a", "", None, " \u3000\x1c\x85\xa0", "- . $ +", "\u2014x\u2014", "\u0130", "\u4e2d", "\u0301"]
    spark.createDataFrame(list(enumerate(texts)), "rec_id long, text string").write.parquet(f"{tmp_path}/texts")
    stored = spark.read.parquet(f"{tmp_path}/texts")
    found = with_tokens(stored)
    assert found._jdf.queryExecution().executedPlan().toString().count("regexp_replace") == 1
    want = stored.select("rec_id", distinct_tokens("text").alias("tokens")).where(F.size("tokens") > 0)
    assert {r["rec_id"]: (r["tokens"], r["n"]) for r in found.collect()} == {r[0]: (r[1], len(r[1])) for r in want.collect()}
