"""Jobs over two corpora, text files and updated indexes, against plain Python."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from jacquard.operators.records import tokenize_records
from jacquard.operators.search import prepare_requests
from jacquard.plans import  maintenance_jobs, search_jobs
from jacquard.sources.records import corpus
from jacquard.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def words_of(titles, text="text"):
    """``{id: set of words}`` of all titles with words."""
    first = titles.columns[0]
    rows = tokenize_records(titles.select(F.col(first).alias("rec_id"), F.col(text).alias("text"))).where("n > 0")
    return {r["rec_id"]: frozenset(r["tokens"]) for r in rows.select("rec_id", "tokens").collect()}


def alike(left, right, tau):
    """``{(a, b): similarity}`` of all pairs at or above ``tau``."""
    holders, found = {}, {}
    for b, words in right.items():
        for w in words:
            holders.setdefault(w, []).append(b)
    for a, words in left.items():
        for b in {b for w in words for b in holders.get(w, ())}:
            score = len(words & right[b]) / len(words | right[b])
            if score >= tau:
                found[a, b] = score
    return found


def records(spark, small, deliveries=None, without=("www",)):
    return words_of(corpus(deliveries or read_table(spark, small, "bib_records"), without))


def test_updated_index_answers_like_a_new_one(spark, small):
    bib = read_table(spark, small, "bib_records")
    asked = {r["request_id"]: r for r in prepare_requests(read_table(spark, small, "search_requests")).collect()}
    early = bib.where(F.col("delivered_at") < F.lit("2025-01-01 00:00:00+00:00").cast("timestamp"))
    want = {}
    for place, rows in enumerate((early, bib)):
        held = records(spark, small, rows)
        queries = {i: frozenset(r["q_tokens"]) for i, r in asked.items() if r["q_tokens"] and 0.6 <= r["tau"] <= 1}
        for (q, rec), score in alike(queries, held, 0.6).items():
            if score >= asked[q]["tau"]:
                want.setdefault((q, rec), [None, None])[place] = score
    got = maintenance_jobs.search_updated_index(spark, small).collect()
    assert len(got) == len(want) and {(r[0], r[1]): [r[2], r[3]] for r in got} == want


def test_both_token_orders_keep_all_matches(spark, small):
    got = {r["request_id"]: r for r in search_jobs.prefix_select_rarest_vs_lexicographic(spark, small).collect()}
    matches = search_jobs.scan_select(spark, small).groupBy("request_id").count().collect()
    for r in matches:
        if r["request_id"] in got:
            row = got[r["request_id"]]
            assert min(row["lexicographic_cands"], row["rarest_cands"]) >= r["count"]
    assert sum(r["rarest_cands"] for r in got.values()) < sum(r["lexicographic_cands"] for r in got.values())
