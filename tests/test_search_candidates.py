"""Candidates of searches, on small tables made up here."""

import random

from jacquard.operators import search as se
from jacquard.operators.index import build_index
from jacquard.operators.records import tokenize_records

#: One word is in all titles; only the first title resembles the query.
TITLES = [f"shared a{i} b{i} c{i} d{i} e{i}" for i in range(30)]
QUERY = "shared a0 b0 c0 other words"


def prepared(spark, titles, queries):
    recs = tokenize_records(spark.createDataFrame(list(enumerate(titles)), "rec_id long, text string"))
    return recs, se.prepare_requests(spark.createDataFrame(queries, "request_id long, query string, tau double"))


def ids(found):
    return {(r["request_id"], r["rec_id"]) for r in found.collect()}


def test_one_shared_word_makes_no_scan_candidate(spark):
    recs, reqs = prepared(spark, TITLES, [(1, QUERY, 0.5)])
    assert ids(se.scan_candidates(recs, reqs)) == {(1, 0)}


def test_no_match_of_a_scan_is_lost(spark):
    texts, queries = drawn()
    recs, reqs = prepared(spark, texts, queries)
    assert ids(se.scan_select(recs, reqs)) == similar(texts, queries)


def drawn():
    draw = random.Random(2)
    texts = [" ".join(draw.choices("abcdefghijkl", k=draw.randint(1, 12))) for _ in range(60)]
    return texts, [(i, " ".join(draw.choices("abcdefghijkl", k=draw.randint(1, 12))), tau)
                   for i, tau in enumerate([0.3, 0.5, 0.6, 0.8, 1.0] * 8)]


def similar(texts, queries):
    sets = [set(t.split()) for t in texts]
    return {(i, r) for i, query, tau in queries for r, s in enumerate(sets)
            if len(s & set(query.split())) >= tau * len(s | set(query.split()))}


def test_one_shared_word_makes_no_likely_posting(spark):
    recs, reqs = prepared(spark, TITLES, [(1, QUERY, 0.5)])
    index = build_index(recs, "token", 0.5, order="rarest")
    assert ids(se.likely_postings(index, se.rarest_query_prefix(reqs, index.frequencies), reqs)) == {(1, 0)}


def test_no_match_of_an_index_is_lost(spark):
    texts, queries = drawn()
    recs, reqs = prepared(spark, texts, queries)
    for method, select in (("token", se.token_select), ("prefix", se.prefix_select)):
        assert ids(select(build_index(recs, method, 0.3, order="rarest"), reqs)) == similar(texts, queries)


def test_no_match_by_repeat_counting_score_is_lost(spark):
    texts, queries = drawn()
    recs, reqs = prepared(spark, texts, queries)
    expected = set()
    for i, query, tau in queries:
        for r, words in enumerate(t.split() for t in texts):
            hits = sum(w in query.split() for w in words)
            if hits / (len(words) + len(query.split()) - hits) >= tau:
                expected.add((i, r))
    assert ids(se.list_measure_select(recs, reqs)) == expected
