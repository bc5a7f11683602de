"""Candidates of the self-join, on small tables made up here."""

import itertools
import random
from jacquard.operators import join as jn
from jacquard.operators.index import build_index


def candidates(spark, titles, tau):
    index = build_index(spark.createDataFrame(list(enumerate(titles)), "rec_id long, text string"), "prefix", tau, order="rarest")
    return {(r["a"], r["b"]) for r in jn.candidate_pairs(index.postings, tau, recs=index.records).collect()}


def test_one_shared_word_makes_no_candidates(spark):
    titles = [f"shared a{i} b{i} c{i} d{i} e{i}" for i in range(30)] + ["shared a0 b0 c0 d0 other"]
    assert candidates(spark, titles, 0.6) == {(0, 30)}


def test_no_similar_pair_is_lost(spark):
    draw = random.Random(1)
    sets = [frozenset(draw.choices("abcdefghijkl", k=draw.randint(1, 12))) for _ in range(60)]
    for tau in (0.5, 0.6, 1.0):
        similar = {(a, b) for a, b in itertools.combinations(range(60), 2) if len(sets[a] & sets[b]) >= tau * len(sets[a] | sets[b])}
        found = {tuple(sorted(p)) for p in candidates(spark, [" ".join(s) for s in sets], tau)}
        assert similar and similar <= found


def test_sets_paired_by_several_tokens_lose_no_pair(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    sets = [set(draw.choices(words[:8], k=draw.randint(1, 6))) for _ in range(40)]
    for size in (10, 20, 26, 30):  # below and above the size up to which tokens are combined
        whole = draw.sample(words, size)
        sets += [set(whole) - set(draw.sample(whole, k)) for k in (0, 1, 2, 4, 6, 8)]
    index = build_index(spark.createDataFrame([(i, " ".join(s)) for i, s in enumerate(sets)], "rec_id long, text string"),
                        "prefix", 0.5, order="rarest")
    for tau in (0.5, 0.6, 0.8, 1.0):
        postings = jn.trim_prefix(index.postings, tau)
        found = {tuple(sorted((r["a"], r["b"]))) for r in
                 jn.combined_candidates(postings, index.records, index.frequencies, tau).collect()}
        similar = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if len(sets[a] & sets[b]) >= tau * len(sets[a] | sets[b])}
        assert similar and similar <= found
