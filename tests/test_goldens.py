"""Golden examples and edge cases on small tables built here."""

import pytest
from pyspark.sql import functions as F

from jacquard.functions.similarity import jaccard, list_overlap
from jacquard.operators import join as jn
from jacquard.operators import search as se
from jacquard.operators.index import build_index, read_index, write_index
from jacquard.operators.records import tokenize_records
from jacquard.sources.tables import new_work_dir

TITLE_1 = ("Beyond Value-Function Gaps: Improved Instance-Dependent Regret Bounds for "
           "Episodic Reinforcement Learning")
TITLE_2 = "Finding Discriminative Filters for Specific Degradations in Blind Super-Resolution"
FOUR = [(1, TITLE_1), (2, TITLE_2), (3, "FF" + TITLE_2), (4, "BB" + TITLE_1)]


def corpus(spark, rows):
    return spark.createDataFrame(rows, "rec_id long, text string")


def lists(index):
    rows = index.postings.groupBy("sig").agg(F.sort_array(F.collect_list("rec_id")).alias("ids")).collect()
    return {r["sig"]: list(r["ids"]) for r in rows}


def test_short_prefix_matches_saved_lists(spark):
    idx = build_index(corpus(spark, FOUR), "prefix", 0.6, variant="short")
    assert lists(idx) == {
        "bounds": [1, 4], "episodic": [1, 4], "for": [1, 4], "blind": [2, 3],
        "degradations": [2, 3], "discriminative": [2, 3], "beyond": [1], "bbbeyond": [4],
    }


def test_full_prefix_adds_three_signatures(spark):
    full = lists(build_index(corpus(spark, FOUR), "prefix", 0.6))
    short = lists(build_index(corpus(spark, FOUR), "prefix", 0.6, variant="short"))
    added = {(s, tuple(v)) for s, v in full.items()} - {(s, tuple(v)) for s, v in short.items()}
    assert added == {("gaps", (1, 4)), ("filters", (2,)), ("fffinding", (3,))}


def test_segment_index_matches_saved_lists(spark):
    got = lists(build_index(corpus(spark, FOUR), "segment", 0.6))
    assert got == {
        "gaps improved": [1, 4], "instancedependent": [1, 4], "regret": [1, 4], "bounds": [1, 4],
        "episodic": [1, 4], "reinforcement": [1, 4], "learning": [1, 4],
        "filters": [2, 3], "specific": [2, 3], "degradations": [2, 3], "blind": [2, 3],
        "superresolution": [2, 3], "beyond valuefunction": [1], "bbbeyond valuefunction": [4],
        "finding discriminative": [2], "fffinding discriminative": [3],
    }


def test_token_index_size(spark):
    idx = build_index(corpus(spark, FOUR), "token", 0.6)
    assert idx.postings.select("sig").distinct().count() == 21
    assert idx.postings.count() == 40


@pytest.mark.parametrize("method", ["token", "prefix", "segment"])
@pytest.mark.parametrize("tau", [0.6, 0.8])
def test_self_join_golden(spark, method, tau):
    order = "rarest" if method != "segment" else "lexicographic"
    idx = build_index(corpus(spark, FOUR), method, tau, order=order)
    got = sorted((r[0], r[1], round(r[2], 9)) for r in jn.index_self_join(idx, tau).collect())
    assert got == [(1, 4, round(10 / 12, 9)), (2, 3, 0.8)]


def test_self_join_empty_at_09(spark):
    idx = build_index(corpus(spark, FOUR), "prefix", 0.9, order="rarest")
    assert jn.index_self_join(idx, 0.9).count() == 0


def test_misspelt_query_hits_boundary(spark):
    reqs = se.prepare_requests(spark.createDataFrame(
        [(1, "F" + TITLE_2, 0.8), (2, "Completely unrelated words here", 0.8)],
        "request_id long, query string, tau double"))
    recs = tokenize_records(corpus(spark, FOUR))
    got = sorted((r[0], r[1], round(r[2], 9)) for r in se.scan_select(recs, reqs).collect())
    assert got == [(1, 2, 0.8), (1, 3, 0.8)]
    idx = build_index(corpus(spark, FOUR), "prefix", 0.6, order="rarest")
    assert sorted((r[0], r[1]) for r in se.prefix_select(idx, reqs, prune=False).collect()) == [(1, 2), (1, 3)]
    seg = build_index(corpus(spark, FOUR), "segment", 0.6)
    assert sorted((r[0], r[1]) for r in se.segment_select(seg, reqs).collect()) == [(1, 2), (1, 3)]


def test_pair_sharing_one_token_is_verified(spark):
    idx = build_index(corpus(spark, [(1, "k b c"), (2, "k d e")]), "token", 0.8)
    assert jn.index_self_join(idx, 0.8).count() == 0


def test_ten_copies_pair_unless_capped(spark):
    rows = [(i, "b c d") for i in range(10)]
    idx = build_index(corpus(spark, rows), "token", 0.6, order="rarest")
    assert jn.index_self_join(idx, 0.6).count() == 45
    assert jn.index_self_join(idx, 0.6, max_postings=9).count() == 0
    assert jn.index_self_join(idx, 0.6, max_postings=10).count() == 45


def test_two_copies_give_one_pair(spark):
    idx = build_index(corpus(spark, [(1, "b c d"), (2, "b c d")]), "token", 0.6)
    assert [(r[0], r[1], r[2]) for r in jn.index_self_join(idx, 0.6).collect()] == [(1, 2, 1.0)]


def test_repeat_counting_score(spark):
    df = spark.createDataFrame([(["x", "x", "x"], ["x"])], "a array<string>, b array<string>")
    row = df.select(jaccard(list_overlap("a", "b"), F.size("a"), F.size("b")).alias("ab"),
                    jaccard(list_overlap("b", "a"), F.size("b"), F.size("a")).alias("ba")).first()
    assert row["ab"] == 3.0 and abs(row["ba"] - 1 / 3) < 1e-12


def test_short_record_segments(spark):
    idx = build_index(corpus(spark, [(1, "home page")]), "segment", 0.6)
    assert sorted(r[0] for r in idx.postings.collect()) == ["home", "page"]


def test_reordered_title_missed_by_segments_found_by_prefix(spark):
    words = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima".split()
    rows = [(1, " ".join(words)), (2, " ".join(reversed(words)))]
    seg = build_index(corpus(spark, rows), "segment", 0.6)
    assert jn.index_self_join(seg, 0.6).count() == 0
    pre = build_index(corpus(spark, rows), "prefix", 0.6, order="rarest")
    assert [(r[0], r[1], r[2]) for r in jn.index_self_join(pre, 0.6).collect()] == [(1, 2, 1.0)]


def test_empty_and_punctuation_titles_match_nothing(spark):
    rows = [(1, ""), (2, ""), (3, "?!"), (4, None), (5, "x - y"), (6, "x y")]
    idx = build_index(corpus(spark, rows), "prefix", 0.6, order="rarest")
    assert [(r[0], r[1], r[2]) for r in jn.index_self_join(idx, 0.6).collect()] == [(5, 6, 1.0)]


def test_prefix_index_rejects_lower_tau(spark):
    idx = build_index(corpus(spark, FOUR), "prefix", 0.8)
    with pytest.raises(ValueError):
        jn.index_self_join(idx, 0.6)
    with pytest.raises(ValueError):
        build_index(corpus(spark, FOUR), "prefix", 0.0)
    with pytest.raises(ValueError):
        build_index(corpus(spark, FOUR), "nearest", 0.6)


def test_stored_index_reads_back_with_its_bucket_count(spark):
    path = new_work_dir(spark, "test-index")
    idx = write_index(build_index(corpus(spark, FOUR), "prefix", 0.6, order="rarest", buckets=16), path)
    again = read_index(spark, path)
    assert again.buckets == 16 and again.order == "rarest"
    before = sorted(build_index(corpus(spark, FOUR), "prefix", 0.6, order="rarest").postings
                    .select("sig", "rec_id").collect())
    assert sorted(again.postings.select("sig", "rec_id").collect()) == before
    sigs = spark.createDataFrame([("gaps",)], "sig string")
    from jacquard.operators.index import lookup_postings

    looked = lookup_postings(idx, sigs)
    plan = looked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "bucket" in plan
    assert sorted(r["rec_id"] for r in looked.collect()) == [1, 4]


# Markup rows below are made up for the test.
XML = ('<?xml version="1.0"?><!DOCTYPE bibl SYSTEM "x.dtd"><article key="a&amp;b">'
       '<author>J&eacute;r&ocirc;me</author><title>On <i>k</i>-Means &amp; More<!-- <title>x</title> -->'
       '<![CDATA[ <b>&x</b> ]]></title><booktitle>B</booktitle><year>2020</year></article>'
       '<www key="h"><title/></www><book key="z"><title>cut')


def test_list_measure_select_counts_repeats(spark):
    recs = tokenize_records(corpus(spark, [
        (1, "x x x"), (2, "x y z w"), (3, "the the the the x"), (4, "y"), (5, ""), (6, "x")]))
    reqs = se.prepare_requests(spark.createDataFrame(
        [(10, "x", 0.8), (11, "x the", 0.9), (12, "y z", None), (12, "y z", None), (13, "", 0.5)],
        "request_id long, query string, tau double"))
    got = sorted((r[0], r[1], round(r[2], 9)) for r in se.list_measure_select(recs, reqs).collect())
    # Brute force over every (request, record) pair with the same score.
    brute = reqs.where("tau_ok").crossJoin(recs.where(F.col("n_words") > 0)).select(
        "request_id", "rec_id", se.list_score(F.col("words"), F.col("q_words")).alias("score"), "tau")
    want = sorted((r[0], r[1], round(r[2], 9)) for r in brute.where("score >= tau").collect())
    assert got == want
    assert (10, 1, 3.0) in got and (11, 3, 5 / 2) in got and (10, 6, 1.0) in got
