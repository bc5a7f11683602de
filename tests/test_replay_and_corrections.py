"""Replayed and corrected search requests, against plain Python."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from jacquard.operators.corrections import nearest_words
from jacquard.plans import search_jobs

START = datetime(2024, 1, 1)
RECORDS = "rec_id long, kind string, title string, modified_at timestamp, delivered_at timestamp"
REQUESTS = "request_id long, query string, tau double, method string, submitted_at timestamp"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def newest(rows):
    """Current ``(title, kind)`` of each record; a null title is lowest."""
    best = {}
    for rec_id, kind, title, modified, delivered in rows:
        best[rec_id] = max(best.get(rec_id, ()), (modified, delivered, title is not None, title or "", kind))
    return {r: (v[3] if v[2] else None, v[4]) for r, v in best.items()}


def score(a, b):
    a, b = set(a), set(b)
    return len(a & b) / len(a | b) if a and b else 0


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """Made-up deliveries, many of them late or repeated, and requests."""
    draw, folder = random.Random(4), tmp_path_factory.mktemp("made")
    words = ["graph", "index", "query", "stream", "join", "naïve", "of", "x", "parallel", "\U0001d4b3yz"]
    titles = [None, "", " "] + [" ".join(draw.choices(words, k=draw.randint(1, 5))) for _ in range(60)]
    hours = [START + timedelta(hours=h) for h in range(40)]
    records = [(draw.randrange(80), draw.choice(["article", "article", "www"]), draw.choice(titles), draw.choice(hours[:20]),
                draw.choice(hours)) for _ in range(500)]
    records += records[:50]

    def misspell(text):
        at = draw.randrange(len(text) + 1)
        return text[:at] + draw.choice(["", "q", "é"]) + text[at + draw.randint(0, 2):]
    requests = [(i, draw.choice([None, "", "zzzzzzzzz"] + [misspell(t) for t in titles if t] + titles[3:]),
                 draw.choice([None, 0.3, 0.6, 1.0, 0.0, 1.5]), "scan", draw.choice(hours)) for i in range(150)]
    spark.createDataFrame(records, RECORDS).write.parquet(f"{folder}/bib_records.parquet")
    spark.createDataFrame(requests + requests[:20], REQUESTS).write.parquet(f"{folder}/search_requests.parquet")
    return str(folder), records, requests


def asked(requests):
    for request_id, query, tau, _, submitted in requests:
        tau = 0.8 if tau is None else tau
        if query and 0 < tau <= 1:
            yield request_id, query.split(), tau, submitted


def test_replay_sees_only_earlier_deliveries(spark, made):
    folder, records, requests = made
    expected = {}
    for request_id, words, tau, submitted in asked(requests):
        for rec_id, (title, kind) in newest([r for r in records if r[4] <= submitted]).items():
            if kind != "www" and score(words, (title or "").split()) >= tau:
                expected[request_id, rec_id] = title, score(words, title.split())
    got = search_jobs.replay_search_requests(spark, folder).collect()
    assert len(got) == len(expected) > 50
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == expected


def test_corrected_requests(spark, made):
    folder, records, requests = made
    current = newest(records)
    counts = {}
    for title, _ in current.values():
        for word in set((title or "").split()):
            counts[word] = counts.get(word, 0) + 1
    expected = {}
    for request_id, words, tau, _ in asked(requests):
        fixed = []
        for word in words:
            near = [(edits(word, v), -n, v) for v, n in counts.items() if edits(word, v) <= 2]
            fixed.append(word if word in counts or not near else min(near)[2])
        for rec_id, (title, kind) in current.items():
            if fixed != words and kind != "www" and score(fixed, (title or "").split()) >= tau:
                expected[request_id, rec_id] = " ".join(fixed), score(fixed, title.split())
    got = search_jobs.search_misspelt_requests(spark, folder).collect()
    assert len(got) == len(expected) > 50
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == expected


def test_nearest_words_equal_brute_force(spark):
    draw = random.Random(2)
    vocabulary = {"".join(draw.choices("abé\U0001d4b3", k=draw.randint(1, 9))): draw.randint(1, 3) for _ in range(300)}
    words = {"".join(draw.choices("abcé", k=draw.randint(1, 11))) for _ in range(600)}
    expected = {}
    for word in words - set(vocabulary):
        near = [(edits(word, v), -n, v) for v, n in vocabulary.items() if edits(word, v) <= 2]
        if near:
            expected[word] = min(near)[2]
    got = nearest_words(spark.createDataFrame([(w,) for w in words], "word string"),
                        spark.createDataFrame(list(vocabulary.items()), "token string, freq long"))
    assert dict(map(tuple, got.collect())) == expected and len(expected) > 100


def test_late_request_equals_a_search_of_the_whole_table(spark, data_dir, tmp_path):
    small = os.path.join(data_dir, "sf0.001")
    for name in ("bib_records", "search_requests"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "search_requests":
            rows = rows.withColumn("submitted_at", F.lit(datetime(2100, 1, 1)))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    replayed = search_jobs.replay_search_requests(spark, str(tmp_path)).select("request_id", "rec_id", "similarity")
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, search_jobs.scan_select(spark, small).collect()))
