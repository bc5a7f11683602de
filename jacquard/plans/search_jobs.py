"""Search-request jobs: answer a batch of similarity selection requests.

Requests come from ``search_requests``; each request_id counts once, τ
defaults to 0.8 and requests with τ outside (0, 1] get no answer. Home pages
are left out of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.operators import search as se
from jacquard.operators.candidate_counts import count_candidates
from jacquard.operators.corrections import correct_queries
from jacquard.operators.index import build_index, read_index, write_index
from jacquard.operators.ranking import number_within_groups, top_k
from jacquard.operators.records import tokenize_records
from jacquard.operators.signatures import token_frequencies
from jacquard.plans.common import HOME_PAGE_KINDS, load_tokenized, output_dir, persist, stored_tokenized
from jacquard.sources.records import title_periods
from jacquard.sources.tables import WorkDir, new_work_dir, read_table

INDEX_TAU = 0.6


def _titles(spark, folder):
    return stored_tokenized(spark, folder, exclude_home_pages=True)


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared requests, stored: their tokens are used many times, and taking
    them from the query text again for each use costs more than all else."""
    return persist(se.prepare_requests(read_table(spark, folder, "search_requests")), new_work_dir(spark, "requests"))


def stored_index(spark: SparkSession, folder: str, method: str, tau: float = INDEX_TAU,
                 order: str = "lexicographic", index_path: str | None = None):
    """Open the index stored at ``index_path``. Without a path, build one over
    the corpus without home pages, store it and open the stored copy."""
    if index_path:
        return read_index(spark, index_path)
    idx = build_index(load_tokenized(spark, folder, exclude_home_pages=True), method, tau, order=order)
    return write_index(idx, output_dir(spark, f"{method}-index"))


def _tokenized(spark, folder):
    return _titles(spark, folder)


def scan_select(spark: SparkSession, folder: str) -> DataFrame:
    """Every (request, record) with set Jaccard ≥ τ, scoring the whole corpus
    with no index: the ground truth the indexed methods must equal."""
    return se.scan_select(_tokenized(spark, folder), load_requests(spark, folder))


def token_select(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """Selection through a stored token index, reading only the buckets of
    the requests' tokens. Equal to the scan."""
    return se.token_select(stored_index(spark, folder, "token", order="rarest", index_path=index_path), load_requests(spark, folder))


def prefix_select(spark: SparkSession, folder: str, index_path: str | None = None,
                  rejects_path: str | None = None) -> DataFrame:
    """Selection through a stored rarest-first prefix index built at τ 0.6.
    Requests with τ below 0.6 are written to ``rejects_path`` with a reason
    (see :func:`rejected_prefix_requests`)."""
    index = stored_index(spark, folder, "prefix", order="rarest", index_path=index_path)
    rejected_prefix_requests(spark, folder).write.parquet(output_dir(spark, "rejected-requests", rejects_path))
    return se.prefix_select(index, load_requests(spark, folder))


def rejected_prefix_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests a τ 0.6 index cannot answer, with the reason."""
    return se.reject_low_tau(load_requests(spark, folder), INDEX_TAU)


def segment_select(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """Records sharing a word segment (at τ 0.6) with the query and scoring
    at least the request's τ; requests with τ below 0.6 are rejected."""
    return se.segment_select(stored_index(spark, folder, "segment", index_path=index_path), load_requests(spark, folder))


def candidate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, the distinct records whose stored rarest-first prefix (at
    τ 0.6) shares a token with the query's prefix at its τ, before
    verification. Requests with τ below 0.6 are skipped."""
    index = stored_index(spark, folder, "prefix", order="rarest")
    q = se.valid_queries(load_requests(spark, folder)).where(F.col("tau") >= INDEX_TAU)
    return se.prefix_candidates(index, q, trim=False, length_filter=False)


def lookup_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings fetched from a stored rarest-first prefix index for each
    request's prefix signatures, reading only the buckets they hash to."""
    from jacquard.operators.index import lookup_postings as lookup

    index = stored_index(spark, folder, "prefix", order="rarest")
    q = se.valid_queries(load_requests(spark, folder))
    qp = se.query_prefixes(q, index)
    return lookup(index, qp).select("request_id", "sig", "rec_id")


def number_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's matches numbered from 1: highest similarity first,
    then lowest record id."""
    matches = scan_select(spark, folder)
    numbered = number_within_groups(matches, ["request_id"],
                                    [F.col("similarity").desc(), F.col("rec_id").asc()])
    return numbered.select("request_id", "match_no", "rec_id", "similarity")


def top_k_matches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per request, its k most similar records at or above τ (ties broken by
    lower record id), ranked from 1."""
    matches = scan_select(spark, folder)
    ranked = top_k(matches, ["request_id"], [F.col("similarity").desc(), F.col("rec_id").asc()], k)
    return ranked.select("request_id", F.col("rank").cast("int").alias("rank"), "rec_id", "similarity")


def list_measure_scan_select(spark: SparkSession, folder: str) -> DataFrame:
    """Scan selection with the older repeat-counting score (may exceed 1 and
    is not symmetric), to reproduce results of the earlier system."""
    return se.list_measure_select(_tokenized(spark, folder), load_requests(spark, folder))


def validate_requests(reqs: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid): unknown method, τ outside (0, 1], or
    τ below 0.6 for the prefix and segment indexes."""
    m = F.col("method")
    reason = (
        F.when(m.isNull() | ~m.isin("scan", "token", "prefix", "segment"),
               F.concat(F.lit("unknown method "), F.coalesce(m, F.lit("null"))))
        .when(~F.col("tau_ok"), F.concat(F.lit("tau outside (0, 1]: "), F.col("tau").cast("string")))
        .when(m.isin("prefix", "segment") & (F.col("tau") < INDEX_TAU),
              F.lit(f"tau below the index's tau {INDEX_TAU}"))
    )
    return reqs.withColumn("reason", reason)


def route_search_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate the whole request batch, send each request to its named
    method, number the matches and write them; invalid requests go to a
    quarantine table with a reason. Returns the written matches."""
    reqs = validate_requests(load_requests(spark, folder))
    path = output_dir(spark, "routed-requests", out)
    reqs.where(F.col("reason").isNotNull()).select("request_id", "method", "tau", "reason") \
        .write.mode("overwrite").parquet(f"{path}/quarantine")
    ok = reqs.where(F.col("reason").isNull())
    recs = _tokenized(spark, folder)
    token_idx = write_index(build_index(recs, "token", INDEX_TAU, order="rarest"), output_dir(spark, "token-index"))
    prefix_idx = write_index(build_index(recs, "prefix", INDEX_TAU, order="rarest"), output_dir(spark, "prefix-index"))
    segment_idx = write_index(build_index(recs, "segment", INDEX_TAU), output_dir(spark, "segment-index"))
    parts = [
        se.scan_select(recs, ok.where(F.col("method") == "scan")).withColumn("method", F.lit("scan")),
        se.token_select(token_idx, ok.where(F.col("method") == "token")).withColumn("method", F.lit("token")),
        se.prefix_select(prefix_idx, ok.where(F.col("method") == "prefix")).withColumn("method", F.lit("prefix")),
        se.segment_select(segment_idx, ok.where(F.col("method") == "segment")).withColumn("method", F.lit("segment")),
    ]
    matches = parts[0]
    for p in parts[1:]:
        matches = matches.unionByName(p)
    numbered = number_within_groups(matches, ["request_id"],
                                    [F.col("similarity").desc(), F.col("rec_id").asc()])
    result = numbered.select("request_id", "method", "match_no", "rec_id", "similarity")
    result.write.mode("overwrite").parquet(f"{path}/matches")
    return spark.read.parquet(f"{path}/matches")


def request_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per request with τ in [0.6, 1]: how many records each method would
    verify (sharing a token; sharing a lexicographic prefix token, records
    at τ 0.6 and the query at its τ; sharing a segment at τ 0.6) against how
    many records match. Helps choose a method per workload."""
    reqs = load_requests(spark, folder)
    q = reqs.where(F.col("tau_ok") & (F.col("tau") >= INDEX_TAU))
    qv = se.valid_queries(q)
    recs = _tokenized(spark, folder)
    token_idx = build_index(recs, "token", INDEX_TAU)
    prefix_idx = build_index(recs, "prefix", INDEX_TAU)
    segment_idx = build_index(recs, "segment", INDEX_TAU)

    n_records = recs.count()
    qt = qv.select("request_id", F.explode("q_tokens").alias("sig"))
    matches = se.scan_select(recs, q).groupBy("request_id").agg(F.count(F.lit(1)).alias("matches"))
    out = q.select("request_id").join(matches, "request_id", "left")
    for asked, index, name in ((qt, token_idx, "token_cands"), (se.query_prefixes(qv, prefix_idx), prefix_idx, "prefix_cands"),
                               (se.query_segments(qv, segment_idx), segment_idx, "segment_cands")):
        out = out.join(count_candidates(asked, index.postings, n_records, name), "request_id", "left")
    return out.select("request_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                      ("token_cands", "prefix_cands", "segment_cands", "matches")])


def replay_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, rec_id, title, similarity)``: what each search request
    found when it was submitted. Only deliveries up to that time count, so later
    ones never change the answer; ``title`` is the record's title of then.

    Every title that a record ever had is searched once for all requests, and
    candidates outside their period are dropped before they are scored."""
    work = WorkDir(spark, "replay")
    periods = title_periods(read_table(spark, folder, "bib_records")).where(~F.col("kind").isin(*HOME_PAGE_KINDS))
    periods = work.store("periods", periods.withColumn("version", F.monotonically_increasing_id()))
    titles = work.store("titles", tokenize_records(periods.select(F.col("version").alias("rec_id"), F.col("title").alias("text"))))
    asked = read_table(spark, folder, "search_requests").groupBy("request_id").agg(F.min("submitted_at").alias("submitted_at"))
    queries = se.valid_queries(load_requests(spark, folder))
    in_period = (F.col("since") <= F.col("submitted_at")) & (F.col("until").isNull() | (F.col("submitted_at") < F.col("until")))
    found = se.scan_candidates(titles.where("n > 0"), queries).withColumnRenamed("rec_id", "version")
    found = found.join(asked, "request_id").join(periods.select("version", "since", "until"), "version").where(in_period)
    matches = se.verify_matches(found.select("request_id", F.col("version").alias("rec_id")), titles, queries)
    return matches.withColumnRenamed("rec_id", "version").join(periods, "version").select(
        "request_id", "rec_id", "title", "similarity")


def search_misspelt_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, rec_id, corrected, similarity)``: matches of the requests
    whose query holds words that no title has, after each such word was replaced
    by the nearest word of the titles, at most two edits away."""
    work = WorkDir(spark, "corrected")
    recs = work.store("titles", load_tokenized(spark, folder))
    vocabulary = work.store("vocabulary", token_frequencies(recs))
    queries = work.store("queries", correct_queries(se.valid_queries(load_requests(spark, folder)), vocabulary))
    matches = se.scan_select(recs.where(~F.col("kind").isin(*HOME_PAGE_KINDS)), queries)
    return matches.join(queries.select("request_id", "corrected"), "request_id").select(
        "request_id", "rec_id", "corrected", "similarity")


def prefix_select_rarest_vs_lexicographic(spark: SparkSession, folder: str) -> DataFrame:
    """Per request with τ in [0.6, 1]: how many records share a prefix token
    with its query when tokens are ordered by code point, and when ordered
    rarest first. Shows what the second order saves."""
    asked = load_requests(spark, folder).where(F.col("tau_ok") & (F.col("tau") >= INDEX_TAU))
    recs, out = _tokenized(spark, folder), asked.select("request_id")
    for order in ("lexicographic", "rarest"):
        index = write_index(build_index(recs, "prefix", INDEX_TAU, order=order), output_dir(spark, f"{order}-index"))
        prefixes = se.query_prefixes(se.valid_queries(asked), index)
        out = out.join(count_candidates(prefixes, index.postings, recs.count(), f"{order}_cands"), "request_id", "left")
    return out.na.fill(0)
