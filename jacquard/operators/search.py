"""Similarity selection: which records are at least τ-similar to each query?

A batch of requests is answered in one job. Requests are deduplicated on
``request_id``; τ defaults to 0.8 and requests with τ outside (0, 1] are
skipped. A query with no tokens matches nothing.

Every method joins query signatures with record signatures on the
signature (never a request × record product), applies the length filter
ceil(τ·n_q) ≤ n_r ≤ floor(n_q/τ) inside the join, and verifies survivors.
Both sides also carry a short sketch of their tokens, which rules out most
dissimilar pairs inside the join, so only likely matches are shuffled:

* ``scan`` tokenizes the whole corpus on the fly and counts shared tokens
  per (request, record); the count is the exact overlap, so no arrays are
  fetched. Any positive score needs a shared token, so this is the exact
  answer.
* ``token`` does the same through a stored token index.
* ``prefix`` looks up the query's prefix at its τ in a stored prefix index
  (same token order), keeps record postings inside the record's prefix at τ,
  then verifies.
* ``segment`` looks up the query's segments at the index's τ, then verifies.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jacquard.functions.similarity import jaccard, list_overlap, set_overlap
from jacquard.functions.text import distinct_tokens, tokens
from jacquard.functions.thresholds import (
    band_of,
    max_partner_length,
    min_partner_length,
    prefix_length,
)
from jacquard.operators import signatures as sg

DEFAULT_TAU = 0.8
# Ratio of the length bands used to split signature groups in selection.
SELECT_BAND_TAU = 0.6
# Longs of the sketch of a token set.
SKETCH_WORDS = 2


def normalized_method(c) -> F.Column:
    m = F.lower(F.trim(c))
    return F.when(m == "traditional", F.lit("token")).otherwise(m)


def prepare_requests(requests: DataFrame, default_tau: float = DEFAULT_TAU) -> DataFrame:
    """One row per request_id with ``query``, ``tau`` (null → default),
    normalized ``method``, ``tau_ok`` and the query's tokens
    (``q_tokens`` distinct, ``q_words`` with repeats, ``q_n``)."""
    one = requests.dropDuplicates(["request_id"])
    cols = [
        "request_id", "query",
        F.coalesce(F.col("tau"), F.lit(default_tau)).cast("double").alias("tau"),
    ]
    if "method" in requests.columns:
        cols.append(normalized_method(F.col("method")).alias("method"))
    out = one.select(*cols)
    return (
        out.withColumn("tau_ok", (F.col("tau") > 0) & (F.col("tau") <= 1))
        .withColumn("q_words", tokens("query"))
        .withColumn("q_tokens", F.array_distinct("q_words"))
        .withColumn("q_n", F.coalesce(F.size("q_tokens"), F.lit(0)))
    )


def valid_queries(reqs: DataFrame) -> DataFrame:
    """Requests that can match something: τ in (0, 1] and a non-empty query."""
    return reqs.where(F.col("tau_ok") & (F.col("q_n") > 0))


def _banded_probe(q: DataFrame) -> DataFrame:
    """Replicate query-side rows over the length bands their partners can
    fall in (``lo``/``hi`` are the size bounds)."""
    return q.withColumn(
        "band",
        F.explode(F.sequence(band_of("lo", SELECT_BAND_TAU), band_of("hi", SELECT_BAND_TAU))),
    )


def _length_bounds(q: DataFrame) -> DataFrame:
    return q.withColumn("lo", min_partner_length("q_n", "tau")).withColumn(
        "hi", max_partner_length("q_n", "tau")
    )


def presence_sketch(tokens: str, name: str) -> list[Column]:
    """``SKETCH_WORDS`` longs ``{name}0``, ``{name}1``… with one bit set for each
    token. A bit that only one of two sets has stands for a token that only this
    set has, so sketches never differ in more bits than the sets do in tokens."""
    bit = f"shiftleft(1L, cast(pmod(xxhash64(t) div {SKETCH_WORDS}, 64) as int))"
    return [F.expr(f"aggregate({tokens}, 0L, (s, t) -> s | if(pmod(xxhash64(t), {SKETCH_WORDS}) = {i}, {bit}, 0L))")
            .alias(f"{name}{i}") for i in range(SKETCH_WORDS)]


def _may_match() -> Column:
    """Whether a record of ``n`` tokens and a query can reach the query's τ by
    their sizes and sketches ``r_mark``, ``q_mark``. Jaccard ≥ τ allows
    (1 - τ) / (1 + τ) of both sizes to differ; the margin covers rounding."""
    apart = sum((F.bit_count(F.col(f"r_mark{i}").bitwiseXOR(F.col(f"q_mark{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    return F.col("n").between(F.col("lo"), F.col("hi")) & (
        apart * (F.col("tau") + 1.0) <= (F.col("n") + F.col("q_n")) * (F.lit(1.0) - F.col("tau")) + 0.001)


def _sketched_queries(q: DataFrame) -> DataFrame:
    """(request_id, tau, q_n, lo, hi, q_mark…), all that :func:`_may_match` asks of a query."""
    return _length_bounds(q.select("request_id", "tau", "q_n", *presence_sketch("q_tokens", "q_mark")))


def likely_postings(index, signatures: DataFrame, q: DataFrame, prune: bool = True) -> DataFrame:
    """Postings of an index looked up for ``signatures(request_id, sig)`` whose
    records may match; the others are dropped inside the lookup's join."""
    from jacquard.operators.index import lookup_postings

    marks = index.records.select("rec_id", *presence_sketch("tokens", "r_mark"))
    sketched = replace(index, postings=index.postings.join(marks, "rec_id"))
    return lookup_postings(sketched, signatures.join(_sketched_queries(q), "request_id"), prune=prune).where(_may_match())


def overlap_matches(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Exact matches by counting shared tokens.

    ``queries``: (request_id, tau, q_n, q_tokens); ``postings``: every
    distinct token of every record as (sig, rec_id, n). The count of
    joined rows per (request, record) is the overlap."""
    q = _length_bounds(queries).select(
        "request_id", "tau", "q_n", "lo", "hi", F.explode("q_tokens").alias("sig")
    )
    q = _banded_probe(q)
    r = postings.select("sig", "rec_id", "n").withColumn("band", band_of("n", SELECT_BAND_TAU))
    joined = q.join(r, ["sig", "band"]).where(F.col("n").between(F.col("lo"), F.col("hi")))
    counted = joined.groupBy("request_id", "rec_id", "tau", "q_n", "n").agg(
        F.count(F.lit(1)).alias("overlap")
    )
    scored = counted.withColumn("similarity", jaccard("overlap", "q_n", "n"))
    return scored.where(F.col("similarity") >= F.col("tau")).select("request_id", "rec_id", "similarity")


def rarest_query_prefix(q: DataFrame, freqs: DataFrame) -> DataFrame:
    """(request_id, sig): the query's n − ceil(τ·n) + 1 rarest tokens
    (frequency in ``freqs(token, freq)``, missing = 0, then code point).
    A record can reach τ only if it holds one of them, whatever the order."""
    ex = q.select("request_id", "q_n", "tau", F.explode("q_tokens").alias("sig"))
    ranked = ex.join(freqs.withColumnRenamed("token", "sig"), "sig", "left").withColumn(
        "freq", F.coalesce("freq", F.lit(0)))
    w = Window.partitionBy("request_id").orderBy("freq", "sig")
    ranked = ranked.withColumn("pos", F.row_number().over(w) - 1)
    return ranked.where(F.col("pos") < prefix_length("q_n", "tau")).select("request_id", "sig")


def scan_select(recs: DataFrame, reqs: DataFrame) -> DataFrame:
    """Ground truth over the whole corpus, with no stored index.

    Every record's tokens are read and matched against each query's rarest
    tokens (a record at or above τ must hold one of the query's
    n − ceil(τ·n) + 1 rarest tokens); candidates within the length bounds
    are then scored on their full token sets. ``recs``: (rec_id, tokens, n);
    ``reqs`` from :func:`prepare_requests`."""
    recs = recs.where(F.col("n") > 0)
    q = valid_queries(reqs)
    return verify_matches(scan_candidates(recs, q), recs, q)


def scan_candidates(recs: DataFrame, q: DataFrame) -> DataFrame:
    """Distinct (request_id, rec_id) where the record holds one of the
    query's rarest-first prefix tokens and may match by its length and sketch:
    a superset of every record at or above the request's τ."""
    freqs = sg.token_frequencies(recs)
    qp = _banded_probe(rarest_query_prefix(q, freqs).join(_sketched_queries(q), "request_id"))
    r = recs.select("rec_id", "n", "tokens", band_of("n", SELECT_BAND_TAU).alias("band"), *presence_sketch("tokens", "r_mark"))
    r = r.withColumn("sig", F.explode("tokens")).drop("tokens")
    return qp.join(r, ["sig", "band"]).where(_may_match()).select("request_id", "rec_id").distinct()


def token_select(index, reqs: DataFrame, prune: bool = True) -> DataFrame:
    """Selection through a stored token index. With token frequencies stored
    (rarest-first index), only the lists of each query's rarest
    n − ceil(τ·n) + 1 tokens are read, from their buckets only, and the
    candidates verified; otherwise shared tokens are counted over all the
    query's lists."""
    from jacquard.operators.index import lookup_postings

    q = valid_queries(reqs)
    if index.frequencies is None:
        sigs = q.select(F.explode("q_tokens").alias("sig")).distinct()
        postings = lookup_postings(index, sigs, prune=prune).select("sig", "rec_id", "n")
        return overlap_matches(q, postings)
    qp = rarest_query_prefix(q, index.frequencies)
    cands = likely_postings(index, qp, q, prune).select("request_id", "rec_id").distinct()
    return verify_matches(cands, index.records, q)


def query_prefixes(q: DataFrame, index) -> DataFrame:
    """(request_id, sig) for each query's prefix at its own τ, in the
    index's token order."""
    p = prefix_length("q_n", "tau")
    if index.order == "rarest":
        ex = q.select("request_id", "q_n", "tau", F.explode("q_tokens").alias("sig"))
        freqs = index.frequencies.withColumnRenamed("token", "sig")
        ranked = ex.join(freqs, "sig", "left").withColumn("freq", F.coalesce("freq", F.lit(0)))
        w = Window.partitionBy("request_id").orderBy("freq", "sig")
        ranked = ranked.withColumn("pos", F.row_number().over(w) - 1)
        return ranked.where(F.col("pos") < p).select("request_id", "sig")
    return q.select("request_id", F.explode(F.slice(F.array_sort("q_tokens"), 1, p)).alias("sig"))


def verify_matches(cands: DataFrame, recs: DataFrame, q: DataFrame) -> DataFrame:
    """Attach record and query tokens to (request_id, rec_id) candidates and
    keep set Jaccard ≥ τ."""
    r = recs.select("rec_id", "tokens", "n")
    qq = q.select("request_id", "tau", "q_tokens", "q_n")
    scored = cands.join(r, "rec_id").join(qq, "request_id").withColumn(
        "similarity", jaccard(set_overlap("tokens", "q_tokens"), "q_n", "n")
    )
    return scored.where(F.col("similarity") >= F.col("tau")).select("request_id", "rec_id", "similarity")


def prefix_candidates(index, q: DataFrame, trim: bool = True, length_filter: bool = True,
                      prune: bool = True) -> DataFrame:
    """Distinct (request_id, rec_id) whose prefixes share a token. With
    ``trim`` the record side uses its prefix at the request's τ (exact for
    τ ≥ the index's τ); otherwise its stored prefix."""
    from jacquard.operators.index import lookup_postings

    qp = query_prefixes(q, index)
    looked = lookup_postings(index, qp, prune=prune)
    looked = looked.join(_length_bounds(q.select("request_id", "tau", "q_n")), "request_id")
    if trim:
        looked = looked.where(F.col("pos") < prefix_length("n", "tau"))
    if length_filter:
        looked = looked.where(F.col("n").between(F.col("lo"), F.col("hi")))
    return looked.select("request_id", "rec_id").distinct()


def prefix_select(index, reqs: DataFrame, prune: bool = True) -> DataFrame:
    """Selection through a stored full prefix index. Requests with τ below
    the index's τ must be rejected by the caller (see
    :func:`reject_low_tau`)."""
    q = valid_queries(reqs).where(F.col("tau") >= F.lit(index.tau))
    likely = likely_postings(index, query_prefixes(q, index), q, prune).where(F.col("pos") < prefix_length("n", "tau"))
    return verify_matches(likely.select("request_id", "rec_id").distinct(), index.records, q)


def query_segments(q: DataFrame, index) -> DataFrame:
    """(request_id, sig) for the query's segments at the index's τ, minus
    single-stop-word segments."""
    words = q.select("request_id", "q_words", F.size("q_words").alias("nw")).where(F.col("nw") > 0)
    seg = words.select("request_id", F.explode(sg.segments(F.col("q_words"), F.col("nw"), index.tau)).alias("sig"))
    return seg.where(~F.col("sig").isin(*index.stop_words)).distinct()


def segment_candidates(index, q: DataFrame, length_filter: bool = True, prune: bool = True) -> DataFrame:
    from jacquard.operators.index import lookup_postings

    looked = lookup_postings(index, query_segments(q, index), prune=prune)
    if length_filter:
        looked = looked.join(_length_bounds(q.select("request_id", "tau", "q_n")), "request_id").where(
            F.col("n").between(F.col("lo"), F.col("hi"))
        )
    return looked.select("request_id", "rec_id").distinct()


def segment_select(index, reqs: DataFrame) -> DataFrame:
    """Records sharing a segment with the query (segments at the index's τ)
    and scoring at least the request's τ. Approximate: reordered text can be
    missed, but nothing wrong is returned.

    A common segment such as ``learning`` is held by a large share of all
    titles, so looking up every query segment would verify most of the
    corpus for many requests. Every record at or above τ is among the scan
    candidates (it holds one of the query's rarest-first prefix tokens), so
    candidates come from there and the shared-segment condition is checked
    while verifying, from the query's and the record's segment arrays. The
    result equals looking up segment lists; the index supplies the records,
    its τ and its stop words."""
    q = valid_queries(reqs).where(F.col("tau") >= F.lit(index.tau))
    recs = index.records.where(F.col("n") > 0)

    def segs(words, n):
        out = sg.segments(words, n, index.tau)
        if index.stop_words:
            stop = list(index.stop_words)
            out = F.filter(out, lambda x: ~x.isin(*stop))
        return out

    r = recs.select("rec_id", "tokens", "n", segs(F.col("words"), F.col("n_words")).alias("r_segs"))
    qq = q.select("request_id", "tau", "q_tokens", "q_n",
                  segs(F.col("q_words"), F.size("q_words")).alias("q_segs"))
    scored = scan_candidates(recs, q).join(r, "rec_id").join(qq, "request_id").withColumn(
        "similarity", jaccard(set_overlap("tokens", "q_tokens"), "q_n", "n")
    )
    kept = scored.where((F.col("similarity") >= F.col("tau")) & F.arrays_overlap("r_segs", "q_segs"))
    return kept.select("request_id", "rec_id", "similarity")


def reject_low_tau(reqs: DataFrame, index_tau: float) -> DataFrame:
    """Requests an index built at ``index_tau`` cannot answer, with a reason."""
    return reqs.where(F.col("tau_ok") & (F.col("tau") < F.lit(index_tau))).select(
        "request_id", "tau",
        F.concat(F.lit("tau below the index's tau "), F.lit(str(index_tau))).alias("reason"),
    )


def _list_prefix_length(n, tau) -> F.Column:
    """Record occurrences that must hold a query token for a repeat-counting
    score ≥ τ: I ≥ τ(n_r + n_q)/(1 + τ) ≥ τ(n_r + 1)/(1 + τ) =: α, so at most
    n_r − α occurrences miss the query and any n_r − α + 1 of them hold a hit.
    α is rounded down by 1e-9 before the ceiling, keeping the bound safe
    under floating point."""
    t = F.lit(tau) if isinstance(tau, float) else F.col(tau) if isinstance(tau, str) else tau
    nc = F.col(n) if isinstance(n, str) else n
    alpha = F.ceil(t * (nc + 1) / (t + 1) - F.lit(1e-9))
    return nc - alpha + 1


def list_measure_select(recs: DataFrame, reqs: DataFrame) -> DataFrame:
    """Scan selection with the older repeat-counting score.

    I counts the record's tokens, repeats included, that occur anywhere in
    the query; score = I / (n_record + n_query - I) over list lengths. It can
    exceed 1, and one repeated shared word can carry a long record, so the
    query side admits no prefix bound. The record side does: with its word
    occurrences in rarest-first order, one of the first
    n_r − ⌈τ(n_r + 1)/(1 + τ)⌉ + 1 must occur in the query, and I ≤ n_r
    gives n_r ≥ τ·n_q. Only those occurrences join query tokens. At most
    n_r − τ(n_r + n_q)/(1 + τ) occurrences may miss the query, and so many bits
    of the record's sketch; other pairs are dropped inside the join. Candidates
    are then scored on the full lists, which is exact."""
    q = valid_queries(reqs).select(
        "request_id", "tau", "q_tokens", F.size("q_words").alias("nq"), *presence_sketch("q_tokens", "q_mark")
    )
    tau_min = q.agg(F.min("tau")).first()[0]
    if tau_min is None:
        return recs.sparkSession.createDataFrame([], "request_id bigint, rec_id bigint, score double")
    r = recs.where(F.col("n_words") > 0)
    freqs = sg.token_frequencies(r)
    occ = r.select("rec_id", "n_words", F.posexplode("words").alias("i", "sig"))
    ranked = occ.join(freqs.withColumnRenamed("token", "sig"), "sig", "left").withColumn(
        "pos", F.row_number().over(Window.partitionBy("rec_id").orderBy(
            F.coalesce("freq", F.lit(0)), "sig", "i")) - 1
    )
    prefix = ranked.where(F.col("pos") < _list_prefix_length("n_words", float(tau_min))) \
        .select("sig", "rec_id", "n_words", "pos").join(r.select("rec_id", *presence_sketch("words", "r_mark")), "rec_id")
    probe = q.withColumn("sig", F.explode("q_tokens")).drop("q_tokens")
    missing = sum((F.bit_count(F.col(f"r_mark{i}").bitwiseAND(F.bitwise_not(f"q_mark{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    hits = probe.join(prefix, "sig").where(
        (F.col("n_words") >= F.col("tau") * F.col("nq") - F.lit(1e-9))
        & (missing <= F.col("n_words") - F.col("tau") * (F.col("n_words") + F.col("nq")) / (F.col("tau") + 1.0) + 0.001)
        & (F.col("pos") < _list_prefix_length("n_words", "tau"))
    )
    cands = hits.select("request_id", "rec_id").distinct()
    scored = cands.join(q.select("request_id", "tau", "nq", "q_tokens"), "request_id").join(r.select("rec_id", "words", "n_words"), "rec_id").withColumn(
        "score", jaccard(list_overlap("words", "q_tokens"), "n_words", "nq")
    )
    return scored.where(F.col("score") >= F.col("tau")).select("request_id", "rec_id", "score")


def list_score(record_words, query_words) -> F.Column:
    """Repeat-counting score of (record, query) for two token lists."""
    i = list_overlap(record_words, query_words)
    return jaccard(i, F.size(record_words), F.size(query_words))
