"""Corpus jobs: current titles, cleaning, tokens, frequencies, signatures,
posting lists and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.functions.text import clean_text
from jacquard.functions.thresholds import prefix_length, segment_count
from jacquard.operators import signatures as sg
from jacquard.operators.index import build_index, check_tau
from jacquard.plans.common import load_corpus, load_tokenized, nonempty


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The title corpus every index, selection and join job reads: one row
    per record with its current title exactly as delivered."""
    return load_corpus(spark, folder).select("rec_id", "text")


def normalize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every current title with punctuation deleted and lowercased."""
    return load_corpus(spark, folder).select("rec_id", clean_text("text").alias("clean_text"))


def tokenize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Token list (text order, repeats kept), its length and the number of
    distinct tokens of every current title."""
    recs = load_tokenized(spark, folder)
    return recs.select(
        "rec_id", F.col("words").alias("tokens"),
        F.col("n_words").alias("n_tokens"), F.col("n").alias("n_distinct"),
    )


def token_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """For every token, the number of records holding it; this fixes the
    rarest-first token order."""
    freqs = sg.token_frequencies(nonempty(load_tokenized(spark, folder)))
    return freqs.select("token", F.col("freq").cast("long").alias("n_records"))


def token_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """One posting per distinct token of every record."""
    return sg.token_postings(nonempty(load_tokenized(spark, folder))).select("sig", "rec_id")


def prefix_signatures(spark: SparkSession, folder: str, tau: float = 0.6) -> DataFrame:
    """Prefix-filter signatures at τ in code-point order."""
    tau = check_tau(tau)
    return sg.lexicographic_prefix_postings(nonempty(load_tokenized(spark, folder)), tau).select("sig", "rec_id")


def segment_signatures(spark: SparkSession, folder: str, tau: float = 0.6) -> DataFrame:
    """Contiguous word segments at τ, minus single-stop-word segments."""
    tau = check_tau(tau)
    return sg.segment_postings(load_tokenized(spark, folder), tau).select("sig", "rec_id")


def drop_stop_signatures(spark: SparkSession, folder: str, tau: float = 0.6) -> DataFrame:
    """Segment postings at τ with those equal to one stop word removed."""
    tau = check_tau(tau)
    raw = sg.segment_postings(load_tokenized(spark, folder), tau, drop_stop_words=False)
    return sg.drop_stop_signatures(raw).select("sig", "rec_id")


def posting_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The token inverted index as one row per token: its sorted record ids
    and list length. Lists are built with partial aggregation; a list is
    one output row, so its size is the size of that row."""
    postings = sg.token_postings(nonempty(load_tokenized(spark, folder)))
    return postings.groupBy("sig").agg(
        F.sort_array(F.collect_list("rec_id")).alias("rec_ids"),
        F.count(F.lit(1)).cast("long").alias("n_postings"),
    )


def drop_frequent_signatures(spark: SparkSession, folder: str, max_postings: int = 9) -> DataFrame:
    """Token postings minus every token held by more than ``max_postings``
    records. List sizes come from a partial-aggregated count, and the
    frequent tokens are removed by a semi-join (not a window, which would
    put a long list in one task)."""
    postings = sg.token_postings(nonempty(load_tokenized(spark, folder))).select("sig", "rec_id")
    sizes = postings.groupBy("sig").agg(F.count(F.lit(1)).alias("len"))
    keep = sizes.where(F.col("len") <= int(max_postings)).select("sig")
    return postings.join(keep, "sig", "left_semi")


def posting_list_profile(spark: SparkSession, folder: str, tau: float = 0.6) -> DataFrame:
    """Index skew per method: how many signatures have each list length and
    how many candidate pairs those lists imply."""
    corpus = load_corpus(spark, folder).select("rec_id", "text")
    out = None
    for method in ("token", "prefix", "segment"):
        idx = build_index(corpus, method, tau)
        sizes = idx.postings.groupBy("sig").agg(F.count(F.lit(1)).cast("long").alias("len"))
        prof = sizes.groupBy("len").agg(F.count(F.lit(1)).cast("long").alias("n_signatures"))
        prof = prof.select(
            F.lit(method).alias("method"), "len", "n_signatures",
            (F.col("n_signatures") * F.col("len") * (F.col("len") - 1) / 2).cast("long").alias("pairs"),
        )
        out = prof if out is None else out.unionByName(prof)
    return out


def signature_profile(spark: SparkSession, folder: str,
                      taus: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Index sizing before a build: for each τ and distinct-token count n,
    the record count, prefix length p, segment count m and n/m. The τ grid
    is a fixed handful of values, so it is broadcast."""
    recs = nonempty(load_tokenized(spark, folder))
    by_n = recs.groupBy("n").agg(F.count(F.lit(1)).cast("long").alias("n_records"))
    grid = spark.createDataFrame([(float(t),) for t in taus], "tau double")
    rows = by_n.crossJoin(F.broadcast(grid))
    # Per-row τ: exact decimals for p, doubles for m, as the builders do.
    p = prefix_length("n", F.col("tau"))
    m = segment_count("n", F.col("tau"))
    return rows.select(
        "tau", F.col("n").cast("int").alias("n"), "n_records",
        p.alias("prefix_len"), m.alias("segments"),
        (F.col("n").cast("double") / m).alias("mean_segment_len"),
    )


def exact_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose cleaned token sets are identical, grouped: the sorted
    tokens as a key, the record count and the sorted ids."""
    recs = nonempty(load_tokenized(spark, folder))
    keyed = recs.select(F.array_join(F.array_sort("tokens"), " ").alias("title_key"), "rec_id")
    grouped = keyed.groupBy("title_key").agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.sort_array(F.collect_list("rec_id")).alias("rec_ids"),
    )
    return grouped.where(F.col("n_records") >= 2)
