"""Inverted indexes: build, store as bucketed Parquet, read back, look up.

An index is three ordinary tables plus a settings row:

* ``postings(sig, rec_id, n, pos)``, stored partitioned by
  ``bucket = pmod(xxhash64(sig), buckets)`` and sorted by ``sig`` inside each
  file, so a lookup reads only the bucket folders its signatures hash to and
  Parquet row-group statistics skip the rest;
* ``records(rec_id, text, tokens, n, words, n_words)``, the tokenized corpus
  used for verification;
* ``frequencies(token, freq)`` for rarest-first prefix indexes, which queries
  must reuse (a token missing from it counts 0);
* ``settings``: method, τ, token order, prefix variant, tokenizer, bucket
  count and stop words. Readers take the bucket count from here.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.functions.text import STOP_WORDS
from jacquard.operators import signatures as sg
from jacquard.operators.records import tokenize_records

METHODS = ("token", "prefix", "segment")
ORDERS = ("lexicographic", "rarest")
VARIANTS = ("full", "short")
#: Most signatures that a lookup pushes into the scan, about those of one query. For more,
#: comparing every row read with all of them costs more than the skipped pages save.
MOST_PUSHED = 16
#: Rows of a page of stored postings, the least that a lookup reads.
PAGE_ROWS = 2_000


def check_tau(tau) -> float:
    """Reject τ outside (0, 1]."""
    if tau is None or not (0.0 < float(tau) <= 1.0):
        raise ValueError(f"tau must be in (0, 1], got {tau!r}")
    return float(tau)


def normalize_method(method: str) -> str:
    """Trim and lowercase a method name; ``traditional`` means ``token``."""
    m = (method or "").strip().lower()
    m = "token" if m == "traditional" else m
    if m not in METHODS:
        raise ValueError(f"unknown index method {method!r}")
    return m


@dataclass
class Index:
    """An inverted index over a tokenized corpus, saved or not."""

    method: str
    tau: float
    postings: DataFrame
    records: DataFrame
    order: str = "lexicographic"
    variant: str = "full"
    tokenizer: str = "whitespace"
    frequencies: DataFrame | None = None
    buckets: int = 64
    stop_words: tuple[str, ...] = field(default=STOP_WORDS)
    path: str | None = None

    def settings(self) -> dict:
        return {
            "method": self.method, "tau": self.tau, "order": self.order,
            "variant": self.variant, "tokenizer": self.tokenizer,
            "buckets": self.buckets, "stop_words": list(self.stop_words),
        }


def derive_postings(recs: DataFrame, method: str, tau: float, order: str, variant: str,
                    stop_words: tuple[str, ...], freqs: DataFrame | None) -> DataFrame:
    """Postings ``(sig, rec_id, n, pos)`` of tokenized records."""
    nonempty = recs.where(F.col("n") > 0)
    if method == "token":
        return sg.rarest_token_postings(nonempty, freqs) if order == "rarest" else sg.token_postings(nonempty)
    if method == "prefix":
        if variant == "short":
            return sg.short_prefix_postings(recs.where(F.col("n_words") > 0), tau)
        if order == "rarest":
            return sg.rarest_prefix_postings(nonempty, freqs, tau)
        return sg.lexicographic_prefix_postings(nonempty, tau)
    postings = sg.segment_postings(recs, tau, drop_stop_words=False)
    return postings.where(~F.col("sig").isin(*stop_words)) if stop_words else postings


def _needs_frequencies(method: str, order: str, variant: str) -> bool:
    return order == "rarest" and not (method == "prefix" and variant == "short")


def build_index(corpus: DataFrame, method: str, tau: float = 0.6, *, order: str = "lexicographic",
                variant: str = "full", tokenizer: str = "whitespace", buckets: int = 64,
                stop_words: tuple[str, ...] = STOP_WORDS) -> Index:
    """Build an index over ``corpus(rec_id, text)`` without saving it. A
    corpus that already carries the columns of
    :func:`~jacquard.operators.records.tokenize_records` is used as is.

    ``token`` indexes every distinct token (τ is recorded only); ``prefix``
    the prefix-filter signatures at τ in ``order`` (``variant="short"`` is
    the one-token-short rule of older indexes); ``segment`` the contiguous
    segments at τ minus single-stop-word segments."""
    method = normalize_method(method)
    tau = check_tau(tau)
    if order not in ORDERS:
        raise ValueError(f"unknown token order {order!r}")
    if variant not in VARIANTS:
        raise ValueError(f"unknown prefix variant {variant!r}")
    tokenized = {"rec_id", "text", "words", "tokens", "n", "n_words"}
    if tokenized <= set(corpus.columns) and tokenizer == "whitespace":
        recs = corpus.select("rec_id", "text", "words", "tokens", "n", "n_words")
    else:
        recs = tokenize_records(corpus.select("rec_id", "text"), tokenizer=tokenizer)
    freqs = None
    if _needs_frequencies(method, order, variant):
        freqs = sg.token_frequencies(recs.where(F.col("n") > 0))
    postings = derive_postings(recs, method, tau, order, variant, tuple(stop_words), freqs)
    return Index(method=method, tau=tau, postings=postings, records=recs, order=order,
                 variant=variant, tokenizer=tokenizer, frequencies=freqs, buckets=buckets,
                 stop_words=tuple(stop_words))


def bucket_of(sig, buckets: int):
    """Bucket of a signature: ``pmod(xxhash64(sig), buckets)``."""
    s = F.col(sig) if isinstance(sig, str) else sig
    return F.pmod(F.xxhash64(s), F.lit(buckets)).cast("int")


def write_index(index: Index, path: str, buckets: int | None = None,
                write_partitions: int | None = None) -> Index:
    """Save an index under ``path`` and return it read back from storage.

    Postings are range-partitioned on (bucket, sig, rec_id) before writing,
    so a bucket that holds a very common signature is split across several
    writer tasks instead of landing in one, and each task writes a few
    contiguous bucket folders of sig-sorted rows."""
    spark = index.postings.sparkSession
    buckets = int(buckets or index.buckets)
    if buckets < 1:
        raise ValueError("buckets must be positive")
    parts = write_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Store the tokenized records first and derive everything else from the
    # stored copy, so the corpus is tokenized once however many passes the
    # postings take (range sampling, then the write).
    index.records.write.mode("overwrite").parquet(f"{path}/records")
    recs = spark.read.parquet(f"{path}/records")
    freqs = None
    if _needs_frequencies(index.method, index.order, index.variant):
        sg.token_frequencies(recs.where(F.col("n") > 0)).write.mode("overwrite").parquet(f"{path}/frequencies")
        freqs = spark.read.parquet(f"{path}/frequencies")
    derived = derive_postings(recs, index.method, index.tau, index.order, index.variant,
                              tuple(index.stop_words), freqs)
    postings = derived.withColumn("bucket", bucket_of("sig", buckets))
    (
        postings.repartitionByRange(parts, "bucket", "sig", "rec_id")
        .sortWithinPartitions("bucket", "sig", "rec_id")
        .write.mode("overwrite")
        .partitionBy("bucket")
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .parquet(f"{path}/postings")
    )
    settings = replace(index, buckets=buckets).settings()
    spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings string") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/settings")
    return read_index(spark, path)


def read_settings(spark: SparkSession, path: str) -> dict:
    """The one settings row of a stored index."""
    rows = spark.read.text(f"{path}/settings").take(2)
    if len(rows) != 1:
        raise ValueError(f"{path} holds no single settings row")
    return json.loads(rows[0][0])


def read_index(spark: SparkSession, path: str) -> Index:
    """Open a stored index; nothing is scanned until a query runs."""
    st = read_settings(spark, path)
    postings = spark.read.parquet(f"{path}/postings")
    records = spark.read.parquet(f"{path}/records")
    freqs = spark.read.parquet(f"{path}/frequencies") if st.get("order") == "rarest" else None
    return Index(method=st["method"], tau=float(st["tau"]), postings=postings, records=records,
                 order=st["order"], variant=st["variant"], tokenizer=st["tokenizer"],
                 frequencies=freqs, buckets=int(st["buckets"]),
                 stop_words=tuple(st.get("stop_words", STOP_WORDS)), path=path)


def _one_of(sigs: list[str]) -> Column:
    """Whether ``sig`` is one of the sorted ``sigs``, as a search tree of ranges.
    Unlike one long list, Parquet readers can check it against the least and
    greatest signature of every page."""
    if len(sigs) <= 8:
        return F.col("sig").isin(sigs)
    middle = len(sigs) // 2
    return ((F.col("sig") < sigs[middle]) & _one_of(sigs[:middle])) | ((F.col("sig") >= sigs[middle]) & _one_of(sigs[middle:]))


def lookup_postings(index: Index, sigs: DataFrame, prune: bool = True) -> DataFrame:
    """Postings of the signatures in ``sigs`` (any columns plus ``sig``).

    Reads only the bucket folders those signatures hash to: the distinct
    buckets (at most the index's bucket count, a proven bound) become a
    partition filter, so the scan shows ``PartitionFilters`` on ``bucket``.
    Up to ``MOST_PUSHED`` signatures are also pushed into the scan, which then
    skips the pages of the sorted files that hold none of them. The equi-join on
    (bucket, sig) keeps exact key matches in either case."""
    keyed = sigs.withColumn("bucket", bucket_of("sig", index.buckets))
    postings = index.postings
    if prune and "bucket" in postings.columns:
        few = keyed.where("sig IS NOT NULL").select("bucket", "sig").distinct().limit(MOST_PUSHED + 1).collect()
        if len(few) <= MOST_PUSHED:
            wanted = sorted({r["bucket"] for r in few})
            postings = postings.where(_one_of(sorted(r["sig"] for r in few))) if few else postings
        else:
            wanted = [r[0] for r in keyed.select("bucket").distinct().collect()]
        postings = postings.where(F.col("bucket").isin(wanted)) if wanted else postings.limit(0)
    elif "bucket" not in postings.columns:
        postings = postings.withColumn("bucket", bucket_of("sig", index.buckets))
    return keyed.join(postings, ["bucket", "sig"])


def ensure_index(corpus: DataFrame, path: str, method: str, tau: float, **kw) -> Index:
    """Build and save an index, returning the stored copy."""
    return write_index(build_index(corpus, method, tau, **kw), path)
