"""Index builds: each stores postings (bucketed by signature hash), the
tokenized records and a settings row, and returns the stored postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jacquard.operators.index import build_index, check_tau, write_index
from jacquard.plans.common import load_corpus, output_dir

DEFAULT_BUCKETS = 64


def _build(spark, folder, method, tau, out, buckets, **kw) -> DataFrame:
    tau = check_tau(tau)
    corpus = load_corpus(spark, folder).select("rec_id", "text")
    path = output_dir(spark, f"{method}-index", out)
    stored = write_index(build_index(corpus, method, tau, buckets=buckets, **kw), path)
    return stored.postings.select("sig", "rec_id")


def build_token_index(spark: SparkSession, folder: str, tau: float = 0.6, out: str | None = None,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store the full token index; τ is recorded but changes nothing."""
    return _build(spark, folder, "token", tau, out, buckets)


def build_prefix_index(spark: SparkSession, folder: str, tau: float = 0.6, out: str | None = None,
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store the prefix-filter index at τ, tokens in code-point order."""
    return _build(spark, folder, "prefix", tau, out, buckets)


def build_rarest_prefix_index(spark: SparkSession, folder: str, tau: float = 0.6, out: str | None = None,
                              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store the prefix index at τ with tokens ordered rarest first, plus the
    token frequency table that queries must reuse."""
    return _build(spark, folder, "prefix", tau, out, buckets, order="rarest")


def build_short_prefix_index(spark: SparkSession, folder: str, tau: float = 0.6, out: str | None = None,
                             buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store a prefix index by the older one-token-short rule, to match
    indexes saved by earlier builds (approximate)."""
    return _build(spark, folder, "prefix", tau, out, buckets, variant="short")


def build_segment_index(spark: SparkSession, folder: str, tau: float = 0.6, out: str | None = None,
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store the segment index at τ (single-stop-word segments dropped)."""
    return _build(spark, folder, "segment", tau, out, buckets)
