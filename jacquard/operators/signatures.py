"""Signature generation: one posting row per (signature, record).

A posting carries ``n`` (the record's distinct-token count) and ``pos`` (the
signature's 0-based position in the record's tokens under the index's
global token order) so that joins can apply length and positional filters
without fetching the records. Segment postings have no global order and
carry a null ``pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jacquard.functions.text import STOP_WORDS
from jacquard.functions.thresholds import prefix_length, segment_count, short_prefix_length

POSTING_COLUMNS = ("sig", "rec_id", "n", "pos")


def token_frequencies(recs: DataFrame) -> DataFrame:
    """``(token, freq)``: how many records hold each token. A hash aggregate
    with partial counts, so a very common token is summed map-side."""
    return (
        recs.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def token_postings(recs: DataFrame) -> DataFrame:
    """Every distinct token of every record, ``pos`` in code-point order."""
    return recs.select(
        "rec_id", "n", F.posexplode(F.array_sort("tokens")).alias("pos", "sig")
    ).select(*POSTING_COLUMNS)


def lexicographic_prefix_postings(recs: DataFrame, tau) -> DataFrame:
    """The first n - ceil(τ·n) + 1 distinct tokens in code-point order."""
    p = prefix_length("n", tau)
    return recs.select(
        "rec_id", "n", F.posexplode(F.slice(F.array_sort("tokens"), 1, p)).alias("pos", "sig")
    ).select(*POSTING_COLUMNS)


def ranked_tokens(recs: DataFrame, freqs: DataFrame) -> DataFrame:
    """Each record's distinct tokens with ``pos`` in rarest-first order
    (frequency ascending, then code point). Tokens missing from ``freqs``
    count 0.

    The frequency lookup is an equi-join on token (a common token is one
    key on the record side only, which adaptive skew handling can split);
    the ordering is a window over one record's own tokens, so no group is
    larger than a record."""
    exploded = recs.select("rec_id", "n", F.explode("tokens").alias("sig"))
    joined = exploded.join(freqs.withColumnRenamed("token", "sig"), "sig", "left").withColumn(
        "freq", F.coalesce(F.col("freq"), F.lit(0))
    )
    w = Window.partitionBy("rec_id").orderBy("freq", "sig")
    return joined.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def rarest_prefix_postings(recs: DataFrame, freqs: DataFrame, tau) -> DataFrame:
    """The first n - ceil(τ·n) + 1 tokens in rarest-first order."""
    ranked = ranked_tokens(recs, freqs)
    return ranked.where(F.col("pos") < prefix_length("n", tau)).select(*POSTING_COLUMNS)


def rarest_token_postings(recs: DataFrame, freqs: DataFrame) -> DataFrame:
    """Every token, with ``pos`` in rarest-first order."""
    return ranked_tokens(recs, freqs).select(*POSTING_COLUMNS)


def short_prefix_postings(recs: DataFrame, tau) -> DataFrame:
    """The one-token-short prefix of older indexes: sort the token list with
    repeats, p computed with τ·n in doubles, keep the first p - 1 entries.
    Records of one or two tokens at τ 0.6 get no signature."""
    k = short_prefix_length("n_words", tau)
    sorted_words = F.array_sort("words")
    return (
        recs.select("rec_id", "n", F.explode(F.slice(sorted_words, 1, F.greatest(k, F.lit(0)))).alias("sig"))
        .where(k > 0)
        .distinct()
        .select("sig", "rec_id", "n", F.lit(None).cast("int").alias("pos"))
    )


def segments(words, n_words, tau) -> "F.Column":
    """Cut a token list into m contiguous runs, the first n mod m one token
    longer, each joined by a space. Concatenated in order they give back the
    list."""
    m = segment_count(n_words, tau)
    q = F.floor(n_words / m).cast("int")
    k = (n_words % m).cast("int")
    return F.transform(
        F.sequence(F.lit(0), m - 1),
        lambda i: F.array_join(
            F.slice(words, i * q + F.least(i, k) + 1, q + F.when(i < k, 1).otherwise(0)), " "
        ),
    )


def segment_postings(recs: DataFrame, tau, drop_stop_words: bool = True) -> DataFrame:
    """Segment signatures at τ from each record's token list (repeats kept),
    one row per distinct (segment, record). Segments equal to a single stop
    word are dropped unless ``drop_stop_words`` is False."""
    has = recs.where(F.col("n_words") > 0)
    out = has.select(
        "rec_id", "n", F.posexplode(segments(F.col("words"), F.col("n_words"), tau)).alias("seg_no", "sig")
    )
    if drop_stop_words:
        out = drop_stop_signatures(out)
    return out.groupBy("sig", "rec_id").agg(F.first("n").alias("n")).select(
        "sig", "rec_id", "n", F.lit(None).cast("int").alias("pos")
    )


def drop_stop_signatures(postings: DataFrame, words=STOP_WORDS) -> DataFrame:
    """Drop postings whose whole signature is one stop word; multi-word
    segments that contain stop words stay."""
    return postings.where(~F.col("sig").isin(*words))
