"""Correction of misspelt words from a vocabulary.

A word within ``EDITS`` edits of another holds one of that word's ``EDITS + 1``
parts unchanged, moved by at most ``EDITS`` places. So vocabulary words are keyed by
their parts, the few misspelt words by all pieces that could be such a part, and
only words that meet on a key are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """Start and length of one of the even parts of a word of ``length``."""
    start = F.floor(number * length / (EDITS + 1)).cast("int")
    return start, F.floor((number + 1) * length / (EDITS + 1)).cast("int") - start


def _numbers(low, high) -> Column:
    return F.explode(F.sequence(F.lit(low) if isinstance(low, int) else low, F.lit(high) if isinstance(high, int) else high))


def nearest_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(word, nearest)`` for every distinct word of ``words(word)`` that
    ``vocabulary(token, freq)`` lacks but for which it has one at most ``EDITS``
    insertions, deletions or replacements of a code point away. Of several the
    nearest is taken, then the most frequent, then the first in code-point
    order. The vocabulary holds each token once."""
    unknown = words.select("word").distinct().join(vocabulary.select(F.col("token").alias("word")), "word", "left_anti")
    size = F.length("word")
    start, length = _part(F.col("length"), F.col("part"))
    pieces = (unknown.withColumn("length", _numbers(F.greatest(size - EDITS, F.lit(1)), size + EDITS))
              .withColumn("part", _numbers(0, EDITS)).withColumn("moved", _numbers(-EDITS, EDITS))
              .withColumn("at", start + F.col("moved")).where((F.col("at") >= 0) & (F.col("at") + length <= size))
              .select("word", "length", "part", F.substring("word", F.col("at") + 1, length).alias("piece")).distinct())
    parts = (vocabulary.withColumn("length", F.length("token")).withColumn("part", _numbers(0, EDITS))
             .select("token", "freq", "length", "part", F.substring("token", start + 1, length).alias("piece")))
    met = pieces.join(parts, ["length", "part", "piece"]).withColumn("edits", F.levenshtein("word", "token"))
    best = F.min(F.struct("edits", (-F.col("freq")).alias("rarity"), "token"))
    return met.where(F.col("edits") <= EDITS).groupBy("word").agg(best.alias("best")).select("word", F.col("best.token").alias("nearest"))


def correct_queries(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Rows of ``queries``, as :func:`~jacquard.operators.search.prepare_requests`
    returns them, in which a word was replaced, with the corrected words in place
    of the query's and ``corrected``, those words joined by spaces."""
    asked = queries.select("request_id", F.explode("q_tokens").alias("word"))
    changes = asked.join(nearest_words(asked, vocabulary), "word").groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "nearest"))).alias("changes"))
    words = F.transform("q_words", lambda w: F.coalesce(F.try_element_at("changes", w), w))
    return (queries.join(changes, "request_id").withColumn("q_words", words).drop("changes")
            .withColumn("q_tokens", F.array_distinct("q_words")).withColumn("q_n", F.size("q_tokens"))
            .withColumn("corrected", F.array_join("q_words", " ")))
