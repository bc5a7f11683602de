"""Tokenized records: the table every index, selection and join reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jacquard.functions.text import distinct_tokens, has_tokens, java_space_tokens, clean_text, token_count, tokens


def tokenize_records(corpus: DataFrame, id_col: str = "rec_id", text_col: str = "text",
                     tokenizer: str = "whitespace") -> DataFrame:
    """Add ``tokens`` (distinct tokens, first-seen order), ``n`` (their count),
    ``words`` (the token list with repeats, in text order) and ``n_words``.

    ``tokenizer="whitespace"`` splits on runs of any whitespace and drops
    empty tokens; ``"space"`` follows Java's ``split(" ")`` on the cleaned
    text, keeping empty inner tokens."""
    if tokenizer == "whitespace":
        words = tokens(F.col(text_col))
    elif tokenizer == "space":
        words = java_space_tokens(clean_text(F.col(text_col)))
    else:
        raise ValueError(f"unknown tokenizer {tokenizer!r}")
    return (
        corpus.withColumn("words", words)
        .withColumn("tokens", F.array_distinct("words"))
        .withColumn("n", token_count("tokens"))
        .withColumn("n_words", token_count("words"))
    )


def with_tokens(corpus: DataFrame, id_col: str = "rec_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens, n)`` for records that have at least one token.

    Texts without tokens are left out by looking at the text. Spark would move a filter
    on ``n`` below the tokens and make them once more for it."""
    return (
        corpus.where(has_tokens(text_col))
        .select(F.col(id_col).alias("rec_id"), distinct_tokens(F.col(text_col)).alias("tokens"))
        .withColumn("n", token_count("tokens"))
    )
