"""Column expressions. Every function returns a pyspark Column built from
built-in Spark functions, so it stays inside whole-stage code generation."""

from jacquard.functions.text import (
    PUNCTUATION,
    STOP_WORDS,
    WHITESPACE,
    clean_text,
    distinct_tokens,
    java_space_tokens,
    token_count,
    tokens,
)
from jacquard.functions.thresholds import (
    band_of,
    max_partner_length,
    min_partner_length,
    passes_position_bound,
    prefix_length,
    segment_count,
    short_prefix_length,
    tau_decimal,
)
from jacquard.functions.similarity import jaccard, list_overlap, set_overlap

__all__ = [
    "PUNCTUATION", "STOP_WORDS", "WHITESPACE", "clean_text", "distinct_tokens",
    "java_space_tokens", "token_count", "tokens", "band_of", "max_partner_length",
    "min_partner_length", "passes_position_bound", "prefix_length", "segment_count",
    "short_prefix_length", "tau_decimal", "jaccard", "list_overlap", "set_overlap",
]
