"""Cleaning and tokenizing text columns.

Cleaning deletes punctuation (nothing replaces it) and then lowercases, so
``Super-Resolution`` becomes ``superresolution`` and ``<i>`` becomes ``i``.
Tokens are the cleaned text split on runs of whitespace, with empty tokens
dropped. Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode punctuation (categories Pc, Pd, Ps, Pe, Pi, Pf, Po) plus the 32
# printable ASCII symbols, as a Java regular expression.
PUNCTUATION = r"[\p{P}\p{Punct}]"

# Runs of whitespace: ASCII whitespace, every Unicode space separator
# (category Z, which includes the no-break space), the information
# separators U+001C..U+001F and NEL U+0085.
WHITESPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"

# A character that neither cleaning nor splitting takes away.
TOKEN_CHARACTER = r"[^\p{P}\p{Punct}\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# Stop words: a segment equal to one of these is not used as a signature.
STOP_WORDS = ("a", "an", "the", "in", "on", "at", "for", "with", "to", "from")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Delete punctuation, then lowercase. Null stays null."""
    return F.lower(F.regexp_replace(_col(c), PUNCTUATION, ""))


def tokens(c) -> Column:
    """Token list of a raw text in text order, repeats kept; null for null."""
    return F.array_remove(F.split(clean_text(c), WHITESPACE), "")


def distinct_tokens(c) -> Column:
    """Distinct tokens of a raw text, in first-seen order; null for null."""
    return F.array_distinct(tokens(c))


def has_tokens(c) -> Column:
    """Whether a raw text has any token, without making them; null for null."""
    return _col(c).rlike(TOKEN_CHARACTER)


def token_count(arr) -> Column:
    """Length of a token array, 0 for null."""
    return F.coalesce(F.size(_col(arr)), F.lit(0)).cast("int")


def java_space_tokens(c) -> Column:
    """Tokens of a cleaned text split on single U+0020 spaces only, keeping
    leading and inner empty tokens and dropping trailing ones, as Java's
    ``String.split(" ")`` does. The empty string gives one empty token; a
    string of spaces gives none."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == "", F.array(F.lit("")))
        .when(F.rtrim(col) == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(col, " +$", ""), " "))
    )
