"""Similarity scores over token arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def set_overlap(a, b) -> Column:
    """|A ∩ B| for two arrays of tokens, repeats not counted."""
    return F.size(F.array_intersect(_col(a), _col(b)))


def list_overlap(a, b) -> Column:
    """Number of entries of list a, repeats counted, that occur anywhere in b.
    This is the older repeat-counting overlap; it is not symmetric."""
    b = _col(b)
    return F.size(F.filter(_col(a), lambda w: F.array_contains(b, w)))


def jaccard(overlap, n_a, n_b) -> Column:
    """overlap / (n_a + n_b - overlap) as a double; null when the union is 0."""
    o = _col(overlap).cast("double")
    return F.try_divide(o, _col(n_a).cast("double") + _col(n_b).cast("double") - o)
