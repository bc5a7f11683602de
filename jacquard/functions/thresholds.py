"""Threshold arithmetic for signatures and filters.

Prefix lengths and length filters must never shorten a candidate set by a
rounding error, so they use exact decimals: ``0.55 * 100`` is 55 here, not
55.00000000000001. Segment counts, by contrast, are defined in binary64
doubles, which is what existing segment indexes were built with.
"""

from __future__ import annotations

import math
from decimal import ROUND_DOWN, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holds every digit of a double of 1e-7 or more; smaller ones are rounded, never to 0.
TAU_DECIMAL = "decimal(25,24)"
_LEAST_TAU = Decimal("1e-24")
_MOST_TOKENS = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tau_decimal(tau) -> Column:
    """τ as an exact decimal column, from a Python number or a double column."""
    if isinstance(tau, (int, float, Decimal)):
        exact = Decimal(repr(float(tau))).quantize(_LEAST_TAU, ROUND_DOWN)
        return F.lit(max(exact, _LEAST_TAU)).cast(TAU_DECIMAL)
    return F.greatest(_col(tau).cast(TAU_DECIMAL), F.lit(_LEAST_TAU).cast(TAU_DECIMAL))


def tau_double(tau) -> Column:
    if isinstance(tau, (int, float, Decimal)):
        return F.lit(float(tau))
    return _col(tau).cast("double")


def prefix_length(n, tau) -> Column:
    """p = n - ceil(τ·n) + 1: the prefix size that guarantees two sets with
    Jaccard ≥ τ share a prefix token (exact decimal arithmetic)."""
    n = _col(n)
    return (n - F.ceil(tau_decimal(tau) * n) + 1).cast("int")


def short_prefix_length(n, tau) -> Column:
    """p - 1 with τ·n in doubles: the one-token-short rule of older indexes."""
    n = _col(n)
    return (n - F.ceil(tau_double(tau) * n) + 1 - 1).cast("int")


def segment_count(n, tau) -> Column:
    """m = min(n, ceil((1-τ)/τ·n) + 1), the inner expression in doubles in
    that order (at τ 0.6 and n = 9 this is 8)."""
    n = _col(n)
    t = tau_double(tau)
    return F.least(n, (F.ceil((F.lit(1.0) - t) / t * n) + 1).cast("int")).cast("int")


def min_partner_length(n, tau) -> Column:
    """Smallest set size that can reach Jaccard τ with a set of size n: ceil(τ·n)."""
    return F.ceil(tau_decimal(tau) * _col(n)).cast("int")


def max_partner_length(n, tau) -> Column:
    """Largest set size that can reach Jaccard τ with a set of size n: floor(n/τ)."""
    most = _col(n).cast("decimal(10,0)") / tau_decimal(tau)
    return F.floor(F.least(most, F.lit(_MOST_TOKENS))).cast("int")


def band_of(n, tau: float) -> Column:
    """Length band used to split signature groups by record size.

    Bands are geometric with ratio 1/τ, so every record of size n only meets
    partners in bands band(n) .. band(floor(n/τ)), which is at most two
    bands. ``log`` is monotone, so the band range of an interval of sizes is
    exactly the range between the bands of its ends. At τ = 1 a band is the
    size itself."""
    n = _col(n)
    if tau >= 1.0:
        return n.cast("int")
    return F.floor(F.log(n.cast("double")) / F.lit(math.log(1.0 / tau))).cast("int")


def passes_position_bound(n_a, pos_a, n_b, pos_b, tau) -> Column:
    """Positional filter at the first common token.

    When the first shared token (in the global token order) sits at 0-based
    positions pos_a and pos_b, the overlap is at most
    min(n_a - pos_a, n_b - pos_b). Jaccard ≥ τ needs overlap·(1+τ) ≥
    τ·(n_a + n_b). Exact decimal arithmetic."""
    t = tau_decimal(tau)
    bound = F.least(_col(n_a) - _col(pos_a), _col(n_b) - _col(pos_b))
    return bound * (F.lit(1) + t) >= t * (_col(n_a) + _col(n_b))
