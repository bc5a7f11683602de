"""Improbable-feature fingerprints: near texts share their rarest byte windows.

A window of ``WINDOW`` bytes is the rarer, the further its entropy lies from
what text usually has. Windows that are the rarest within ``REACH`` bytes on
either side become features; since that depends on nearby bytes alone, an edit
changes features only around itself. Features go into a chain of Bloom filters,
a new one after every ``FILTER_FEATURES``. Two fingerprints are as alike as their
filters overlap beyond what chance would give.

Entropy is exact: moving the window by one byte changes the sum of ``c log c``
by the counts of the two bytes that leave and enter, which come from comparing
the text with itself at each distance below the window's length."""

from __future__ import annotations

import base64
import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.llm.wordhash import mix
from jacquard.sources.tables import read_table

WINDOW, REACH = 16, 8
#: Bits of a filter, features it takes, and bits that a feature sets.
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
#: Entropy (bits) of most windows of prose.
USUAL_ENTROPY = 3.1
#: Bytes of a text handled at a time; neighbouring parts overlap by what a feature depends on.
PART = 1 << 18

_COUNTS = np.arange(WINDOW + 1)
_C_LOG_C = np.concatenate(([0.0], _COUNTS[1:] * np.log2(_COUNTS[1:])))
# What the sum gains when a byte that is there c times enters; in whole units, so that equal windows have equal sums.
_GAIN = np.round((_C_LOG_C[1:] - _C_LOG_C[:-1]) * 65536).astype(np.int64)
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, 2 * i + 1, 1 << 64)) for i in range(6)]


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each window, by doubling its length."""
    h, length = mix(data.astype(np.uint64) + np.uint64(1)), 1
    for factor in _FACTORS[:int(math.log2(WINDOW))]:
        h = h[:-length] * factor + (h[length:] ^ (h[length:] >> np.uint64(29)))
        length *= 2
    return mix(h)


def _rarity(data: np.ndarray) -> np.ndarray:
    """Distance of each window's entropy from the usual one, in 1/256 bit."""
    n = len(data)
    ahead, behind = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        ahead[:-lag] += same
        behind[lag:] += same
    first = np.round(_C_LOG_C[np.bincount(data[:WINDOW])] * 65536).sum()
    change = _GAIN[behind[WINDOW:]] - _GAIN[ahead[:n - WINDOW]]
    total = np.concatenate(([0], np.cumsum(change))) + int(first)
    entropy = math.log2(WINDOW) - total / (65536 * WINDOW)
    return np.abs(np.round((entropy - USUAL_ENTROPY) * 256)).astype(np.uint64)


def _features(data: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows of a text, in order."""
    if len(data) < WINDOW:
        return np.array([mix(np.array([int.from_bytes(hashlib.sha256(data.tobytes()).digest()[:8], "little")], np.uint64))[0]]
                        if len(data) else [], np.uint64)
    found = []
    margin = WINDOW + REACH
    for at in range(0, max(len(data) - WINDOW + 1, 1), PART):
        low = max(at - REACH, 0)
        part = data[low:at + PART + margin]
        if len(part) < WINDOW:
            break
        hashes = _window_hashes(part)
        # Equally rare windows are told apart by their hash, wherever they stand.
        rank = (_rarity(part) << np.uint64(48)) | (hashes >> np.uint64(16))
        best, length = np.pad(rank, REACH), 1
        while 2 * length <= 2 * REACH + 1:
            best, length = np.maximum(best[:-length], best[length:]), 2 * length
        rest = 2 * REACH + 1 - length
        best = np.maximum(best[:len(best) - rest], best[rest:])
        chosen = np.flatnonzero(rank == best)
        chosen = chosen[(chosen + low >= at) & (chosen + low < at + PART)]
        found.append(hashes[chosen])
    return np.concatenate(found)


def filters(text: str) -> np.ndarray:
    """The chain of Bloom filters of a text, one row of bits each. Features
    that a text repeats count once."""
    features = _features(np.frombuffer(text.encode(), np.uint8))
    features = features[np.sort(np.unique(features, return_index=True)[1])]
    bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(features)) // FILTER_FEATURES
    for i in range(FEATURE_BITS):
        bits[row, (features >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    return bits


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of two chains, from 0 (as by chance) to 1: each filter of the
    one with fewer against its best match in the other, weighted by its bits.
    Two texts without features are alike; one without and one with are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if (len(a), a.sum()) > (len(b), b.sum()):
        a, b = b, a
    ones_a, ones_b = a.sum(axis=1)[:, None].astype(float), b.sum(axis=1)[None, :].astype(float)
    common = a.astype(np.float32) @ b.astype(np.float32).T
    chance = ones_a * ones_b / FILTER_BITS
    least = np.minimum(ones_a, ones_b)
    share = np.clip((common - chance) / np.maximum(least - chance, 1e-9), 0, 1) * least / ones_a
    return float(min(1.0, (share.max(axis=1) * ones_a[:, 0]).sum() / ones_a.sum()))


def as_text(bits: np.ndarray) -> str:
    return base64.b64encode(np.packbits(bits)).decode()


def from_text(fingerprint: str) -> np.ndarray:
    """The chain that ``as_text`` wrote."""
    return np.unpackbits(np.frombuffer(base64.b64decode(fingerprint), np.uint8)).astype(bool).reshape(-1, FILTER_BITS)


def fingerprint(text: Column) -> Column:
    """Fingerprint column of a text column; null texts count as empty."""
    return F.pandas_udf(lambda texts: texts.map(lambda t: as_text(filters(t or ""))), "string")(text)


#: Documents of a range of ids, about, and the most ranges. Ranges are read as streams, so they may be of any size.
RANGE_DOCS, MOST_RANGES = 500, 10_000


def _compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document and the one after it, for rows in order. The last
    document of a range only follows."""
    before = None
    for rows in parts:
        out = []
        for group, doc_id, text in zip(rows["group"], rows["id"], rows["text"].fillna("")):
            own = filters(text)
            if before and before[0] == group:
                _, last_id, last, bits = before
                n = len(last)
                edited = last[:n - n // 4] + text[:n // 4]
                edited_bits = filters(edited)
                out.append((last_id, n, hashlib.sha256(edited.encode()).hexdigest(), as_text(bits), as_text(edited_bits),
                            likeness(bits, edited_bits), likeness(bits, own)))
            before = group, doc_id, text, own
        if out:
            yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                             "near_edited", "near_next"])


def compare_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints hold against an edit: every text against a copy
    whose last quarter is replaced by the start of the next document, by
    ascending id, and against that next document itself.

    The document after the last is the first. Null texts count as empty. Ids are
    integers without repeats; other columns are ignored. An empty table gives an
    empty result."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    span = rows.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low")).first()
    ranges = max(1, min(MOST_RANGES, span["n"] // RANGE_DOCS))
    # Cut the ids into ranges; each range also gets the document that follows its last.
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(ranges)], 100_000)).first()[0] or [0]
    cuts = np.unique(np.array([span["low"] or 0, *cuts], np.int64))

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(cuts, ids.to_numpy(), "right") - 1
        first = cuts[at] == ids.to_numpy()
        return pd.Series([[int(g), int(g - 1) % len(cuts)] if f else [int(g)] for g, f in zip(at, first)])

    dealt = rows.select("id", "text", F.posexplode(ranges_of("id")).alias("copy", "group"))
    # The copy for the range before stands after that range's documents, also where it is the first of all.
    return dealt.repartition("group").sortWithinPartitions("group", "copy", "id").mapInPandas(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double").withColumnRenamed("doc_id", id_col)


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited copies and neighbours."""
    return compare_neighbours(read_table(spark, folder, "documents"))
