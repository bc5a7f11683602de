"""Words and word shingles of Arrow text columns, hashed with numpy.

Texts are read straight from the column's UTF-8 buffer, a few megabytes at a
time, so memory stays bounded by one slice (or by one text, where that is
longer). A word is a run of characters other than space and U+0009 to U+000D;
the letters A-Z count as a-z. Equal words get equal 64-bit values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mix(folded * _STEP + _BACK)


_VALUE = _byte_values()
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of at most ``most``
    bytes (one row at least). Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _BACK)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and where each row's words
    begin among them (one more entry than rows)."""
    space = _IS_SPACE[data]
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(~space & before)
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(~space & after) + 1
    power, back = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * back[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row of a slice, the sorted distinct hashes of its runs of
    ``width`` words; of its whole word sequence if that is shorter; none
    without words."""
    hashed, first = words(data, offsets)
    factor = mix(np.arange(1, width + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    n = max(len(hashed) - width + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(width):
        runs += hashed[i:i + n] * factor[i]
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            found = np.sort(runs[a:b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            short = hashed[a:b]
            yield mix(np.array([np.sum(short * factor[:b - a], dtype=np.uint64) + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
