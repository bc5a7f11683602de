"""Adaptive range coder for token ids, many blocks side by side.

A block predicts its next id from what it has coded so far. The id that last
followed the previous two ids (order 2), the one that last followed the
previous id (order 1) and the frequencies of ids (order 0; from id 768 up, of
each 256 neighbouring ids together) share one probability range; how often orders 2 and 1 were right with counts like the
present ones sets their shares. A carry-less range coder turns the ranges into
16-bit words. Each block starts from the same state and carries its length and
a CRC-32, so it can be read, and checked, alone.

Python would be slow id by id; numpy codes the same position of all blocks at
once. All arithmetic is on integers, so every machine reads the same ids.

Layout of the coded bytes, little-endian: number of ids (8 bytes); for each
block the CRC-32 of its ids as unsigned 32-bit values and its number of words
(4 bytes each); then the words of all blocks."""

from __future__ import annotations

import zlib

import numpy as np

#: Ids per block; the last block of a run may be shorter.
BLOCK_IDS = 4096

_TOTAL_BITS = 26
_ORDER_0_BITS = 14
_TABLE_BITS = 11
_LEAST_SHARE, _MOST_SHARE = 64, 57344  # of 2**16
_SINGLE = 768  # ids below this have a frequency of their own, others one for each 256 ids
_CLASSES = _SINGLE + (65536 - _SINGLE) // 256
_U = np.uint64


class _Model:
    """What ``lanes`` blocks have learnt so far."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        # Each entry: the id that followed, times 4, plus how sure it is (0 to 3).
        self.next = [np.zeros(lanes << _TABLE_BITS, np.int32) for _ in range(2)]
        self.right = [np.full(lanes << 4, 8192, np.int64) for _ in range(2)]
        first = np.concatenate((np.arange(_SINGLE), np.arange(_SINGLE, 65536, 256)))
        width = np.where(first < _SINGLE, 1, 256)
        self.seen = np.tile(((width << 12) // (first + 64) + 1).astype(np.int32), (lanes, 1))
        self.below = np.full((lanes, 1024), 1 << 20, np.int32)
        self.before = np.zeros((2, lanes), np.int64)
        self._count()

    def _count(self) -> None:
        """Order-0 ranges from the frequencies; none is under 4."""
        room = (1 << _ORDER_0_BITS) - 4 * _CLASSES
        share = self.seen * room // self.seen.sum(axis=1, keepdims=True, dtype=np.int32) + 4
        self.below[:, 0] = 0
        np.cumsum(share, axis=1, out=self.below[:, 1:_CLASSES + 1], dtype=np.int32)
        self.flat_below = self.below.ravel()

    def predict(self, n: int) -> None:
        """Guesses of orders 2 and 1 for the first ``n`` blocks, and where their ranges end."""
        one, two = self.before[0, :n], self.before[1, :n]
        lane = self.lane[:n] << _TABLE_BITS
        mask = (1 << _TABLE_BITS) - 1
        self.at = [lane + ((one * 40503 + two * 60493 + (one >> 5)) & mask), lane + ((one * 40503 + (one >> 7)) & mask)]
        entries = [t[i] for t, i in zip(self.next, self.at)]
        self.guess, self.trust = [e >> 2 for e in entries], [e & 3 for e in entries]
        self.state = (self.lane[:n] << 4) + (self.trust[0] << 2) + self.trust[1]
        self.able = [self.trust[0] > 0, (self.trust[1] > 0) & ((self.guess[0] != self.guess[1]) | (self.trust[0] == 0))]
        share = [np.clip(r[self.state], _LEAST_SHARE, _MOST_SHARE) * a for r, a in zip(self.right, self.able)]
        self.end_2 = share[0] << (_TOTAL_BITS - 16)
        self.end_1 = self.end_2 + (((1 << _TOTAL_BITS) - self.end_2) >> 16) * share[1]
        self.unit = ((1 << _TOTAL_BITS) - self.end_1) >> _ORDER_0_BITS

    def learn(self, ids: np.ndarray, step: int) -> None:
        n = len(ids)
        hits = [(g == ids) & a for g, a in zip(self.guess, self.able)]
        missed = ~hits[0]
        for order, asked in ((0, self.able[0]), (1, self.able[1] & missed)):
            now = self.right[order][self.state]
            self.right[order][self.state] = now + ((hits[order] * 65535 - now) >> 4) * asked
        for order in (0, 1):
            guess, trust = self.guess[order], self.trust[order]
            same = (guess == ids) & (trust > 0)
            self.next[order][self.at[order]] = np.where(
                same, (guess << 2) + np.minimum(trust + 1, 3),
                np.where(trust > 1, (guess << 2) + trust - 1, (ids << 2) + 1))
        self.seen[self.lane[:n], _class_of(ids)] += 24 * (missed & ~hits[1])
        self.before[1, :n] = self.before[0, :n]
        self.before[0, :n] = ids
        if step in (15, 31, 63, 127, 255) or step % 512 == 511:
            self._count()


def _class_of(ids: np.ndarray) -> np.ndarray:
    return np.where(ids < _SINGLE, ids, _SINGLE + ((ids - _SINGLE) >> 8))


def _settle(low, size, shift_out) -> None:
    """Move out the top 16 bits where they are settled or the range has become small."""
    while True:
        settled = (low ^ (low + size)) < _U(1 << 48)
        small = size < _U(1 << 32)
        move = settled | small
        if not move.any():
            return
        np.copyto(size, (~low + _U(1)) & _U((1 << 32) - 1), where=small & ~settled)
        shift_out(move)
        by = move * _U(16)
        low <<= by
        size <<= by


def encode(ids: np.ndarray) -> bytes:
    """Code ids below 65,536."""
    if len(ids) and int(ids.max()) > 65535:
        raise ValueError("ids must be below 65536")
    lanes = -(-len(ids) // BLOCK_IDS)
    steps = np.zeros(lanes * BLOCK_IDS, np.int64)
    steps[:len(ids)] = ids
    steps = np.ascontiguousarray(steps.reshape(lanes, BLOCK_IDS).T)
    last = len(ids) - (lanes - 1) * BLOCK_IDS if lanes else 0
    model = _Model(lanes)
    low, size = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    room = 2 * BLOCK_IDS + 8
    words, at = np.zeros(lanes * room, np.uint16), np.arange(lanes) * room
    for step in range(BLOCK_IDS if lanes > 1 else last):
        n = lanes if step < last else lanes - 1
        now, lo, si, place = steps[step, :n], low[:n], size[:n], at[:n]
        model.predict(n)
        kind = _class_of(now)
        row = (model.lane[:n] << 10) + kind
        below = model.flat_below[row]
        wide = kind >= _SINGLE
        width = ((model.flat_below[row + 1] - below) * model.unit) >> (wide * 8)
        start = model.end_1 + below * model.unit + ((now - _SINGLE) & 255) * wide * width
        is_1 = (model.guess[1] == now) & model.able[1]
        is_2 = (model.guess[0] == now) & model.able[0]
        start = np.where(is_2, 0, np.where(is_1, model.end_2, start))
        width = np.where(is_2, model.end_2, np.where(is_1, model.end_1 - model.end_2, width))
        si >>= _U(_TOTAL_BITS)
        lo += start.astype(_U) * si
        si *= width.astype(_U)

        def put(move):
            words[place] = lo >> _U(48)
            np.add(place, move, out=place)
        _settle(lo, si, put)
        model.learn(now, step)
    for _ in range(4):
        words[at] = low >> _U(48)
        at += 1
        low <<= _U(16)
    counts = at - np.arange(lanes) * room
    head = np.zeros((lanes, 2), "<u4")
    raw = ids.astype("<u4")
    head[:, 0] = [zlib.crc32(raw[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]) for i in range(lanes)]
    head[:, 1] = counts
    used = np.arange(room) < counts[:, None]
    return np.array([len(ids)], "<i8").tobytes() + head.tobytes() + words.reshape(lanes, room)[used].astype("<u2").tobytes()


def decode(coded: bytes) -> np.ndarray:
    """The ids that ``encode`` was given. Raises ``ValueError`` where a
    block's checksum does not hold."""
    total = int(np.frombuffer(coded, "<i8", 1)[0])
    lanes = -(-total // BLOCK_IDS)
    head = np.frombuffer(coded, "<u4", 2 * lanes, 8).reshape(lanes, 2)
    words = np.append(np.frombuffer(coded, "<u2", offset=8 + 8 * lanes).astype(_U), np.zeros(4, _U))
    at = np.concatenate(([0], np.cumsum(head[:, 1].astype(np.int64))))[:lanes]
    last = total - (lanes - 1) * BLOCK_IDS if lanes else 0
    steps = np.zeros((BLOCK_IDS, lanes), np.int64)
    model = _Model(lanes)
    low, size, code = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U), np.zeros(lanes, _U)
    for _ in range(4):
        code = (code << _U(16)) | words[at]
        at += 1
    for step in range(BLOCK_IDS if lanes > 1 else last):
        n = lanes if step < last else lanes - 1
        lo, si, co, place = low[:n], size[:n], code[:n], at[:n]
        model.predict(n)
        si >>= _U(_TOTAL_BITS)
        value = ((co - lo) // np.maximum(si, _U(1))).astype(np.int64)
        np.clip(value, 0, (1 << _TOTAL_BITS) - 1, out=value)
        is_2 = value < model.end_2
        is_1 = (value < model.end_1) & ~is_2
        rest = np.maximum(value - model.end_1, 0)
        row, share = model.lane[:n] << 10, rest // model.unit
        first = row.copy()
        for jump in (512, 256, 128, 64, 32, 16, 8, 4, 2, 1):
            row += jump * (model.flat_below[row + jump] <= share)
        kind = np.minimum(row - first, _CLASSES - 1)
        row = first + kind
        below = model.flat_below[row]
        wide = kind >= _SINGLE
        width = ((model.flat_below[row + 1] - below) * model.unit) >> (wide * 8)
        inner = np.minimum((rest - below * model.unit) // width, 255) * wide
        now = np.where(wide, _SINGLE + ((kind - _SINGLE) << 8) + inner, kind)
        now = np.where(is_2, model.guess[0], np.where(is_1, model.guess[1], now))
        start = np.where(is_2, 0, np.where(is_1, model.end_2, model.end_1 + below * model.unit + inner * width))
        width = np.where(is_2, model.end_2, np.where(is_1, model.end_1 - model.end_2, width))
        lo += start.astype(_U) * si
        si *= width.astype(_U)

        def take(move):
            np.copyto(co, (co << _U(16)) | words[np.minimum(place, len(words) - 1)], where=move)
            np.add(place, move, out=place)
        _settle(lo, si, take)
        steps[step, :n] = now
        model.learn(now, step)
    ids = np.ascontiguousarray(steps.T).ravel()[:total].astype("<u4")
    for i in range(lanes):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]) != head[i, 0]:
            raise ValueError(f"block {i} is damaged")
    return ids
