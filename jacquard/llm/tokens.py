"""Token ids of whole texts, many texts at a time.

The tokenizers library splits a text into words before it merges bytes, so a
word's ids do not depend on its neighbours. Words repeat far more often than
texts do: each is encoded once and its ids are looked up from then on."""

from __future__ import annotations

import os

import numpy as np


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that the
    environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: New words encoded at a time; the library's results take far more room than the ids.
WORDS = 8_192


class _Words(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class TextEncoder:
    """Encodes texts as the tokenizer in ``path`` does, without special tokens
    and with their names taken as ordinary text.

    ``spaces_count`` says that white space gets ids too (byte-level models);
    otherwise the tokenizer drops it. Beyond ``most_words`` remembered words those
    not met again are forgotten, which bounds the memory that idle processes keep
    and changes only the speed."""

    def __init__(self, path: str, spaces_count: bool, most_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaces_count, self.most_words = spaces_count, most_words
        self._words = _Words()
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0
        self._ends = np.zeros(1, np.int64)
        self._open, self._again = np.zeros(0, bool), np.zeros(0, bool)

    def _forget(self) -> None:
        """Keep the words met again since the last call, the oldest where they are too many."""
        kept = np.flatnonzero(self._again)[:self.most_words * 3 // 4]
        ids, ends = self._ids_of(kept)
        names = list(self._words)
        self._words = _Words((names[i], number) for number, i in enumerate(kept))
        self._ids, self._used, self._ends = ids, len(ids), ends
        self._open, self._again = self._open[kept], np.zeros(len(kept), bool)

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words with these numbers, and where each word's ids end, from 0."""
        lengths = self._ends[numbers + 1] - self._ends[numbers]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self._ids[np.repeat(self._ends[numbers] - ends[:-1], lengths) + np.arange(ends[-1])], ends

    def _learn(self) -> None:
        """Encode the words numbered since the last call."""
        known = len(self._open)
        new = list(self._words)[known:] if known else list(self._words)
        if not new:
            return
        before, coded = " " if self.spaces_count else "", []
        for at in range(0, len(new), WORDS):
            some = [before + w for w in new[at:at + WORDS]]
            coded += [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        total = int(lengths.sum())
        if self._used + total > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros(max(len(self._ids), total), np.uint32)))
        self._ids[self._used:self._used + total] = np.fromiter((i for ids in coded for i in ids), np.uint32, total)
        self._ends = np.concatenate((self._ends, self._used + np.cumsum(lengths)))
        self._used += total
        # White space before a space belongs to one run with it, which no word boundary cuts.
        self._open = np.concatenate((self._open, np.fromiter((not w or w[-1].isspace() for w in new), bool, len(new))))
        self._again = np.concatenate((self._again, np.zeros(len(new), bool)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin (one
        more entry than texts). Null texts have none."""
        if len(self._words) > self.most_words:
            self._forget()
        numbers, parts = [], np.zeros(len(texts) + 1, np.int64)
        heads: dict[int, list[int]] = {}
        for i, text in enumerate(texts):
            words = text.split(" ") if text else []
            if self.spaces_count and words:
                first = words.pop(0)
                if first:
                    heads[i] = self.tokenizer.encode(first, add_special_tokens=False).ids
                if words and first and first[-1].isspace():
                    words, heads[i] = [], self.tokenizer.encode(text, add_special_tokens=False).ids
            numbers.append(np.fromiter(map(self._words.__getitem__, words), np.int64, len(words)))
            parts[i + 1] = len(words)
        known = len(self._again)
        self._learn()
        if self.spaces_count:
            for i, own in enumerate(numbers):
                if len(own) > 1 and self._open[own[:-1]].any():
                    numbers[i], parts[i + 1] = own[:0], 0
                    heads[i] = self.tokenizer.encode(texts[i], add_special_tokens=False).ids
        flat = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        self._again[flat[flat < known]] = True
        ids, ends = self._ids_of(flat)
        starts = ends[np.cumsum(parts)]
        if not heads:
            return ids, starts
        rows = sorted(heads)
        sizes = np.zeros(len(texts), np.int64)
        sizes[rows] = [len(heads[i]) for i in rows]
        at = np.repeat(starts[rows], sizes[rows])
        ids = np.insert(ids, at, np.fromiter((x for i in rows for x in heads[i]), np.uint32, len(at)))
        return ids, starts + np.concatenate(([0], np.cumsum(sizes)))


_encoders: dict[tuple, TextEncoder] = {}


def encoder(path: str, spaces_count: bool) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    key = (path, spaces_count)
    if key not in _encoders:
        _encoders[key] = TextEncoder(path, spaces_count)
    return _encoders[key]
