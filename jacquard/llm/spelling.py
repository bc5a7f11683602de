"""Grouping spelling variants: rare words one edit away from a much more frequent one.

Two words that differ by one inserted, deleted or replaced character share all
before it and all after it. So they have the same first half or the same last half,
and only words with an equal half are compared. Within such a cell words stand in
matrices of code points, aligned left and right and padded. Blocks of rows are
compared with each other column by column: where the common prefix and the common
suffix together reach the longer length minus one, the two words are a single edit
apart.

A cell of more than ``CELL`` words is dealt to several tasks, each of which compares
two parts of it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jacquard.sources.tables import WorkDir

#: Words of a cell that one task compares at most, times two.
CELL = 4_096
#: Rows of a block, and the most code points it may hold beyond one row.
ROWS, CODE_POINTS = 256, 1 << 20
#: Texts counted at a time.
TEXTS = 2_000

#: A word: a run of Latin letters of the blocks Basic Latin and Latin-1.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def lower_latin(text: str) -> str:
    """``text`` with A-Z as a-z and all else as it was."""
    return text.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            counts = Counter()
            for text in batch.column(0).slice(at, TEXTS).to_pylist():
                counts.update(LETTERS.findall(lower_latin(text)) if text else ())
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             ["word", "n"])


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, with A-Z as a-z.
    Null texts have no words."""
    return docs.select(text_col).mapInArrow(_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Block:
    """Rows of a sorted table whose words are compared as one matrix."""

    def __init__(self, rows: dict[str, np.ndarray], start: int, end: int):
        self.cell, self.edge, self.part, self.split = (rows[c][start:end] for c in ("cell", "edge", "part", "split"))
        self.words, self.n = rows["word"][start:end], rows["n"][start:end]
        self.length = np.fromiter(map(len, self.words), np.int64, end - start)
        width = max(int(self.length.max()), 1)
        fixed = self.words.astype(f"U{width}")
        left = fixed.view(np.uint32).reshape(end - start, width)
        place = self.length[:, None] - 1 - np.arange(width)
        self.left = np.ascontiguousarray(left.T)
        self.right = np.ascontiguousarray(np.where(place >= 0, np.take_along_axis(left, np.maximum(place, 0), 1), 0).T)
        # Most frequent first, then in code-point order.
        self.best = np.lexsort((fixed, -self.n))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each column of ``a`` and each of ``b``."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    total = np.zeros(same.shape, np.int32)
    for x, y in zip(a, b):
        same &= x[:, None] == y
        if not same.any():
            break
        total += same
    return total


def single_edits(a: _Block, b: _Block) -> np.ndarray:
    """Which words of ``a`` (rows) and ``b`` (columns) are one edit apart, each
    pair only in one of the cells where it meets."""
    shorter = np.minimum(a.length[:, None], b.length)
    longer = np.maximum(a.length[:, None], b.length)
    prefix, suffix = np.minimum(_common(a.left, b.left), shorter), np.minimum(_common(a.right, b.right), shorter)
    half = longer // 2
    here = np.where(a.edge[:, None] > 0, prefix >= half, (suffix >= half) & (prefix < half))
    here &= (a.cell[:, None] == b.cell) & (np.abs(a.edge)[:, None] == longer)
    here &= ~a.split[:, None] | (a.part[:, None] != b.part)
    return here & (longer - shorter <= 1) & (prefix < longer) & (prefix + suffix >= longer - 1)


def _found(near: np.ndarray, a: _Block, b: _Block):
    """For each word of ``a`` with near ones in ``b``: their number and the first by frequency."""
    some = np.flatnonzero(near.any(axis=1))
    first = b.best[near[some][:, b.best].argmax(axis=1)]
    return a.words[some], near[some].sum(axis=1), b.words[first], b.n[first]


def _compare(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Compare the words of whole cells, sorted by cell."""
    blocks, start, total = [], 0, len(rows["cell"])
    while start < total:
        end = min(start + ROWS, total)
        while end - start > 1 and max(map(len, rows["word"][start:end])) * (end - start) > CODE_POINTS:
            end = start + (end - start) // 2
        blocks.append((start, end))
        start = end
    open_blocks: list[_Block] = []
    for start, end in blocks:
        block, out = _Block(rows, start, end), []
        open_blocks = [x for x in open_blocks if x.cell[-1] == block.cell[0]]
        out.append(_found(single_edits(block, block), block, block))
        for other in open_blocks:
            near = single_edits(other, block)
            out += [_found(near, other, block), _found(near.T, block, other)]
        open_blocks.append(block)
        words, near, best, n = (np.concatenate(x) for x in zip(*out))
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near.astype(np.int64)),
                                          pa.array(best, pa.string()), pa.array(n.astype(np.int64))],
                                         ["word", "n_near", "near", "near_n"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        rows = {name: column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}
        rows = rows if held is None else {name: np.concatenate((held[name], rows[name])) for name in rows}
        # The last cell may go on in the next batch.
        whole = int(np.searchsorted(rows["cell"], rows["cell"][-1])) if len(rows["cell"]) else 0
        yield from _compare({name: column[:whole] for name, column in rows.items()})
        held = {name: column[whole:] for name, column in rows.items()}
    if held is not None:
        yield from _compare(held)


def near_words(words: DataFrame, cell: int = CELL) -> DataFrame:
    """``(word, n_near, near, near_n)`` for different words ``(word, n)``: how many
    others are one edit away, and the most frequent of those (the first in
    code-point order where several are). Words without near ones are missing."""
    length = F.char_length("word")
    edges = words.select("word", "n", F.explode(F.array(length, length + 1, -length, -length - 1)).alias("edge"))
    half = F.floor(F.abs("edge") / 2).cast("int")
    part = F.when(F.col("edge") > 0, F.left("word", half)).otherwise(F.right("word", half))
    keyed = edges.withColumn("cell", F.xxhash64("edge", part))
    large = keyed.groupBy("cell").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > cell)
    parts = F.coalesce(F.ceil(F.col("words") / cell), F.lit(1)).cast("int")
    dealt = keyed.join(large, "cell", "left").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    dealt = dealt.select("word", "n", "edge", "part", (low != high).alias("split"), F.when(
        F.col("parts") > 1, F.xxhash64("cell", low, high)).otherwise(F.col("cell")).alias("cell"))
    found = dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: float = 5, cell: int = CELL) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for all words ``(word, n)`` of at
    least ``least_length`` code points and ``least_count`` occurrences.

    A word's form is the most frequent word one edit away (the first in code-point
    order where several are) if it is at least ``ratio`` times as frequent, else
    null; its root is where forms lead to in the end, itself without a form.
    Occurrences of repeated words add up; null words and null counts are left out."""
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or two words could be each other's form")
    work = WorkDir(words.sparkSession, "spelling")
    vocabulary = work.store("words", words.where("word is not null and n is not null").groupBy("word").agg(
        F.sum("n").cast("long").alias("n")).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)))
    linked = F.col("near_n") >= F.lit(ratio) * F.col("n")
    found = work.store("found", vocabulary.join(near_words(vocabulary, cell), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(linked, F.col("near")).alias("form"),
        F.when(linked, F.col("near_n")).alias("form_n")))
    roots, step = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    # Each step doubles the number of forms followed; a chain is no longer than the logarithm of the largest count.
    while not roots.where("moved").isEmpty():
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots, step = work.store(f"roots-{step}", roots.join(after, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))), step + 1
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
