"""Packing tokenized texts into as few fixed-length sequences as possible.

How full sequences can get depends only on how many pieces there are of each
length, and there are no more lengths than a sequence has places. That histogram
is all the plan is made from, so planning takes the same time for any number of
texts. A configuration is a set of lengths that fit one sequence together. The
linear program that covers the histogram with the fewest configurations is
solved by multiplicative weights: lengths still poorly covered get a higher
price, and a knapsack dynamic program finds the configuration worth most. The
solution is rounded down, and the sequences it leaves open are filled by best
fit from the histogram. Pieces then find their places by their number among the
pieces of their length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.llm.tokens import encoder, tokenizer_file
from jacquard.operators.ranking import number_within_groups
from jacquard.sources.tables import WorkDir, read_table

#: Length steps into which the linear program divides a sequence.
GRID = 128
#: Configurations that the linear program may use.
PRICINGS = 1500
#: How fast prices fall as a length is covered.
RATE = 0.2
#: Texts encoded at a time.
TEXTS = 500


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                flat, starts = encoder(path, False).encode(some.column("text").to_pylist())
                rows = []
                for i in range(some.num_rows):
                    ids = np.append(flat[starts[i]:starts[i + 1]], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append((i, piece, start, len(own), zlib.crc32(own)))
                text, *columns = np.array(rows, np.int64).T.copy()
                yield pa.RecordBatch.from_arrays([some.column("doc").take(pa.array(text)), *map(pa.array, columns)],
                                                 ["doc", "piece", "start", "length", "ids_crc32"])
    return run


def _best_configuration(prices: np.ndarray) -> np.ndarray:
    """How often to take each size 1, 2, ... so that sizes add up to the
    number of prices at most and prices to as much as possible."""
    n = len(prices)
    worth, taken = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        options = worth[room - 1::-1][:room] + prices[:room]
        best = int(options.argmax())
        worth[room], taken[room] = options[best], best + 1
    counts, room = np.zeros(n, int), n
    while room > 0 and worth[room] > 0:
        counts[taken[room] - 1] += 1
        room -= taken[room]
    return counts


def _fractional_cover(demand: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """Configurations and how often to use them so that no size is used more
    often than there is demand for it, and nearly all of it is met."""
    wanted = demand > 0
    weight, covered, chosen = wanted.astype(float), np.zeros(len(demand)), {}
    share = np.maximum(demand, 1)
    for _ in range(PRICINGS if wanted.any() else 0):
        counts = _best_configuration(np.where(wanted, weight / share, 0))
        used = counts > 0
        times = float((demand[used] / counts[used]).min())
        chosen[counts.tobytes()] = chosen.get(counts.tobytes(), 0.0) + times
        step = counts * times / share
        covered += step
        weight *= np.exp(-RATE * step)
        weight /= weight.max()
    most = covered.max(initial=1e-9)
    return [(times / most, np.frombuffer(key, int)) for key, times in chosen.items()]


def plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces of a histogram (length: pieces): rows ``(length,
    first number, first sequence, offset, pieces)``. Pieces of one length are
    numbered from 0; those of a row lie in consecutive sequences, one in each."""
    left = np.zeros(capacity + 1, np.int64)
    for length, pieces in histogram.items():
        left[length] = pieces
    next_number = np.zeros(capacity + 1, np.int64)
    grid = min(GRID, capacity)
    size = -(-np.arange(capacity + 1) * grid // capacity)
    rows, sequence = [], 0

    def fill(lengths: list[int], times: int) -> int:
        """Use a set of lengths, completed by best fit, for up to ``times`` sequences."""
        nonlocal sequence
        room = capacity - sum(lengths)
        free = left.copy()
        for length in lengths:
            free[length] -= 1
        while room > 0:
            fitting = np.flatnonzero(free[:room + 1] > 0)
            if not len(fitting):
                break
            length = int(fitting[-1])
            if length < room:  # two pieces that fill the room exactly beat one that nearly does
                other = room - fitting
                exact = fitting[(free[other] > 0) & ((other != fitting) | (free[fitting] > 1))]
                length = int(exact[-1]) if len(exact) else length
            lengths.append(length)
            free[length] -= 1
            room -= length
        own, counts = np.unique(lengths, return_counts=True)
        times = int(min(times, (left[own] // counts).min()))
        offset = 0
        for length in lengths:
            rows.append((length, next_number[length], sequence, offset, times))
            next_number[length] += times
            left[length] -= times
            offset += length
        sequence += times
        return times

    demand = np.bincount(size, left, grid + 1)[1:]
    for times, counts in sorted(_fractional_cover(demand), key=lambda x: -x[0]):
        open_times = int(times)
        while open_times > 0:
            lengths, taken = [], left.copy()
            for step in np.repeat(np.arange(1, grid + 1), counts)[::-1]:
                own = np.flatnonzero((size == step) & (taken > 0))
                if len(own):
                    length = int(own[taken[own].argmax()])
                    taken[length] -= 1
                    lengths.append(length)
            if not lengths:
                break
            open_times -= fill(lengths, open_times)
    while left.any():
        fill([int(np.flatnonzero(left)[-1])], int(left.max()))
    return np.array(rows, np.int64).reshape(-1, 5)


def _placed(places: np.ndarray):
    order = np.lexsort((places[:, 1], places[:, 0]))
    length, first, sequence, offset, _ = places[order].T
    key = (length << 44) + first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(key, (batch.column("length").to_numpy() << 44) + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + number - first[at]), pa.array(offset[at])],
                ["doc", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Place every text in sequences of ``capacity`` tokens: ``(id, piece,
    start, length, ids_crc32, sequence_id, offset)``.

    A text is its ids by the tokenizer file ``tokenizer`` (a model that drops
    white space) and ``end_id``. Only texts longer than a sequence are cut, into
    full pieces and a last one. Null texts count as empty and hold ``end_id``
    alone; rows that share an id are packed each for itself; other columns are
    ignored. An empty table gives an empty result."""
    work = WorkDir(docs.sparkSession, "packing")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    pieces = work.store("pieces", rows.mapInArrow(
        _pieces(tokenizer, capacity, end_id), "doc long, piece long, start long, length long, ids_crc32 long"))
    # At most one row for each length up to the capacity.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    numbered = number_within_groups(pieces, ["length"], [F.col("doc"), F.col("piece")], "number", start=0)
    return numbered.mapInArrow(
        _placed(plan(histogram, capacity)),
        "doc long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long",
    ).select(F.col("doc").alias(id_col), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
             "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
