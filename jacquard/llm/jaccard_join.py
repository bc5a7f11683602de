"""Exact Jaccard self-join of long texts, as a metric-space join.

Jaccard distance is a metric, but over whole word sets nearly all documents
lie at distance 1 from each other, so cells around whole documents would
separate nothing. The join therefore places its pivots in projections of that
space. Shingles are split by hash into as many parts as two linked sets can
differ in, plus one: at least one part of theirs is then equal. In such a small
projection a document's Voronoi cell is that of the point it lies on, and the
window for the threshold has shrunk to that point. A document joins one region
for each part of its set, and a second series of regions where its size lies
within the window of the next size band.

Regions are then joined with real documents as pivots: the document with the
smallest id in a region is compared with all others, which settles most groups of
near copies with one comparison a member. All documents that met a pivot form its
cell. Where a cell still holds several components, its members are compared with
each other, unless the triangle inequality over their distances to the pivot rules
a pair out; members of the largest component need no comparison among themselves.
Sets are only fetched where a linked pair is possible at all. A parity sketch tells:
one bit for each hash slot says whether it holds an odd number of shingles, and two
sets differ in at least as many shingles as their sketches in bits.
Cells of any size are cut into blocks that are compared two at a time, and tasks
return a link for each component reached, never all pairs. Every two documents that share a region share its
pivot's cell, so no link between components is missed."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.llm.wordhash import mix, shingle_sets, text_slices
from jacquard.operators.components import connected_components
from jacquard.sources.tables import WorkDir, read_table

#: A size band reaches up to this many times its smallest set.
BAND_RATIO = 1.6
#: Most documents in a block of a cell.
BLOCK = 600


def _size_bands(largest: int) -> list[int]:
    """Smallest set size of each band, up to the band after ``largest``."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, math.ceil(edges[-1] * BAND_RATIO)))
    return edges


@functools.lru_cache(4096)
def _parts(band: int, percent: int) -> tuple[int, np.ndarray]:
    """How many parts of a set may be empty in a band, and the hash at which
    each part begins."""
    edges = _size_bands(1)
    while len(edges) < band + 2:
        edges = _size_bands(edges[-1])
    smallest, top = edges[band], edges[band + 1] - 1
    differ = 2 * top * (100 - percent) // (100 + percent)
    empty = 0
    for _ in range(3):
        expected = (differ + 1 + empty) * math.exp(-smallest / (differ + 1 + empty))
        empty = math.ceil(expected + 5 * math.sqrt(expected))
    n = differ + 1 + empty
    return empty, np.array([(i << 64) // n for i in range(n)], np.uint64)


def region_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The regions of a document: for each band in which a linked document may
    be the larger one, a key for each part of its (sorted) shingles. Two sets
    whose similarity is at least ``percent`` hundredths share a key, unless they
    are equal and so small that only equal sets link."""
    n = len(shingles)
    if n == 0 or 100 * n < percent * (n + 1) and 100 * (n - 1) < percent * n:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(1)), out=total[1:])
    keys = []
    edges = _size_bands(n * 100 // percent)
    for band, edge in enumerate(edges[:-1]):
        if edges[band + 1] <= n or edge > n and edge * percent > 100 * n:
            continue
        allowed, begins = _parts(band, percent)
        cut = np.append(np.searchsorted(shingles, begins), n)
        own = total[cut[1:]] - total[cut[:-1]]
        name = mix(np.arange(len(own), dtype=np.uint64) + np.uint64(band << 32))
        filled = cut[1:] > cut[:-1]
        # Two sets with more empty parts than allowed for may agree in those alone.
        keys.append(mix(own + name)[filled if np.count_nonzero(~filled) <= allowed else slice(None)])
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Which hash slots hold an odd number of shingles, as 64-bit words. There
    are at least as many slots as shingles, in a power of two."""
    slots = 64
    while slots < len(shingles):
        slots *= 2
    odd = np.bincount((mix(shingles) & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches (one a row) as they would be with fewer slots."""
    while sketches.shape[-1] > words:
        half = sketches.shape[-1] // 2
        sketches = sketches[..., :half] ^ sketches[..., half:]
    return sketches


def fewest_differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles the sets of two sketches (or rows of them) differ in at least."""
    words = min(a.shape[-1], b.shape[-1])
    return np.bitwise_count(_folded(a, words) ^ _folded(b, words)).sum(axis=-1, dtype=np.int64)


def _sketch_rows(column: pa.Array, rows: np.ndarray, size: int) -> np.ndarray:
    """Sketches of ``size`` bytes each at some rows of a binary column."""
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int32)[column.offset:][rows]
    return np.frombuffer(data, np.uint8)[begins[:, None] + np.arange(size)].view(np.uint64)


def _rated(percent: int):
    """Least distance of each document to its pivot, and whether they may link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("n").to_numpy() + batch.column("pivot_n").to_numpy()
            differ = np.abs(batch.column("n").to_numpy() - batch.column("pivot_n").to_numpy())
            a, b = batch.column("odd"), batch.column("pivot_odd")
            sizes = np.stack([pc.binary_length(a).to_numpy(), pc.binary_length(b).to_numpy()], 1)
            for pair in np.unique(sizes, axis=0):
                rows = np.flatnonzero((sizes == pair).all(axis=1))
                least = fewest_differences(_sketch_rows(a, rows, pair[0]), _sketch_rows(b, rows, pair[1]))
                differ[rows] = np.maximum(differ[rows], least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("pivot"), batch.column("doc"), pa.array(2 * differ / (total + differ)),
                 pa.array(differ * (100 + percent) <= total * (100 - percent))], ["pivot", "doc", "least", "may_link"])
    return run


def _regions_of(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                sets = list(shingle_sets(data, offsets, width))
                keys = [region_keys(s, percent) for s in sets]
                sums = np.array([[mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)]
                                 for s in sets], np.uint64).view(np.int64).reshape(-1, 2)
                flat = np.concatenate(keys).view(np.int64)
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.ListArray.from_arrays(ends, flat),
                     pa.array([parity_sketch(s).tobytes() for s in sets], pa.binary())],
                    ["doc", "n", "sum_a", "sum_b", "keys", "odd"])
    return run


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key: the first document of each key with every other."""
    last_key, last_pivot = None, 0
    for batch in batches:
        key, doc = (batch.column(c).to_numpy() for c in ("key", "doc"))
        if not len(key):
            continue
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        goes_on = last_key is not None and key[0] == last_key
        first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        pivot = doc[first]
        if goes_on:
            pivot = np.where(first == 0, last_pivot, pivot)
            new[0] = False
        last_key, last_pivot = key[-1], pivot[-1]
        keep = ~new & (pivot != doc)
        yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(pivot[keep]), pa.array(doc[keep])],
                                         ["key", "pivot", "doc"])


def _sets_of(width: int, wanted: dict[int, bytes]):
    """Shingle sets of the documents whose hash is marked in ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = {k: np.unpackbits(np.frombuffer(v, np.uint8), bitorder="little") for k, v in wanted.items()}
        for batch in batches:
            place = batch.column("place").to_numpy()
            marked = np.zeros(len(place), bool)
            for bucket in np.unique(place >> 15):
                if bucket in marks:
                    own = place >> 15 == bucket
                    marked[own] = marks[bucket][place[own] & 32767] == 1
            chosen = batch.filter(pa.array(marked))
            for row, data, offsets in text_slices(chosen.column("text")):
                sets = list(shingle_sets(data, offsets, width))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [chosen.column("doc").slice(row, len(sets)),
                     pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))], ["doc", "shingles"])
    return run


#: Marks of the filter that keeps texts without candidates out of the second pass.
MARKS = 1 << 23


def _sets(texts: DataFrame, wanted_docs: DataFrame, width: int) -> DataFrame:
    """``(doc, shingles)`` for at least the documents in the column ``doc`` of
    ``wanted_docs``. A filter of fixed size (one megabyte) spares most others."""
    def place(c):
        return F.pmod(F.xxhash64(c), F.lit(MARKS))

    marks = wanted_docs.select(place(F.col("doc")).alias("p")).groupBy(F.shiftright("p", 15).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("p").bitwiseAND(32767)).alias("bits"))
    wanted = {int(r["bucket"]): bytes(r["bits"]) for r in marks.collect()}
    return texts.withColumn("place", place(F.col("doc"))).mapInArrow(
        _sets_of(width, wanted), "doc long, shingles array<long>")


def _possible_links(percent: int):
    """Members of a block, or of two blocks, of a cell that may link with a
    member of another component. Distances to the pivot lie between ``least``
    and ``most``."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part, block, n = rows["part"].to_numpy(), rows["block"].to_numpy(), rows["n"].to_numpy()
        size = rows["odd"].map(len).to_numpy()
        least, most, reach = rows["least"].to_numpy(), rows["most"].to_numpy(), (100 - percent) / 100 + 1e-9
        apart, chosen = block.min() != block.max(), np.zeros(len(rows), bool)
        for level in np.unique(size):
            # A linked set that is not smaller has a sketch as long, or one twice as long.
            own, wider = np.flatnonzero(size == level), np.flatnonzero(size == 2 * level)
            both = np.concatenate([own, wider])
            sketches = np.concatenate([
                _folded(np.frombuffer(b"".join(rows["odd"].iloc[some]), np.uint64).reshape(len(some), -1), level // 8)
                for some in (own, wider) if len(some)])
            step = max(1, (1 << 23) // (len(both) * int(level)))
            for first in range(0, len(own), step):
                some = own[first:first + step, None]
                near = (part[both] != part[some]) & (n[both] >= n[some]) & (100 * n[some] >= percent * n[both])
                if apart:
                    near &= block[both] != block[some]
                near &= np.maximum(least[both] - most[some], least[some] - most[both]) <= reach
                i, j = np.nonzero(near)
                differ = fewest_differences(sketches[first + i], sketches[j])
                i, j, differ = some[i, 0], both[j], differ * (100 + percent)
                linked = differ <= (n[i] + n[j]) * (100 - percent)
                chosen[i[linked]] = chosen[j[linked]] = True
        return rows.loc[chosen, ["pivot", "one", "two", "doc", "part", "block", "least", "most"]]
    return run


def _compare_cell(percent: int):
    """Links between components within a block, or between two blocks, of a
    cell: for each document one link to each component it reaches."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["shingles"].map(len).to_numpy()
        _, token = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)
        ends = np.cumsum(sizes)
        starts, doc, part = ends - sizes, rows["doc"].to_numpy(), rows["part"].to_numpy()
        block, least, most = (rows[c].to_numpy() for c in ("block", "least", "most"))
        _, own = np.unique(part, return_inverse=True)
        apart, largest = block.min() != block.max(), np.bincount(own).argmax()
        mark, links = np.zeros(token.max() + 1, np.int64), []
        for i in np.flatnonzero(own != largest):
            near = (own != own[i]) & (np.maximum(least - most[i], least[i] - most) <= (100 - percent) / 100 + 1e-9)
            if apart:
                near &= block != block[i]
            if not near.any():
                continue
            mine = token[starts[i]:ends[i]]
            mark[mine] = 1
            shared = np.add.reduceat(mark[token], starts)
            mark[mine] = 0
            linked = np.flatnonzero(near & (100 * shared >= percent * (sizes + sizes[i] - shared)))
            links += [(i, j) for j in linked[np.unique(own[linked], return_index=True)[1]]]
        a, b = np.array(links, int).reshape(-1, 2).T
        return pd.DataFrame({"src": doc[a], "dst": doc[b]})
    return run


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Texts link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` hundredths, the limit included; a text
    with fewer words is one shingle. ``component_id`` is the smallest id that
    can be reached by links. Null, empty and white-space texts have no shingles
    and link with nothing. Ids are integers without repeats; other columns are
    ignored. An empty table gives an empty result."""
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    work = WorkDir(docs.sparkSession, "near-copies")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sets = work.store("regions", texts.mapInArrow(
        _regions_of(width, percent), "doc long, n long, sum_a long, sum_b long, keys array<long>, odd binary"))
    # Equal sets count as one document from here on.
    same = ["n", "sum_a", "sum_b"]
    distinct = sets.where("n > 0").groupBy(*same).agg(F.min("doc").alias("doc"), F.first("keys").alias("keys"))
    keyed = distinct.select(F.explode("keys").alias("key"), "doc").repartition("key").sortWithinPartitions("key", "doc")
    stars = work.store("stars", keyed.mapInArrow(_stars, "key long, pivot long, doc long"))
    labels = _joined(work, texts, stars, sets.select("doc", "n", "odd"), width, percent)
    first = sets.where("n > 0").groupBy(*same).agg(F.min("doc").alias("first"))
    first = first.join(labels, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("label", "first").alias("component"))
    return sets.select("doc", *same).join(first, same, "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"))


def _spread(blocks: DataFrame) -> DataFrame:
    """Blocks dealt to all shuffle partitions: they are small in bytes but costly
    to compare, so partitions must not be merged by size."""
    n = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(n, "pivot", "one", "two")


def _joined(work: WorkDir, texts: DataFrame, stars: DataFrame, sketches: DataFrame, width: int,
            percent: int) -> DataFrame:
    """``(node, label)``: components of the links within all regions."""
    pairs = stars.select("pivot", "doc").distinct()
    of_pivots = sketches.withColumnsRenamed({"doc": "pivot", "n": "pivot_n", "odd": "pivot_odd"})
    rated = work.store("rated", pairs.join(sketches, "doc").join(of_pivots, "pivot").mapInArrow(
        _rated(percent), "pivot long, doc long, least double, may_link boolean"))
    likely = rated.where("may_link").select("pivot", "doc")
    sets = work.store("sets", _sets(texts, likely.select("doc").unionByName(
        likely.select(F.col("pivot").alias("doc"))), width))
    both = likely.join(sets, "doc").join(sets.withColumnsRenamed({"doc": "pivot", "shingles": "of_pivot"}), "pivot")
    shared, sizes = F.size(F.array_intersect("shingles", "of_pivot")), F.size("shingles") + F.size("of_pivot")
    tried = work.store("tried", both.select("pivot", "doc", shared.alias("shared"), sizes.alias("sizes")).select(
        "pivot", "doc", "shared", (F.col("sizes") - F.col("shared")).alias("total")))
    links = tried.where(F.col("shared") * 100 >= F.col("total") * percent).select(
        F.col("pivot").alias("src"), F.col("doc").alias("dst"))
    labels = connected_components(links)
    # The pivot has been compared with all of its cell; its other members may still link with each other.
    exact = tried.select("pivot", "doc", (1 - F.col("shared") / F.col("total")).alias("distance"))
    cells = rated.join(exact, ["pivot", "doc"], "left").join(
        labels.withColumnsRenamed({"node": "doc", "label": "part"}), "doc", "left").select(
        "pivot", "doc", F.coalesce("part", "doc").alias("part"), F.coalesce("distance", "least").alias("least"),
        F.coalesce("distance", F.lit(1.0)).alias("most"))
    mixed = cells.groupBy("pivot").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("n"))
    mixed = mixed.where("low < high").select("pivot", F.ceil(
        F.when(F.col("n") > BLOCK, F.col("n") * 2 / BLOCK).otherwise(1)).cast("int").alias("blocks"))
    dealt = cells.join(mixed, "pivot").withColumn("block", F.pmod(F.xxhash64("doc", "pivot"), F.col("blocks")).cast("int"))
    dealt = dealt.join(sketches, "doc").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    possible = work.store("possible", _spread(dealt).groupBy("pivot", "one", "two").applyInPandas(
        _possible_links(percent),
        "pivot long, one int, two int, doc long, part long, block int, least double, most double"))
    if possible.isEmpty():
        return labels
    found = work.store("more-links", _spread(possible.join(_sets(texts, possible, width), "doc")).groupBy(
        "pivot", "one", "two").applyInPandas(_compare_cell(percent), "src long, dst long"))
    known = labels.select(F.col("node").alias("src"), F.col("label").alias("dst"))
    return labels if found.isEmpty() else connected_components(known.unionByName(found))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: ``doc_id``, the number of
    distinct 4-word shingles and the smallest ``doc_id`` reachable by links of
    similarity 0.85 or more."""
    return near_copies(read_table(spark, folder, "documents"), width=4, percent=85)
