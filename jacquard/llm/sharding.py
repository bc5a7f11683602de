"""Sharding by vector bin packing: shards even in bytes, words and rows at once.

Equal texts form a group and stay together, so that a later pass over a shard
sees all copies. Only groups larger than a shard are split, by a hash of the
document id. Each group is a vector (bytes, words, rows)
and goes to the shard whose residual capacity has the highest dot product with
it, largest groups first.

Groups are packed in up to ``MOST_TASKS`` tasks, each of which fills a bin for
every shard; the bins are then packed onto the shards by the same rule. The
driver sees the sums of those bins only, a number that does not grow with the
data."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.operators.ranking import number_within_groups
from jacquard.sources.tables import WorkDir, read_table

#: Groups that one task packs, and the most tasks that pack.
TASK_GROUPS, MOST_TASKS = 50_000, 4_096
#: How much bytes, words and rows count; even bytes matter most, as they set the time that reading a shard takes.
IMPORTANCE = np.array([20.0, 1.0, 1.0])
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


class Bins:
    """Loads of ``n`` bins, and the choice of the bin for the next vector."""

    def __init__(self, n: int, scale: np.ndarray):
        self.loads, self.scale = np.zeros((n, len(scale))), scale

    def place(self, vector: np.ndarray) -> int:
        """Add a vector to the bin where its dot product with the residual
        capacity is highest. Bins have the capacity of the fullest one in each
        dimension, with room for this vector."""
        scaled = vector / self.scale
        bin_ = int(((self.loads.max(axis=0) + scaled - self.loads) @ scaled).argmax())
        self.loads[bin_] += scaled
        return bin_


def _fill_bins(shards: int, scale: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, task = Bins(shards, scale), TaskContext.get().partitionId()
        for batch in batches:
            vectors = np.stack([batch.column(c).to_numpy() for c in ("bytes", "words", "rows")], axis=1)
            chosen = np.fromiter(map(bins.place, vectors), np.int64, len(vectors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(chosen), task, np.int64)), pa.array(chosen)],
                                             [*batch.schema.names, "task", "bin"])
    return run


def shard(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards: ``(id, size, text_crc32,
    shard, slot)`` with slots numbered from 0 in each shard by id.

    A row's size is its text in UTF-8 bytes plus 16. A null text counts as an
    empty one. Rows that share an id are placed each for itself; other columns
    are ignored. With fewer rows than shards, some shards stay empty."""
    work = WorkDir(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = ["hash", "text_crc32", "size"]
    rows = work.store("rows", docs.select(
        F.col(id_col).alias("doc"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash"),
        F.regexp_count(text, F.lit(r"\S++")).cast("long").alias("words")))
    sums = [F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select(F.col("doc").alias(id_col), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # No more than 2 * shards groups can be this large.
    part = F.greatest(F.col("bytes") / F.lit(total["bytes"]), F.col("rows") / F.lit(total["rows"])) * shards
    large = rows.groupBy(*key).agg(*sums).where((part > 1) & (F.col("rows") > 1)).select(*key, F.ceil(part).alias("splits"))
    rows = rows.join(F.broadcast(large), key, "left").withColumn(
        "split", F.coalesce(F.pmod(F.xxhash64("doc"), F.col("splits")), F.lit(0))).drop("splits")
    groups = work.store("groups", rows.groupBy(*key, "split").agg(*sums))
    tasks = min(MOST_TASKS, math.ceil(groups.count() / TASK_GROUPS))
    scale = np.array([max(total[c], 1) / total["rows"] for c in ("bytes", "words", "rows")]) / IMPORTANCE
    filled = work.store("bins", groups.repartition(tasks, *key, "split").sortWithinPartitions(
        F.desc("bytes"), *key, "split").mapInArrow(
        _fill_bins(shards, scale), "hash long, text_crc32 long, size long, split long, bytes long, words long, "
                                   "rows long, task long, bin long"))
    loads = filled.groupBy("task", "bin").agg(F.sum("bytes"), F.sum("words"), F.sum("rows")).collect()
    loads.sort(key=lambda r: (-r[2], r[0], r[1]))
    final = Bins(shards, scale)
    places = docs.sparkSession.createDataFrame(
        [(r[0], r[1], final.place(np.array(r[2:], float))) for r in loads], "task long, bin long, shard int")
    placed = rows.join(filled.join(F.broadcast(places), ["task", "bin"]).select(*key, "split", "shard"), [*key, "split"])
    return number_within_groups(placed.select(F.col("doc").alias(id_col), "size", "text_crc32", "shard"),
                                ["shard"], [F.col(id_col)], "slot", start=0)


def shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
