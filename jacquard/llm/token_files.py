"""Token-id files: whole texts as ids, range-coded, in ascending id order.

A file is a Parquet file of runs. A run holds neighbouring documents: their
ids, their numbers of token ids and the coded blocks of all their token ids
(see ``range_coder``). Parquet lets Spark commit and read the files on any
store it knows, and find a document's run from the column statistics."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jacquard.llm import range_coder
from jacquard.llm.tokens import encoder, tokenizer_file
from jacquard.sources.tables import WorkDir, read_table

#: A run ends with the document that brings it to this many token ids.
RUN_IDS = 4_000_000
#: Texts encoded at a time.
TEXTS = 500


def _runs(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        docs, lengths, ids, held = [], [], [], 0

        def finished() -> pa.RecordBatch:
            nonlocal docs, lengths, ids, held, number, before
            row = {"part": part, "run": number, "before": before, "doc_ids": docs, "lengths": lengths,
                   "coded": range_coder.encode(np.concatenate(ids))}
            number, before = number + 1, before + held
            docs, lengths, ids, held = [], [], [], 0
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int64()), ("run", pa.int64()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("coded", pa.binary())]))

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                flat, starts = encoder(path, True).encode(some.column("text").to_pylist())
                for i, doc in enumerate(some.column("doc").to_pylist()):
                    own = np.append(flat[starts[i]:starts[i + 1]], np.uint32(end_id))
                    docs.append(doc)
                    lengths.append(len(own))
                    ids.append(own)
                    held += len(own)
                    if held >= RUN_IDS:
                        yield finished()
        if docs:
            yield finished()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with the byte-level tokenizer file ``tokenizer``,
    append ``end_id`` and write the ids to new files in the folder ``path``,
    in ascending order of the integer document id.

    Null texts count as empty and hold ``end_id`` alone. Documents with equal
    ids follow one another in any order. Other columns are ignored. An empty
    table gives files without runs."""
    (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
     .repartitionByRange("doc").sortWithinPartitions("doc")
     .mapInArrow(_runs(tokenizer, end_id), "part long, run long, before long, doc_ids array<long>, "
                                           "lengths array<long>, coded binary")
     .write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            part, before, docs, lengths, coded = (batch.column(c)[i] for c in ("part", "before", "doc_ids", "lengths", "coded"))
            ids = range_coder.decode(coded.as_py())
            ends = np.cumsum(np.asarray(lengths.as_py(), np.int64))
            starts = np.concatenate(([0], ends[:-1]))
            yield pa.RecordBatch.from_arrays(
                [docs.values, pa.array(np.full(len(ends), part.as_py())), pa.array(starts + before.as_py()), lengths.values,
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                 pa.ListArray.from_arrays(np.append(starts, ends[-1:]).astype(np.int32), ids.view(np.int32))],
                ["doc_id", "part", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Each document of the files in ``path``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers) and, if asked for, the ``ids``
    themselves. Damaged blocks raise an error."""
    runs = spark.read.parquet(path)
    fields = {"doc_id": "long", "part": "long", "start": "long", "n_tokens": "long", "ids_crc32": "long", "ids": "array<int>"}
    kept = [c for c in fields if with_ids or c != "ids"]

    def read(batches):
        for batch in _documents(batches):
            yield batch.select(kept)
    docs = runs.select("part", "before", "doc_ids", "lengths", "coded").mapInArrow(
        read, ", ".join(f"{c} {fields[c]}" for c in kept))
    sizes = runs.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition written
    offsets = sizes.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    return docs.join(offsets, "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), *kept[3:])


def token_files_of_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids, each with id 0 at its end, to files
    in the shared work folder, and describe every document as read back."""
    path = f"{WorkDir(spark, 'token-files').path}/ids"
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)
