"""Near-copies among embeddings, by binary codes of randomly rotated vectors.

A random rotation spreads a vector's weight evenly over its components, so the
signs alone, with the stored product of a vector and its own signs, give an
unbiased estimate of its inner product with another vector, and a bound on the
error. Only pairs whose upper bound reaches the threshold are computed exactly.

Vectors meet in buckets of the first bits of their code. Each of several
rotations deals all vectors anew, so a pair at the threshold escapes all of them
with a probability under ``MISSED``; a closer pair hardly ever does. The number
of bits follows the size of the largest label, which keeps buckets, and so the
work for each vector, small. A pair counts in the first rotation in which it
meets. Equal vectors are handled as one. Buckets that stay large, for a cluster of
near-copies, are cut into blocks that are compared two at a time; tasks return
link counts and components, never pairs."""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.operators.components import connected_components
from jacquard.sources.tables import WorkDir, read_table

#: Chance that a pair exactly at the threshold meets in no bucket.
MISSED = 1e-5
#: Vectors of a label that go to one bucket, about; and the most in a block.
BUCKET, BLOCK = 512, 1500
#: Width of the confidence bound, in standard errors or more.
CONFIDENCE = 5.0


@functools.lru_cache(64)
def rotation(dims: int, number: int) -> np.ndarray:
    """The ``number``-th random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng([dims, number]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _layout(largest: int, threshold: float) -> tuple[int, int]:
    """Bits of a bucket's key, and rotations."""
    bits = max(0, math.ceil(math.log2(max(largest, 1) / BUCKET)))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if bits == 0 else math.ceil(math.log(MISSED) / math.log(1 - together))


def _keys(bits: int, rotations: int):
    @F.pandas_udf("array<int>")
    def keys(vectors: pd.Series) -> pd.Series:
        out = np.zeros((len(vectors), rotations), np.int32)
        lengths = vectors.map(len).to_numpy()
        for dims in np.unique(lengths) if bits else ():
            own = np.flatnonzero(lengths == dims)
            x = np.stack(vectors.iloc[own].to_numpy()).astype(float)
            for i in range(rotations):
                signs = x @ rotation(int(dims), i)[:, :bits] > 0
                out[own, i] = signs @ (1 << np.arange(signs.shape[1]))
        return pd.Series(list(out))
    return keys


def close_pairs(x: np.ndarray, number: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs ``i < j`` of rows of ``x`` with a cosine of ``threshold`` or
    more, decided by codes where their bounds allow it and exactly elsewhere."""
    dims = x.shape[1]
    norm = np.linalg.norm(x, axis=1)
    turned = (x / norm[:, None]) @ rotation(dims, number)
    code = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dims)
    own = np.minimum((code * turned).sum(axis=1), 1.0)
    error = CONFIDENCE * np.sqrt((1 - own ** 2) / own ** 2 / max(dims - 1, 1)) + 1e-9
    found = [[np.zeros(0, int)] * 2]
    for at in range(0, len(x), 128):
        rows = slice(at, at + 128)
        estimate = code[rows] @ turned.T / own[rows, None]
        i, j = np.nonzero(estimate + error[rows, None] >= threshold)
        i += at
        i, j = i[i < j], j[i < j]
        for some in range(0, len(i), 100_000):
            a, b = i[some:some + 100_000], j[some:some + 100_000]
            exact = np.einsum("ij,ij->i", x[a], x[b]) / (norm[a] * norm[b]) >= threshold
            found.append([a[exact], b[exact]])
    return tuple(np.concatenate(side) for side in zip(*found))


def _links(threshold: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["rotation"].iloc[0])
        x = np.stack(rows["vector"].to_numpy()).astype(float)
        keys, block = np.stack(rows["keys"].to_numpy()), rows["block"].to_numpy()
        i, j = close_pairs(x, number, threshold)
        new = ~(keys[i, :number] == keys[j, :number]).any(axis=1)
        if block.min() != block.max():  # pairs within a block are counted where it stands alone
            new &= block[i] != block[j]
        i, j = i[new], j[new]
        ids, copies = rows["first"].to_numpy(), rows["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        label = ids.copy()
        while True:
            low, before = np.minimum(label[i], label[j]), label.copy()
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
            if (label == before).all():
                break
        linked = links > 0
        return pd.DataFrame({"src": ids[linked], "dst": label[linked], "links": links[linked].astype(np.int64)})
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row: the number of other
    vectors of its label with a cosine of ``threshold`` or more, the smallest id
    reachable by such links, and whether that is its own.

    Links below the threshold are never made. Vectors that are null, empty or
    zero, hold null or non-finite components or have no label link with nothing,
    and vectors of different length do not link. Ids are integers without
    repeats; other columns are ignored."""
    work = WorkDir(vectors.sparkSession, "near-vectors")
    v = F.col("vector")
    sound = v.isNotNull() & F.col("label").isNotNull() & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).cast("string").alias("label"))
    same = ["label", "dims", "hash_a", "hash_b"]
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False))).select(
        "id", "vector", "sound", "label", F.size("vector").alias("dims"), F.xxhash64("vector").alias("hash_a"),
        F.hash("vector").alias("hash_b"))
    distinct = work.store("distinct", rows.where("sound").groupBy(*same).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    largest = distinct.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    bits, rotations = _layout(largest, threshold)
    coded = work.store("coded", distinct.withColumn("keys", _keys(bits, rotations)("vector")))
    bucket = ["label", "dims", "rotation", "key"]
    dealt = coded.select("first", "label", "dims", F.posexplode("keys").alias("rotation", "key"))
    large = dealt.groupBy(*bucket).count().where(F.col("count") > BLOCK).select(
        *bucket, F.ceil(F.col("count") * 2 / BLOCK).cast("int").alias("blocks"))
    whole = coded.select("first", "copies", "vector", "keys", "label", "dims", F.posexplode("keys").alias("rotation", "key"))
    placed = whole.join(large, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("first", F.lit(1)), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = work.store("links", placed.groupBy(*bucket, "low", "high").applyInPandas(
        _links(threshold), "src long, dst long, links long"))
    parts = connected_components(links.select("src", "dst")).select("node", F.col("label").alias("part"))
    counts = links.groupBy("src").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, F.col("first") == F.col("src"), "left").join(
        parts, F.col("first") == F.col("node"), "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("part", "first").alias("component_id"))
    return rows.select("id", "sound", *same).join(found.withColumn("sound", F.lit(True)), ["sound", *same], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies (cosine 0.93 or more, equal labels) among all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
