"""Connected components of a similarity graph by repeated contraction.

Each round, every node points at the first node of its closed neighbourhood
in some order, takes one pointer jump, and the edges are rewritten between the
nodes pointed at. Edges inside a merged group vanish, so only edges between
groups go on to the next round. The first round orders nodes by id, which
finishes stars around their smallest node at once; later rounds order them by
a hash drawn anew every second round. Under a random order a constant share of
the nodes is expected to survive a round, whatever the shape of the graph, so
rounds grow with the logarithm of the longest chain. There is no limit on them.

Every round is written to the shared checkpoint folder: the lineage stays
short, and a lost executor costs part of one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jacquard.sources.tables import WorkDir


def connected_components(edges: DataFrame, work: WorkDir | None = None) -> DataFrame:
    """``(node, label)`` for every node that has an edge to another node,
    label = the smallest node id of its component. ``edges`` holds
    ``(src, dst)`` pairs in either direction; repeated pairs, loops and pairs
    with a null end are ignored."""
    spark = edges.sparkSession
    work = work or WorkDir(spark, "components")
    rounds = work.child("rounds")
    left = rounds.store("edges-0", _contracted(edges.select("src", "dst")))
    roots, rnd = None, 0
    while not left.isEmpty():
        parents = rounds.store(f"parents-{rnd}", _parents(left, rnd))
        up = parents.withColumnsRenamed({"node": "root", "parent": "next_root"})
        if roots is None:
            roots = parents.withColumnRenamed("parent", "root")
        else:
            roots = roots.join(up, "root", "left").select("node", F.coalesce("next_root", "root").alias("root"))
        roots = rounds.store(f"roots-{rnd}", roots)
        src = parents.withColumnsRenamed({"node": "src", "parent": "new_src"})
        dst = parents.withColumnsRenamed({"node": "dst", "parent": "new_dst"})
        moved = left.join(src, "src").join(dst, "dst").select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
        rnd += 1
        left = rounds.store(f"edges-{rnd}", _contracted(moved))
    if roots is None:
        return work.store("labels", left.select(F.col("src").alias("node"), F.col("dst").alias("label")))
    smallest = roots.groupBy("root").agg(F.min("node").alias("label"))
    labels = work.store("labels", roots.join(smallest, "root").select("node", "label"))
    rounds.remove()
    return labels


def _contracted(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def _parents(edges: DataFrame, rnd: int) -> DataFrame:
    """Where each node points this round: ``(node, parent)``."""
    def rank(c: str):
        return F.struct((F.lit(0) if rnd == 0 else F.xxhash64(F.lit(rnd // 2), F.col(c))).alias("h"), F.col(c).alias("id"))

    both = edges.select(F.col("src").alias("node"), F.col("dst").alias("near")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("src").alias("near")))
    first = both.groupBy("node").agg(F.min(rank("near")).alias("best"))
    first = first.select("node", F.least(F.col("best"), rank("node"))["id"].alias("parent"))
    jump = first.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
    return first.join(jump, "parent").select("node", F.col("grandparent").alias("parent"))
