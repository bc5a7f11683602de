"""Mixing sources to target weights, in blocks of a fixed number of words.

The texts of a source, in a pseudorandom order, form one stream of words that is
cut into blocks. Each source gets as many slots of the mix as its target asks for,
and every slot draws its output shard, so a shard's counts of the sources are a
multinomial draw whose totals meet the targets. A slot's number, sent through the
source's pseudorandom permutation, is the index of its block; slots beyond the last
block start the source anew with another permutation. Blocks join slots by index.
Tables with a row for each block or text are always joined by sorting: they grow with
the texts, so a copy of one would in the end fill the memory of the driver.

Positions in the streams are running sums over many short stretches of each
source, and slots are made in chunks, so a source that holds a third of all texts is
spread over as many tasks as its share. Only DataFrame operations are used."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jacquard.sources.tables import WorkDir, read_table

#: Weights that sources take in turn, in the order of their names; a null name comes last.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word there is, and the most uses of a source.
SHARE, MOST_USES = 1.5, 2
BLOCK_WORDS, SHARDS = 64, 40
#: Texts in a stretch of a source, about, and slots made at a time.
STRETCH, CHUNK = 1_000, 4_096
#: Words and the white space that follows them.
_WORD = r"[^ \t-\r]++"


def _targets(rows: DataFrame) -> DataFrame:
    """One row for each source: number, size and target. Every source gets its
    weight times a common level, but no more than ``MOST_USES`` times its size;
    the level is the highest one that some set of capped sources implies."""
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row for each source
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = sources.withColumn("number", place).withColumn("weight", F.element_at(weights, (F.col("number") - 1) % len(WEIGHTS) + 1))
    sources = sources.withColumn("most", F.col("source_size") * float(MOST_USES))
    capped = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    open_words = F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("most").over(capped), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(capped), F.lit(0))
    level = F.max("level").over(everything)
    return sources.withColumn("level", open_words / open_weight).select(
        "source", "source_size", "number", F.least("most", F.col("weight") * level).alias("target"))


def _permuted(slot: Column, blocks: Column, number: Column) -> Column:
    """Index of a slot's block: an affine permutation of 0 to ``blocks`` - 1 for
    each source and each pass through it. The factor is a prime that does not
    divide the number of blocks."""
    factor = F.when(blocks % 99999989 == 0, 100000007).otherwise(99999989)
    shift = F.pmod(F.xxhash64(number, F.floor(slot / blocks)), blocks)
    return F.pmod((slot % blocks) * factor + shift, blocks)


def draw(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         shards: int = SHARDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix as three tables: ``texts`` ``(doc, size, number, source_size,
    target, start)``, with a text's words and where they start in its source's
    stream; ``slots`` ``(shard, number, slot, block)``; and ``uses`` ``(doc,
    first, words, times)``, the stretches of each text that the mix takes at
    least once. ``number`` stands for the source."""
    work = WorkDir(docs.sparkSession, "mix")
    rows = work.store("sizes", docs.select(
        F.col(id_col).alias("doc"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("size")))
    targets = work.store("targets", _targets(rows))
    stretches = max(1, math.ceil(rows.count() / STRETCH))
    same = F.col("source").eqNullSafe(F.col("of"))
    texts = rows.join(targets.withColumnRenamed("source", "of"), same).drop("source", "of")
    texts = texts.withColumn("stretch", F.pmod(F.xxhash64("doc"), F.lit(stretches)))
    before = (Window.partitionBy("number", "stretch").orderBy(F.xxhash64("doc", F.lit(1)), "doc", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    texts = work.store("places", texts.withColumn("inner", F.coalesce(F.sum("size").over(before), F.lit(0))))
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = texts.groupBy("number", "stretch").agg(F.sum("size").alias("words")).select(
        "number", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    texts = texts.join(offsets, ["number", "stretch"]).select(
        "doc", "size", "number", "source_size", "target", (F.col("inner") + F.col("offset")).alias("start"))

    wanted = targets.select("number", F.ceil(F.col("source_size") / BLOCK_WORDS).alias("blocks"),
                            F.round(F.col("target") / BLOCK_WORDS).cast("long").alias("n")).where("n > 0")
    chunks = wanted.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / CHUNK))))
    last = F.least(F.col("n"), (F.col("chunk") + 1) * CHUNK) - 1
    # A given number of partitions keeps the small chunks from being merged into one task before they grow.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(tasks, "number", "chunk").withColumn("slot", F.explode(F.sequence(F.col("chunk") * CHUNK, last)))
    slots = slots.select(F.pmod(F.xxhash64("number", "slot", F.lit(7)), F.lit(shards)).cast("int").alias("shard"), "number", "slot",
                         _permuted(F.col("slot"), F.col("blocks"), F.col("number")).alias("block"))

    used = slots.groupBy("number", "block").agg(F.count(F.lit(1)).alias("times"))
    end = F.col("start") + F.col("size")
    cut = texts.where("size > 0").select("doc", "number", "start", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"))
    low = F.greatest("start", F.col("block") * BLOCK_WORDS)
    high = F.least("end", (F.col("block") + 1) * BLOCK_WORDS)
    uses = cut.join(used.hint("merge"), ["number", "block"]).select(
        "doc", (low - F.col("start")).alias("first"), (high - low).alias("words"), "times")
    return texts, slots, uses


def mix_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with the text that the mix takes of each row: its blocks in
    their order, then, after a line feed, those it takes a second time. Rows of
    which it takes nothing go. A text taken whole once stays as it is. Ids are
    unique."""
    _, _, uses = draw(docs, id_col, text_col, source_col)
    taken = uses.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "words", "times"))).alias("taken"))
    # The caller's columns travel in one struct, so their names cannot meet those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc")).join(taken.hint("merge"), "doc")
    # Cut after the join, which would otherwise move every text twice.
    rows = rows.withColumn("words", F.regexp_extract_all(F.col("row")[text_col], F.lit(_WORD + r"[ \t-\r]*+"), F.lit(0)))

    def part(times: int) -> Column:
        chosen = F.filter("taken", lambda b: b["times"] >= times)
        length = F.aggregate(chosen, F.lit(0).cast("long"), lambda n, b: n + b["words"])
        text = F.array_join(F.flatten(F.transform(
            chosen, lambda b: F.slice("words", (b["first"] + 1).cast("int"), b["words"].cast("int")))), "")
        return F.when(length == F.size("words"), F.col("row")[text_col]).when(length > 0, text)
    mixed = F.concat_ws("\n", *[part(i + 1) for i in range(MOST_USES)])
    return rows.select(*[(mixed if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes.

    A null text has no words, and no document is taken more than twice."""
    texts, _, uses = draw(read_table(spark, folder, "documents"))
    taken = uses.groupBy("doc").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return texts.join(taken.hint("merge"), "doc", "left").select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
