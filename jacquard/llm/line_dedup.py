"""Removing lines that several documents share, such as menus, notices and licences.

Texts are split into lines, and each line's normalised form into a hash. Hashes
held by enough different documents mark their lines; only the first document that
holds such a line keeps it. What is left is put together again by position.

Lines travel as hashes only. A line that a large part of all documents hold is
counted before it is shuffled, and its few hashes are broadcast, so that it never
meets in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.sources.tables import WorkDir, read_table

#: Documents that must hold a line before it is dropped, and its least length in code points.
DOCUMENTS, LENGTH = 2, 10
#: A line is frequent if this part of all lines are copies of it; so many lines at most are frequent.
FREQUENT = 5_000
WHITE_SPACE = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column, length: int) -> Column:
    """For each line of a text ``(line, a, b)``: its number and two hashes of its
    normalised form, without lines shorter than ``length``."""
    folded = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())
    trimmed = F.transform(_lines(folded), lambda x, i: F.struct(i.alias("line"), F.btrim(x, F.lit(WHITE_SPACE)).alias("key")))
    long = F.filter(trimmed, lambda x: F.char_length(x["key"]) >= length)
    return F.transform(long, lambda x: F.struct(
        x["line"].alias("line"), F.xxhash64(x["key"]).alias("a"), F.xxhash64(F.lit(1), x["key"]).alias("b")))


def repeated_lines(docs: DataFrame, documents: int = DOCUMENTS, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text", work: WorkDir | None = None) -> DataFrame:
    """``(id, text_hash, lines)``: for each document with lines to drop, their
    numbers from 0.

    A line goes where at least ``documents`` documents hold it and this is not the
    one with the smallest id. Lines are equal if they are without white space at
    both ends and with A-Z as a-z. Rows that share an id are documents of their own
    (equal ones count once), and neither comes before the other. Rows without an id
    count as holders, but keep their lines."""
    work = work or WorkDir(docs.sparkSession, "lines")
    keys = docs.select(F.col(id_col).alias("doc"), _text_hash(text_col), F.inline(_keys(F.col(text_col), length)))
    held = work.store("held", keys.groupBy("a", "b", "doc", "text_hash").agg(F.collect_set("line").alias("lines")))
    shared = work.store("shared", held.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first"))
                        .where(F.col("n") >= documents))
    frequent = F.col("n") > F.lit(held.count() / FREQUENT)
    few, others = F.broadcast(shared.where(frequent)), shared.where(~frequent)
    dropped = held.join(few, ["a", "b"]).unionByName(held.join(few, ["a", "b"], "left_anti").join(others, ["a", "b"]))
    return dropped.where("doc > first").groupBy(F.col("doc").alias(id_col), "text_hash").agg(
        F.flatten(F.collect_list("lines")).alias("lines"))


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col)).alias("text_hash")


def drop_repeated_lines(docs: DataFrame, documents: int = DOCUMENTS, length: int = LENGTH, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``(id, text, n_lines, n_dropped)``: every document without the lines that
    ``repeated_lines`` finds.

    Lines end at ``\\n`` only. A null or empty text is one empty line and stays
    empty; so does a text that loses all lines. Other columns are ignored; an empty
    table gives an empty result."""
    work = WorkDir(docs.sparkSession, "lines")
    gone = repeated_lines(docs, documents, length, id_col, text_col, work).withColumnRenamed(id_col, "doc")
    texts = docs.select(F.col(id_col).alias("doc"), _text_hash(text_col), F.coalesce(F.col(text_col), F.lit("")).alias("whole"))
    # The numbers that stay come from a set difference, so that long texts take linear time.
    rest = F.transform(F.array(_lines(F.col("whole"))), lambda own: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("lines")), lambda i: own[i]), "\n"))[0]
    return texts.join(gone, ["doc", "text_hash"], "left").select(
        F.col("doc").alias(id_col), F.when(F.col("lines").isNull(), F.col("whole")).otherwise(rest).alias("text"),
        (F.regexp_count("whole", F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all documents without the lines that an earlier one holds."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
