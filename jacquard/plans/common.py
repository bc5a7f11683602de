"""Shared steps of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.operators.records import tokenize_records
from jacquard.sources.records import corpus
from jacquard.sources.tables import new_work_dir, read_table

# Person home pages (kind ``www``), mostly titled "Home Page", are left out
# of similarity jobs.
HOME_PAGE_KINDS = ("www",)


def load_corpus(spark: SparkSession, folder: str, exclude_home_pages: bool = False) -> DataFrame:
    """``(rec_id, text, kind)``: the current title of every record."""
    excl = HOME_PAGE_KINDS if exclude_home_pages else ()
    return corpus(read_table(spark, folder, "bib_records"), excl)


def load_tokenized(spark: SparkSession, folder: str, exclude_home_pages: bool = False) -> DataFrame:
    """Current titles with ``words``, ``tokens``, ``n`` and ``n_words``."""
    return tokenize_records(load_corpus(spark, folder, exclude_home_pages))


def output_dir(spark: SparkSession, label: str, out: str | None = None) -> str:
    return out or new_work_dir(spark, label)


def persist(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, cutting the lineage (the folder is on
    the shared checkpoint storage, so it survives executor loss)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def nonempty(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("n") > 0)


def stored_tokenized(spark: SparkSession, folder: str, exclude_home_pages: bool = False) -> DataFrame:
    """The tokenized current corpus, written once under the shared checkpoint
    folder and read back, so a job that scans it several times (grouping,
    signatures, verification) tokenizes each title once and a lost executor
    recomputes from the stored table instead of the raw deliveries."""
    recs = load_tokenized(spark, folder, exclude_home_pages).drop("kind")
    return persist(recs, new_work_dir(spark, "corpus"))
