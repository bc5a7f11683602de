"""From raw documents to packed training sequences.

``run`` sends the ``documents`` table of a folder through ``STAGES``. Each stage
gets all that the one before it kept, as a Parquet table in the shared work
folder, so a lost executor costs part of one stage. All stages but the last return
the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.llm import jaccard_join, language, mixing, packing, personal_data
from jacquard.llm.tokens import tokenizer_file
from jacquard.sources.tables import WorkDir, read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found in the text. Documents without letters
    go. Where no document has a language to learn from, ``lang`` stays as it is."""
    model = language.fit(docs)
    if not model.languages:
        return docs.where(language.has_letters(F.col("text")))
    # Only texts without letters score 0; "und" may also be a label that was learnt.
    found = language.identify(docs, model).where("score > 0")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies
    (five-word shingles, similarity 0.8 or more)."""
    copies = jaccard_join.near_copies(docs, width=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the name of its kind in place of all personal data found."""
    return _measured(personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep of each document the words that the mix of the sources takes, those
    taken twice repeated at the end."""
    return _measured(mixing.mix_texts(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns what the last one does."""
    work, docs = WorkDir(spark, "pipeline"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.store(name.replace(" ", "-"), stage(spark, docs, folder))
    return docs
