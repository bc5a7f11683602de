"""Stages from documents to training sequences, on small tables made up here."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_documents_without_any_known_language_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "Ünï", None), (3, "12 .. 34", None), (4, None, None), (5, "", None)], SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(1, "some words", None), (2, "Ünï", None)]


def test_only_texts_without_letters_go(spark):
    docs = spark.createDataFrame([(1, "some words", "und"), (2, "more words", None), (3, "12 .. 34", "und"), (4, None, "und")], SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(1, "some words", "und"), (2, "more words", "und")]
