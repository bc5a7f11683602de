"""Language identification with error-correcting output codes.

Each language has a codeword, chosen so that codewords differ in many bits. For
each bit, a logistic classifier over byte n-grams learns to tell the languages
that have a 1 there from the others. A text gets the language whose codeword is
nearest to the predicted bits, each bit weighted by how reliable its classifier
was; a few wrong bits still lead to the right codeword. Two codewords nearly
equally near mark the text as ambiguous.

Classifiers are fitted on at most ``SAMPLE`` different labelled texts, shared evenly
among the languages; prediction reads every text whole."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jacquard.llm.wordhash import text_slices
from jacquard.operators.ranking import top_k
from jacquard.sources.tables import read_table

#: Different labelled texts that the classifiers are fitted on, at most.
SAMPLE = 2_000
#: Weights of a classifier; n-grams share them by hash.
FEATURES = 1 << 13
#: Values of the hash that orders texts for the sample.
PLACES = 1 << 40
#: Texts of the sample that a step reads at a time.
PART = 250
STEPS, LEARNING_RATE, DECAY = 150, 2.0, 1e-4
#: Scores below this mark a text as ambiguous.
CLEAR = 0.6
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
# One value for all ASCII characters that are not letters; A-Z count as a-z.
_FOLD = np.where(np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)), np.arange(256) + 32, np.arange(256))
_FOLD = np.where((np.arange(256) < 128) & ~np.isin(_FOLD, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)), 32, _FOLD).astype(np.uint32)


def _grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the feature of the n-gram that begins at each byte."""
    folded = np.append(_FOLD[data], np.full(2, 32, np.uint32))
    n = len(data)
    two = folded[:n] * np.uint32(0x9E3779B1) + folded[1:n + 1] * np.uint32(0x85EBCA6B)
    for x in (two, (two ^ (two >> np.uint32(13))) * np.uint32(0xC2B2AE35) + folded[2:n + 2] * np.uint32(0x27D4EB2F)):
        yield (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(19)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            rows = []
            for a, b in zip(offsets[:-1], offsets[1:]):
                counts = sum(np.bincount(g, minlength=FEATURES) for g in _grams(data[a:b]))
                rows.append((counts / max(counts.sum(), 1)).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(row, len(rows)), pa.array(rows, pa.binary())],
                                             ["lang", "profile"])


def codewords(n: int) -> np.ndarray:
    """A row of 0 and 1 for each of ``n`` languages: every way to divide up to
    five languages in two, random balanced columns for more."""
    if n <= 5:
        columns = [c for c in itertools.product((0, 1), repeat=n) if c[:1] == (1,) and 0 in c]
        return np.array(columns, int).reshape(len(columns), n).T
    draw, best = np.random.default_rng(n), None
    for _ in range(200):
        code = np.argsort(draw.random((int(8 * np.log2(n)), n)), axis=1).T % 2
        apart = min(np.count_nonzero(a != b) for a, b in itertools.combinations(code, 2))
        if best is None or apart > best[0]:
            best = apart, code
    return best[1]


@dataclass
class LanguageModel:
    """Languages in order, their codewords, a classifier for each bit and its reliability."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language and its score from the margins of all bits."""
        loss = np.logaddexp(0, -margins[:, None, :] * (2 * self.code - 1)) @ self.reliability
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / likely.sum(axis=1)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from up to ``SAMPLE`` texts with a language, those of each language
    with the lowest hashes. Copies count once, so that texts copied often neither
    fill the sample nor keep others out of it."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("hash"))
    rows = rows.where("lang is not null and text is not null").withColumn("place", F.pmod("hash", F.lit(PLACES)))
    counts = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.count_distinct("hash").alias("texts")).collect()}
    languages = sorted(counts)
    each = max(1, SAMPLE // max(len(languages), 1))
    if languages:
        # Only the lowest places can be in the sample; four times as many as needed leave room for chance.
        limits = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(PLACES, 4 * each * PLACES // counts[lang] + 1))])
        rows = rows.where(F.col("place") < limits[F.col("lang")])
    rows = rows.dropDuplicates(["lang", "hash"])
    sample = top_k(rows, ["lang"], [F.col("place"), F.col("text")], each).select("lang", "text")
    sample = sample.mapInArrow(_profiles, "lang string, profile binary").toArrow() if languages else None
    code = codewords(len(languages))
    bits = code.shape[1]
    weights, bias, reliability = np.zeros((FEATURES, bits), np.float32), np.zeros(bits, np.float32), np.ones(bits)
    if bits:
        # The sample is the largest thing the driver holds: one copy of it, in half precision
        # and changed in place. Steps read it in parts.
        order = np.argsort(sample.column("lang").to_numpy().astype(str), kind="stable")
        own = np.searchsorted(languages, sample.column("lang").to_numpy().astype(str)[order])
        x = np.empty((len(order), FEATURES), np.float16)
        for i, row in enumerate(order):
            x[i] = np.frombuffer(sample.column("profile")[int(row)].as_py(), np.float16)
        del sample
        parts = [x[i:i + PART] for i in range(0, len(x), PART)]
        centre = x.mean(axis=0, dtype=np.float32)
        spread = np.sqrt(sum(np.square(p - centre).sum(axis=0) for p in parts) / len(x)) + np.float32(1e-5)
        for p in parts:
            p[:] = (p - centre) / (spread * np.float32(np.sqrt(FEATURES)))
        target = code[own].astype(np.float32)
        share = 1 / np.maximum(np.bincount(own, minlength=len(languages)), 1)[own][:, None] / len(languages)
        for _ in range(STEPS):
            slope, shift = DECAY * weights, np.zeros_like(bias)
            for i, p in enumerate(parts):
                own, p = slice(i * PART, i * PART + len(p)), p.astype(np.float32)
                error = (1 / (1 + np.exp(-(p @ weights + bias))) - target[own]) * share[own]
                slope += p.T @ error
                shift += error.sum(axis=0)
            weights -= LEARNING_RATE * 4 * slope
            bias -= LEARNING_RATE * shift
        margins = np.concatenate([p.astype(np.float32) @ weights + bias for p in parts])
        right = ((margins > 0) == (target > 0.5)).mean(axis=0)
        reliability = np.log(np.clip(right, 0.55, 0.999) / (1 - np.clip(right, 0.55, 0.999)))
        reliability /= reliability.mean()
        weights = weights / spread[:, None] / np.float32(np.sqrt(FEATURES))
        bias = bias - centre @ weights
    return LanguageModel(languages, code, weights.astype(np.float32), bias, reliability)


def _predictions(model: LanguageModel, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            texts = batch.column(text_col)
            for row, data, offsets in text_slices(texts, 1 << 18):
                n = len(offsets) - 1
                filled = np.flatnonzero(offsets[1:] > offsets[:-1])
                margins = np.zeros((n, len(model.bias)), np.float32)
                if len(filled) and len(model.bias):
                    for grams in _grams(data):
                        margins[filled] += np.add.reduceat(model.weights[grams], offsets[:-1][filled], axis=0)
                margins = margins / np.maximum(2 * np.diff(offsets), 1)[:, None] + model.bias
                known = np.array([bool(t and _LETTER.search(t)) for t in texts.slice(row, n).to_pylist()])
                best, score = model.decode(margins) if model.languages else (np.full(n, -1), np.zeros(n))
                known &= bool(model.languages)
                score = np.where(known, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(row, n).columns, pa.array(names[np.where(known, best, -1)], pa.string()),
                     pa.array(score), pa.array(score < CLEAR)],
                    [*batch.schema.names, "lang_pred", "score", "ambiguous"])
    return run


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``; columns of
    these names are replaced. Texts that are null or have no letters, and all
    texts where nothing was learnt, get ``und`` with score 0."""
    docs = docs.drop("lang_pred", "score", "ambiguous")
    schema = StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return docs.mapInArrow(_predictions(model, text_col), schema)


def has_letters(text: Column) -> Column:
    """Whether ``identify`` can find a language in a text: it has a letter. Null
    texts have none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents that training leaves out."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
