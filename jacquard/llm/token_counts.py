"""Token counts of a text's sections, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the text has, since tokens
may cross from one section to the next. Here every text is encoded once. The
tokens of a byte-level model cover the text without gaps, so their lengths give
their spans, which are then joined to the sections' spans. A token that crosses
a boundary goes to one section by a stated rule, and the counts of a text's
sections always add up to its tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.llm.tokens import encoder, tokenizer_file
from jacquard.llm.wordhash import text_slices
from jacquard.sources.tables import read_table

#: Which section gets a token that lies in several: the first or last of them,
#: or the one that holds most of its bytes (the earlier one of equals).
RULES = ("first", "last", "most")


def _token_bytes(tokenizer) -> np.ndarray:
    """Bytes that each id stands for; a byte-level model writes one character for each byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        lengths[number] = len(token)
    return lengths


def attribute(ends: np.ndarray, begins: np.ndarray, rule: str) -> np.ndarray:
    """For tokens that end at ``ends`` and cover a text without gaps, the index
    of the section each one goes to; sections begin at ``begins``."""
    starts = np.concatenate(([0], ends[:-1]))
    first = np.searchsorted(begins, starts, "right") - 1
    last = np.searchsorted(begins, ends - 1, "right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    best, limit = first.copy(), np.append(begins, ends[-1] if len(ends) else 0)
    held = np.minimum(ends, limit[first + 1]) - starts
    for ahead in range(1, int((last - first).max(initial=0)) + 1):
        other = np.minimum(first + ahead, last)
        size = np.minimum(ends, limit[other + 1]) - limit[other]
        more = (first + ahead <= last) & (size > held)
        best, held = np.where(more, other, best), np.where(more, size, held)
    return best


def _sections(path: str, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path, True)
        sizes = _token_bytes(coder.tokenizer)
        for batch in batches:
            texts = batch.column("text")
            for row, data, offsets in text_slices(texts):
                n = len(offsets) - 1
                ids, parts = coder.encode(texts.slice(row, n).to_pylist())
                ends = np.cumsum(sizes[ids])
                # Sections begin at each text's start and after each line feed inside it.
                breaks = np.flatnonzero(data == 10) + 1
                begins = np.union1d(offsets[:-1], breaks[breaks < len(data)])
                own = np.bincount(attribute(ends, begins, rule), minlength=len(begins)) if len(ids) else np.zeros(len(begins), int)
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                limit = np.append(begins, len(data))
                text = np.searchsorted(offsets, begins, "right") - 1
                empty = np.flatnonzero(offsets[:-1] == offsets[1:])
                filled = np.flatnonzero(limit[1:] > limit[:-1])
                text = np.concatenate((text[filled], empty))
                begin = np.concatenate((begins[filled], offsets[empty]))
                end = np.concatenate((limit[1:][filled], offsets[empty]))
                count = np.concatenate((own[filled], np.zeros(len(empty), int)))
                order = np.argsort(text, kind="stable")
                text, begin, end, count = text[order], begin[order], end[order], count[order]
                number = np.arange(len(text)) - np.searchsorted(text, text)
                base = points[offsets[text]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(row, n).take(pa.array(text)), pa.array(number),
                     pa.array(points[begin] - base), pa.array(points[end] - base), pa.array(count),
                     pa.array(np.diff(parts)[text])],
                    ["doc", "section", "start", "end", "n_tokens", "text_tokens"])
    return run


def section_tokens(docs: DataFrame, tokenizer: str, rule: str = "first", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokens of every line of every text: ``(id, section, start, end, n_tokens,
    text_tokens)`` with lines numbered from 0, their spans in code points (the
    line feed belongs to the line it ends) and the tokens of the whole text.

    ``tokenizer`` is the file of a byte-level model without a prefix space.
    Null and empty texts have one empty section without tokens. Rows that share
    an id are counted each for itself; other columns are ignored."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_sections(tokenizer, rule), "doc long, section long, start long, end long, n_tokens long, "
                                                       "text_tokens long").withColumnRenamed("doc", id_col)


def section_tokens_of_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every line of all documents; a token that crosses a line's
    end counts for the line it starts in."""
    return section_tokens(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
