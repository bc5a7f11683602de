"""jacquard: set-similarity search and joins over text, written for Spark.

Records are cleaned and tokenized into word sets; token, prefix and segment
signatures feed inverted indexes stored as bucketed Parquet tables; selection
and self-join jobs use filter-and-verify so only records that share a
signature are ever scored.

Subpackages:
    functions  column expressions (cleaning, tokens, thresholds, scores, markup)
    sources    readers and writers (corpus versions, XML dumps, text indexes, CSV)
    operators  table-level operators (signatures, indexes, joins, selection, top-k,
               connected components, MinHash)
    plans      named jobs that read a folder of tables and return a DataFrame
    streaming  Structured Streaming versions of the maintenance jobs
"""

__version__ = "0.1.0"
