"""Record deliveries and the title corpus.

A record (``rec_id``) arrives several times. Its current version is the
row with the latest ``modified_at``, then the latest ``delivered_at``, then
the greatest title (a null title is lowest). Exact repeated rows collapse.
Late rows, delivered after a newer version, never win because delivery
time only breaks ties on ``modified_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jacquard.operators.ranking import number_within_groups

# Columns of a record delivery, in table order.
RECORD_COLUMNS = (
    "rec_id", "rec_key", "kind", "venue", "year", "title", "authors",
    "modified_at", "delivered_at",
)

# Columns that decide which version is current, most significant first.
VERSION_ORDER = ("modified_at", "delivered_at", "title")


def version_key(df: DataFrame, extra: tuple[str, ...] = ()) -> Column:
    """A struct that orders versions: greater means newer. Spark orders a
    null field below every value, which makes a null title lowest. Extra
    columns only break exact ties deterministically."""
    rest = [c for c in extra if c not in VERSION_ORDER]
    return F.struct(*[F.col(c) for c in VERSION_ORDER], *[F.col(c) for c in rest])


def current_versions(records: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per rec_id holding the chosen columns of its current version.

    A hash-partitioned aggregate on rec_id with map-side partial max, so
    exact repeats collapse before the shuffle and only the columns asked for
    travel."""
    cols = tuple(columns) if columns else tuple(c for c in RECORD_COLUMNS if c != "rec_id")
    carried = tuple(c for c in cols if c not in VERSION_ORDER)
    latest = F.max(version_key(records, carried)).alias("v")
    out = records.groupBy("rec_id").agg(latest)
    return out.select("rec_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def title_periods(records: DataFrame) -> DataFrame:
    """``(rec_id, title, kind, since, until)``: which title and kind every
    record had at which time, judged by the rows delivered until then. A period
    holds from ``since`` up to but without ``until``, which is null for the last.

    Rows of one delivery time are reduced to their newest version before they
    are put in order, and late rows with an older version open no period."""
    newest = records.groupBy("rec_id", "delivered_at").agg(F.max(version_key(records, ("kind",))).alias("version"))
    by_time = Window.partitionBy("rec_id").orderBy("delivered_at")
    states = newest.withColumn("version", F.max("version").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    states = states.select("rec_id", "delivered_at", F.struct("version.title", "version.kind").alias("state"))
    before = F.lag("state").over(by_time)
    changes = states.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("state"))).where("not same")
    return changes.select("rec_id", "state.title", "state.kind", F.col("delivered_at").alias("since"),
                          F.lead("delivered_at").over(by_time).alias("until"))


def corpus(records: DataFrame, exclude_kinds: tuple[str, ...] = ()) -> DataFrame:
    """The title corpus ``(rec_id, text, kind)``: current title per record,
    exactly as delivered, nulls included. Records whose current kind is in
    ``exclude_kinds`` (for example ``www`` home pages) are left out."""
    cur = current_versions(records, ("kind", "title"))
    if exclude_kinds:
        cur = cur.where(~F.col("kind").isin(*exclude_kinds))
    return cur.select("rec_id", F.col("title").alias("text"), "kind")


def read_numbered_lines(spark, path: str) -> DataFrame:
    """Lines of text files as ``(rec_id, text, copy)``, equal lines numbered from 1.

    Plain text carries no ids. A line's id is a 64-bit hash of its text and its
    number among equal lines, so it depends neither on the order of lines nor on how
    files are split, and identical lines stay separate records. Two of a billion
    different lines share an id with a chance of 3%."""
    lines = number_within_groups(spark.read.text(path), ["value"], [F.col("value")], "copy")
    return lines.select(F.xxhash64("value", "copy").alias("rec_id"), F.col("value").alias("text"), "copy")


def read_text_corpus(spark, path: str, partitions: int | None = None) -> DataFrame:
    """Read one record per line from text files into ``(rec_id, text)``, with the
    ids of :func:`read_numbered_lines`."""
    lines = read_numbered_lines(spark, path).select("rec_id", "text")
    if partitions:
        lines = lines.repartition(partitions, "rec_id")
    return lines
