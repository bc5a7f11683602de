"""Keeping the current-records table and a prefix index up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jacquard.functions.similarity import jaccard, set_overlap
from jacquard.functions.text import distinct_tokens
from jacquard.operators.merge import CurrentRecords, PrefixPostings, TextCorpusIndex, UpdatableIndex
from jacquard.operators.search import prepare_requests
from jacquard.operators.snapshots import IndexSnapshots
from jacquard.plans.common import HOME_PAGE_KINDS, output_dir, persist
from jacquard.sources.records import RECORD_COLUMNS, corpus, read_numbered_lines
from jacquard.sources.tables import read_table

CURRENT_COLUMNS = ("rec_id", "rec_key", "kind", "venue", "year", "title", "authors", "modified_at")


def load_current_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge all record deliveries into the current-records table (newest
    modified_at wins; null or blank titles go to quarantine) and return its
    valid rows. Rerunning the merge leaves the table unchanged."""
    table = CurrentRecords(spark, output_dir(spark, "current-records", out))
    table.merge(read_table(spark, folder, "bib_records"))
    return table.valid().select(*CURRENT_COLUMNS)


def default_cutoff(deliveries: DataFrame):
    """The median delivery time, as a split point between an initial load
    and later deliveries."""
    return deliveries.agg(F.percentile_approx(F.col("delivered_at").cast("double"), 0.5).alias("c")) \
        .select(F.col("c").cast("timestamp")).first()[0]


def incremental_index_update(spark: SparkSession, folder: str, cutoff=None,
                             out: str | None = None) -> DataFrame:
    """Build a prefix index (τ 0.6) from deliveries before ``cutoff``, then
    merge every later delivery into it without a rebuild: superseded
    titles' postings stop counting and new ones are added. Returns the final
    postings, equal to a full rebuild."""
    deliveries = read_table(spark, folder, "bib_records").select(*RECORD_COLUMNS)
    cutoff = cutoff if cutoff is not None else default_cutoff(deliveries)
    path = output_dir(spark, "incremental-index", out)
    records = CurrentRecords(spark, f"{path}/records")
    index = PrefixPostings(spark, f"{path}/postings")
    early = F.coalesce(F.col("delivered_at") < F.lit(cutoff), F.lit(False))
    records.merge(deliveries.where(early), before_commit=index.apply)
    records.merge(deliveries.where(~early), before_commit=index.apply)
    return index.postings()


def search_updated_index(spark: SparkSession, folder: str, cutoff: str = "2025-01-01 00:00:00+00:00",
                         out: str | None = None) -> DataFrame:
    """What later deliveries change for those who search: ``(request_id, rec_id,
    sim_before, sim_after)``, a null where the pair does not match.

    A prefix index (τ 0.6, without home pages) is saved from the deliveries
    before ``cutoff`` and searched, then updated with the others, opened again
    and searched again. Requests with τ outside [0.6, 1] go to
    ``{out}/rejected`` with a reason."""
    path = output_dir(spark, "updated-index", out)
    deliveries = read_table(spark, folder, "bib_records").select(*RECORD_COLUMNS)
    early = F.coalesce(F.col("delivered_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    requests = persist(prepare_requests(read_table(spark, folder, "search_requests")), f"{path}/requests")
    index = UpdatableIndex(spark, f"{path}/index", tau=0.6, without_kinds=HOME_PAGE_KINDS)
    requests.where(~F.col("tau_ok") | (F.col("tau") < index.tau)).select(
        "request_id", "tau", F.lit(f"tau outside [{index.tau}, 1]").alias("reason")).write.parquet(f"{path}/rejected")
    index.update(deliveries.where(early))
    before = persist(index.search(requests), f"{path}/before").withColumnRenamed("similarity", "sim_before")
    index.update(deliveries.where(~early))
    after = persist(UpdatableIndex(spark, f"{path}/index").search(requests), f"{path}/after")
    return before.join(after.withColumnRenamed("similarity", "sim_after"), ["request_id", "rec_id"], "full")


def update_text_corpus(spark: SparkSession, old_path: str, new_path: str, out: str | None = None) -> DataFrame:
    """Save a token index of the text files at ``old_path``, then bring it in step
    with the edition at ``new_path`` without a rebuild: ``(line_id, text, copy,
    state)`` for the lines of either edition. Equal lines are numbered by ``copy``
    from 1, so of 3 equal lines that become 5, 3 are kept and 2 added. The order of
    lines means nothing. With ``out``, the index stays there."""
    index = TextCorpusIndex(spark, output_dir(spark, "text-corpus-index", out))
    index.update(read_numbered_lines(spark, old_path))
    lines = index.update(read_numbered_lines(spark, new_path))
    return lines.select(F.col("rec_id").alias("line_id"), "text", F.col("copy").cast("int").alias("copy"), "state")


def index_snapshots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish a snapshot of the prefix index (τ 0.6, all kinds) for each calendar year
    (UTC) of deliveries, of all records delivered up to its end, and list what each
    changes: ``(snapshot_year, sig, rec_id, change)``. With ``out``, snapshots that are
    there already stay as they are, and only later years are added."""
    deliveries = read_table(spark, folder, "bib_records").select("rec_id", "kind", "title", "modified_at", "delivered_at")
    day = F.floor(F.col("delivered_at").cast("long") / 86_400).cast("int")
    dated = deliveries.withColumn("year", F.year(F.date_add(F.lit("1970-01-01").cast("date"), day)))
    snapshots = IndexSnapshots(spark, output_dir(spark, "index-snapshots", out))
    for (year,) in dated.select("year").distinct().orderBy("year").collect():
        snapshots.publish(str(year), corpus(dated.where(F.col("year") <= year)).select("rec_id", "text"))
    return snapshots.changes().withColumn("snapshot", F.col("snapshot").cast("int")).withColumnRenamed("snapshot", "snapshot_year")


def title_version_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """How much each re-delivered record's title changed between consecutive
    distinct versions (ordered by modified_at, delivered_at, then title with
    null first): token overlap, union and Jaccard, per changed step."""
    rows = read_table(spark, folder, "bib_records").select(*RECORD_COLUMNS).distinct()
    order = [F.col("modified_at"), F.col("delivered_at"), F.col("title").asc_nulls_first(),
             F.col("rec_key"), F.col("kind"), F.col("venue"), F.col("year"), F.col("authors")]
    w = Window.partitionBy("rec_id").orderBy(*order)
    seq = rows.select(
        "rec_id", "modified_at", "title",
        F.row_number().over(w).alias("seq"),
        F.lag("title").over(w).alias("prev_title"),
        F.lag("modified_at").over(w).alias("from_at"),
    ).where(F.col("seq") > 1)
    changed = seq.where(~F.col("title").eqNullSafe(F.col("prev_title")))
    a = F.coalesce(distinct_tokens("prev_title"), F.array().cast("array<string>"))
    b = F.coalesce(distinct_tokens("title"), F.array().cast("array<string>"))
    scored = changed.select(
        "rec_id", F.col("seq").cast("int"), "from_at", F.col("modified_at").alias("to_at"),
        set_overlap(a, b).cast("int").alias("overlap"),
        F.size(F.array_union(a, b)).cast("int").alias("union_size"),
    )
    return scored.withColumn(
        "similarity", F.when(F.col("union_size") > 0, F.col("overlap") / F.col("union_size")).cast("double")
    )
