"""Versions of a saved index, each complete and searchable by itself.

A table that takes updates by appending grows with every delivery. A snapshot is the
compact form of what counts at one time: a whole index in a folder of its own. It is
published by a single small file that names the folder, written when the index is
complete. So readers see whole snapshots only, an interrupted run leaves the earlier
ones as they were, and publishing a name again changes nothing. One run at a time may
publish; folders that an interrupted run left behind are never read."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from jacquard.operators.index import Index, build_index, read_index, write_index


class IndexSnapshots:
    """Snapshots of a prefix index at τ kept at ``path``, by name."""

    def __init__(self, spark: SparkSession, path: str, tau: float = 0.6, order: str = "lexicographic"):
        self.spark, self.path, self.tau, self.order = spark, path.rstrip("/"), tau, order

    def _published(self) -> dict[str, str]:
        try:
            rows = self.spark.read.text(f"{self.path}/published").collect()  # one short row for each snapshot
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["name"]: r["folder"] for r in (json.loads(row[0]) for row in rows)}

    def names(self) -> list[str]:
        """Published snapshots in order of their names."""
        return sorted(self._published())

    def publish(self, name: str, corpus: DataFrame) -> None:
        """Save the index of ``corpus(rec_id, text)`` as the snapshot ``name``, unless there is one."""
        if name in self._published():
            return
        folder = f"index-{uuid.uuid4().hex[:16]}"
        write_index(build_index(corpus, "prefix", self.tau, order=self.order), f"{self.path}/{folder}")
        entry = json.dumps({"name": name, "folder": folder})
        self.spark.createDataFrame([(entry,)], "entry string").coalesce(1).write.mode("append").text(f"{self.path}/published")

    def read(self, name: str) -> Index:
        """Open a snapshot with the settings that it was saved with."""
        return read_index(self.spark, f"{self.path}/{self._published()[name]}")

    def changes(self) -> DataFrame:
        """``(snapshot, sig, rec_id, change)``: the postings that each snapshot has and
        the one before it has not (``added``), or the other way round (``removed``)."""
        names, found = self.names(), None
        for number, name in enumerate(names):
            own = self.read(name).postings.select("sig", "rec_id", F.lit(number).alias("number"))
            found = own if found is None else found.unionByName(own)
        if found is None:
            return self.spark.createDataFrame([], "snapshot string, sig string, rec_id long, change string")
        held = found.groupBy("sig", "rec_id").agg(F.collect_set("number").alias("held"))
        after = F.transform("held", lambda n: n + 1)
        # A posting of the last snapshot is not removed after it.
        gone = F.filter(F.array_except(after, "held"), lambda n: n < len(names))
        both = F.concat(_marked(F.array_except("held", after), "added"), _marked(gone, "removed"))
        name = F.array(*map(F.lit, names))[F.col("number")]
        return held.select("sig", "rec_id", F.inline(both)).select(name.alias("snapshot"), "sig", "rec_id", "change")


def _marked(numbers: Column, change: str) -> Column:
    return F.transform(numbers, lambda n: F.struct(n.alias("number"), F.lit(change).alias("change")))
