"""Access to a folder of Parquet tables and to a shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables under it, so it must be a
    folder every executor can reach (HDFS, S3, a shared mount). Where it is
    unset, a session on a single machine gets a temporary folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and re.match(r"local(\[|$)", spark.sparkContext.master):
        base = tempfile.mkdtemp(prefix="jacquard-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/jacquard/{label}-{uuid.uuid4().hex[:16]}"


class WorkDir:
    """A new folder for a job's intermediate tables, under the shared
    checkpoint folder. ``remove`` deletes it, and nothing but it, once no
    DataFrame reads from it any more."""

    def __init__(self, spark: SparkSession, label: str, parent: WorkDir | None = None):
        self.spark = spark
        self.path = f"{parent.path}/{label}-{uuid.uuid4().hex[:8]}" if parent else new_work_dir(spark, label)

    def child(self, label: str) -> WorkDir:
        return WorkDir(self.spark, label, self)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under ``name`` and read it back, which cuts its lineage."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def remove(self) -> None:
        jvm = self.spark._jvm
        where = jvm.org.apache.hadoop.fs.Path(self.path)
        where.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)
