"""Ranking within groups.

``top_k`` filters a ``row_number`` window to the first k rows; Spark plans
that as a partial window-group limit before the shuffle, so no group sends
more than k rows per map task however large it is.

``number_within_groups`` numbers every row of each group without sending a
whole group to one task: rows are sorted into range partitions on (group,
order) and stored with their place, and the row counts of each group in each
partition say where its numbers start there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jacquard.sources.tables import WorkDir


def top_k(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The best k rows of each group by ``order_cols``, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= int(k))


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                         out_col: str = "match_no", partitions: int | None = None,
                         start: int = 1) -> DataFrame:
    """Number the rows of each group ``start``, ``start + 1``, ... in
    ``order_cols`` order with no gaps, spreading a large group over several
    tasks. Null group values form a group of their own.

    ``order_cols`` must make the order total within a group. The sorted rows
    are stored once with their place, because a second evaluation of the range
    partitioning may cut the rows elsewhere; numbers and offsets both come
    from that table."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    placed = (df.repartitionByRange(parts, *keys, *order_cols).sortWithinPartitions(*keys, *order_cols)
              .withColumn("_place", F.monotonically_increasing_id()))
    placed = WorkDir(spark, "numbered").store("rows", placed)
    # The high bits of a place hold the partition, the low 33 bits the row in it.
    runs = placed.groupBy(*group_cols, F.shiftright("_place", 33).alias("_part")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)) - F.col("_first"))
    runs = runs.select(*[F.col(c).alias(f"_key_{i}") for i, c in enumerate(group_cols)],
                       F.col("_part").alias("_run"), "_off")
    same = F.shiftright("_place", 33) == F.col("_run")
    for i, c in enumerate(group_cols):
        same = same & F.col(c).eqNullSafe(F.col(f"_key_{i}"))
    return placed.join(runs, same).select(
        *[F.col(c) for c in df.columns], (F.col("_off") + F.col("_place") + F.lit(start)).cast("long").alias(out_col))
