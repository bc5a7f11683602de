"""Components of long chains and stars, and numbering of large groups."""

from pyspark.sql import functions as F

from jacquard.operators.components import connected_components
from jacquard.operators.ranking import number_within_groups


def labels(spark, pairs):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    return {r["node"]: r["label"] for r in connected_components(edges).collect()}


def test_long_path_with_smallest_ids_at_both_ends(spark):
    path = [0, *range(2, 1000), 1]
    assert labels(spark, list(zip(path, path[1:]))) == dict.fromkeys(path, 0)


def test_star_loop_repeats_and_nulls(spark):
    pairs = [(9, i) for i in range(3, 9)] + [(20, 21), (21, 20), (20, 21), (30, 30), (None, 4)]
    assert labels(spark, pairs) == {**dict.fromkeys(range(3, 10), 3), 20: 20, 21: 20}


def test_no_edges(spark):
    assert labels(spark, []) == {}


def test_numbers_of_large_groups_have_no_gaps_or_repeats(spark):
    rows = spark.range(400_000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("x"), F.concat(F.lit("m"), "id").alias("method"))
    rows = rows.withColumn("g", F.when(F.col("g") < 2, F.col("g")))
    out = number_within_groups(rows, ["g"], [F.col("x").asc()], partitions=7)
    got = out.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("match_no").alias("d"),
                               F.min("match_no").alias("lo"), F.max("match_no").alias("hi")).collect()
    assert len(got) == 3
    for r in got:
        assert r["n"] == r["d"] == r["hi"] and r["lo"] == 1
    order = [r["x"] for r in out.where("g = 1").orderBy("match_no").limit(1000).collect()]
    assert order == sorted(order)
