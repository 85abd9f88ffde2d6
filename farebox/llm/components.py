"""Connected components of links between rows, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of ``links`` (columns ``a`` and ``b``).

    Each round links the larger neighbours of every node to its smallest one,
    then does the same with the smaller neighbours, until only stars are left.
    Rounds are written to the shared work folder, so plans stay short and lost
    executors cost one round at most.  Links from a node to itself count.
    """
    spark = links.sparkSession
    path = work_dir(spark, "components")

    def stored(edges: DataFrame, name: str) -> DataFrame:
        edges.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, turn = None, 0
    while (now := state(edges)) != before:
        before, turn = now, turn + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .union(edges.where("a = b")).distinct())
        larger = stored(larger, f"large-{turn}")
        lows = smallest(larger)
        smaller = larger.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows.toDF("a", "b"))
        edges = stored(smaller.distinct(), f"small-{turn}")
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
