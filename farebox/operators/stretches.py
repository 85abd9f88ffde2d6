"""Ordered work per key that no single key can hold up.

A window over a key sorts and walks all of its rows in one task.  Here rows are
dealt by ranges of key and order instead, so a busy key lies in several
stretches.  Windows then run per key and stretch, and one row a stretch
carries over what the next ones need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_stretches(rows: DataFrame, key: str, order: Sequence[str], path: str) -> DataFrame:
    """Store ``rows`` at ``path`` in ranges of key and order; column ``stretch`` numbers the ranges in order."""
    rows.repartitionByRange(key, *order).withColumn("stretch", F.spark_partition_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def neighbours(stretches: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Each row of a key with the one after it: ``key``, and ``this`` and ``next``, structs of the ``order`` columns."""
    row = F.struct(*order)
    inside = stretches.select(key, row.alias("this"), F.lead(row).over(Window.partitionBy(key, "stretch").orderBy(*order)).alias("next"))
    ends = stretches.groupBy(key, "stretch").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    between = ends.select(key, F.col("last").alias("this"), F.lead("first").over(Window.partitionBy(key).orderBy("stretch")).alias("next"))
    return inside.unionByName(between).where("next IS NOT NULL")


def running(stretches: DataFrame, key: str, order: str, value: str, name: str, combine: Callable[[str], Column] = F.sum,
            own: bool = True) -> DataFrame:
    """Add column ``name``: ``value`` combined over the key's rows up to each one, which counts too unless ``own`` is false.

    ``combine`` is ``F.sum`` or ``F.max``; without rows to combine the result is
    null.  ``order`` must be unique within a key.
    """
    here = stretches.groupBy(key, "stretch").agg(combine(value).alias("_here"))
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = here.select(F.col(key).alias("_key"), F.col("stretch").alias("_stretch"), combine("_here").over(earlier).alias("_before"))
    up_to = Window.partitionBy(key, "stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    rows = stretches.withColumn("_so_far", combine(value).over(up_to)).join(
        before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("stretch") == F.col("_stretch")))
    both = F.greatest("_before", "_so_far") if combine is F.max else F.col("_before") + F.col("_so_far")
    return rows.select(*stretches.columns, F.coalesce(both, "_before", "_so_far").alias(name))
