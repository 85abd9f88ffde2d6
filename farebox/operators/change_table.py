"""A keyed table held as a base and change files, which readers merge.

A merge writes the rows that it adds, changes or removes, and nothing else.  For
each key the latest change counts; keys without one come from the base.
``compact`` makes a new base, after which reads skip the older files.  Nothing
is deleted, and a folder counts once its ``_SUCCESS`` marker exists.  One writer
at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from farebox.operators.relational import latest_row_per_key
from farebox.operators.storage import list_dir, path_exists

#: Doubles this close to each other, relative to the greater, are one value.
TOLERANCE = 1e-9


def _same_keys(keys: Sequence[str], left: str, right: str) -> Column:
    return reduce(and_, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def _same_values(schema: StructType, left: str, right: str) -> Column:
    """Whether two structs agree in every column; nulls are equal."""
    same = []
    for field in schema.fields:
        a, b = F.col(left)[field.name], F.col(right)[field.name]
        equal = a.eqNullSafe(b)
        if isinstance(field.dataType, DoubleType):
            equal = equal | F.coalesce(F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        same.append(equal)
    return reduce(and_, same)


class ChangeTable:
    """A table under ``root`` with one row per key; null is a key value like any other."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), list(keys), schema

    def _complete(self, kind: str) -> list[int]:
        numbers = [int(n.partition("=")[2]) for n in list_dir(self.spark, self.root) if n.startswith(f"{kind}=")]
        return sorted(n for n in numbers if path_exists(self.spark, f"{self.root}/{kind}={n}/_SUCCESS"))

    def _next(self) -> int:
        """A number that no folder has, not even an unfinished one."""
        return max([int(n.partition("=")[2]) for n in list_dir(self.spark, self.root) if "=" in n], default=0) + 1

    def read(self) -> DataFrame:
        """The current rows."""
        base = self._complete("base")
        changes = [n for n in self._complete("change") if not base or n > base[-1]]
        columns = self.schema.fieldNames()
        whole = (self.spark.read.schema(self.schema).parquet(f"{self.root}/base={base[-1]}") if base
                 else self.spark.createDataFrame([], self.schema))
        if not changes:
            return whole
        stored = StructType([*self.schema.fields, StructField("deleted", BooleanType()), StructField("change", LongType())])
        latest = latest_row_per_key(
            self.spark.read.schema(stored).option("basePath", self.root).parquet(*[f"{self.root}/change={n}" for n in changes]),
            self.keys, ["change"])
        untouched = whole.alias("whole").join(latest.select(*self.keys).alias("latest"), _same_keys(self.keys, "whole", "latest"), "left_anti")
        return untouched.select(*columns).unionByName(latest.where("NOT deleted").select(*columns))

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.root}/base={self._next()}")

    def compact(self) -> None:
        """Write the current rows as a new base."""
        self.replace(self.read())

    def apply(self, changes: DataFrame) -> DataFrame:
        """Store changes, one row per key; ``deleted`` removes the key.

        Returns the stored changes.  They may have further columns, which the
        table's rows lack.
        """
        path = f"{self.root}/change={self._next()}"
        changes.write.parquet(path)
        return self.spark.read.parquet(path)

    def upsert(self, batch: DataFrame, order: Sequence[str]) -> DataFrame:
        """Merge rows by key: the greatest ``order`` wins, whether it is stored or comes from the batch.

        Returns the rows that the merge stored.  Merging a batch again stores none.
        """
        latest = latest_row_per_key(batch.select(*self.schema.fieldNames()), self.keys, order)
        stored = self.read().select(*self.keys, F.struct(*order).alias("standing"))
        newer = F.col("standing").isNull() | (F.struct(*[F.col(f"batch.{c}") for c in order]) > F.col("standing"))
        winners = latest.alias("batch").join(stored.alias("stored"), _same_keys(self.keys, "batch", "stored"), "left").where(newer)
        return self.apply(winners.select("batch.*", F.lit(False).alias("deleted")))

    def bring_to(self, fresh: DataFrame, within: DataFrame | None = None) -> DataFrame:
        """Change the table into ``fresh``, storing only the rows that differ.

        With ``within``, a frame of distinct keys, all other keys stay as they are, and
        ``fresh`` holds rows of those keys only.  Returns one row per
        difference: the key columns, ``action`` (``insert``, ``update`` or
        ``delete``), and the rows ``before`` and ``after``.
        """
        columns = self.schema.fieldNames()
        stored = self.read()
        if within is not None:
            stored = stored.alias("stored").join(within.alias("within"), _same_keys(self.keys, "stored", "within"), "left_semi")
        old = stored.select(*self.keys, F.struct(*columns).alias("before")).alias("old")
        new = fresh.select(*self.keys, F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
                           .alias("after")).alias("new")
        action = (F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete")
                  .when(~_same_values(self.schema, "before", "after"), "update"))
        differing = (old.join(new, _same_keys(self.keys, "old", "new"), "full").select("before", "after", action.alias("action"))
                     .where("action IS NOT NULL"))
        row = F.coalesce("after", "before")
        changes = self.apply(differing.select(*[row[c].alias(c) for c in columns], F.col("after").isNull().alias("deleted"),
                                              "action", "before", "after"))
        return changes.select(*self.keys, "action", "before", "after")
