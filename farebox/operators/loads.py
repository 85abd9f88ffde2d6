"""Load operators: insert-only merges, upserts, incremental reads, backfills.

Parquet has no MERGE, so each is expressed as joins and aggregations whose
result is appended or written as a new table version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.relational import latest_row_per_key


def insert_new(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target``.

    ``MERGE ... WHEN NOT MATCHED THEN INSERT`` as a left anti join: copies
    inside the batch are all kept; nothing in the target is touched.  Pass a
    partition column of the target among ``keys`` (e.g. the pickup date that a
    fingerprint implies) to let the scan of the target skip partitions.
    """
    return batch.join(target.select(*keys), list(keys), "left_anti")


#: Beyond this many separate runs of days, one range from the first to the last is used.
MOST_RANGES = 200


def day_ranges(batch: DataFrame, column: str) -> list[tuple]:
    """First and last day of each run of consecutive days in ``column``.

    Only the runs reach the Spark driver.  A month's file gives a few: the month
    itself and one for each stray date.
    """
    days = batch.select(F.to_date(column).alias("day")).where("day IS NOT NULL").distinct()
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    runs = days.withColumn("run", run).groupBy("run").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    found = sorted((r["first"], r["last"]) for r in runs.collect())
    return found if len(found) <= MOST_RANGES else [(found[0][0], found[-1][1])]


def on_days(target: DataFrame, ranges: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose date or time columns lie in one of the day ranges, or are null.

    The conditions are plain ranges, so a scan skips the partitions and row
    groups between them.
    """
    for c in columns:
        inside = F.col(c).isNull()
        kind = target.schema[c].dataType
        for first, last in ranges:
            after = F.lit(last + dt.timedelta(days=1)).cast(kind)
            inside |= (F.col(c) >= F.lit(first).cast(kind)) & (F.col(c) < after)
        target = target.where(inside)
    return target


def late_copies(df: DataFrame, key: str, source_col: str) -> DataFrame:
    """Keys that several sources hold (``_key``), each with the smallest of those sources (``_first``).

    Only keys and the numbers of their sources are shuffled.  The distinct
    sources, such as file names, pass through the Spark driver to be numbered
    in order, since numbers are aggregated by hash and texts only after a sort.
    """
    kind = df.schema[source_col].dataType.simpleString()
    sources = df.select(source_col).where(F.col(source_col).isNotNull()).distinct().sort(source_col).collect()
    numbered = df.sparkSession.range(1).select(
        F.posexplode(F.lit([s[0] for s in sources]).cast(f"array<{kind}>")).alias("_number", source_col))
    held = (df.select(F.col(key).alias("_key"), source_col).join(numbered, source_col)
            .groupBy("_key").agg(F.min("_number").alias("_number"), F.max("_number").alias("_last"))
            .where("_number < _last"))
    return held.join(numbered, "_number").select("_key", F.col(source_col).alias("_first"))


def earliest_source_rows(df: DataFrame, key: str, source_col: str, late: DataFrame | None = None) -> DataFrame:
    """Rows whose ``source_col`` is the smallest among rows sharing ``key``.

    Loading sources one at a time in ``source_col`` order with an insert-only
    merge keeps exactly these rows: every copy inside the earliest source,
    nothing from later ones.  Rows without key or source are left out.

    ``late`` is the result of :func:`late_copies` for ``df``.  Pass it stored:
    Spark then knows its size and, while it is small enough to broadcast,
    leaves the rows of ``df`` where they are.
    """
    if late is None:
        late = late_copies(df, key, source_col)
    again = (F.col(key) == F.col("_key")) & (F.col(source_col) > F.col("_first"))
    return df.where(F.col(key).isNotNull() & F.col(source_col).isNotNull()).join(late, again, "left_anti")


def upsert_latest(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """The table after merging ``batch`` into ``target`` on ``keys``.

    Per key, the row with the greatest ``order`` wins, whichever side it comes
    from; exact repeats count once, and merging the same batch again changes
    nothing.
    """
    return latest_row_per_key(target.unionByName(batch), keys, order)


def changed_since(df: DataFrame, cursor_col: str, cursor) -> DataFrame:
    """Rows whose ``cursor_col`` is at or after ``cursor`` (a row at it counts)."""
    return df.filter(F.col(cursor_col) >= F.lit(cursor))


def next_cursor(df: DataFrame, cursor_col: str):
    """The largest ``cursor_col`` value stored, the start of the next run."""
    return df.agg(F.max(cursor_col)).first()[0]
