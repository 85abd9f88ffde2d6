"""Data-quality reports: null counts, duplicate keys and row reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_counts(df: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count``.

    A single aggregation pass counts every column; the one-row result is then
    unpivoted.  In float and double columns NaN also counts as missing.
    Empty text is a value, not a null.
    """
    aggs = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        missing = col.isNull()
        if nan_as_null and isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(col)
        aggs.append(F.count_if(missing).alias(field.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], wide.columns, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )


def duplicate_report(df: DataFrame, candidate_keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each candidate key, how many rows it would mark as duplicates.

    That is the sum over the key's groups of (rows - 1), nulls grouping
    together.  The input is aggregated once on the union of all key columns;
    each key's report is derived from that much smaller result.
    """
    all_cols: list[str] = []
    for cols in candidate_keys.values():
        for c in cols:
            if c not in all_cols:
                all_cols.append(c)
    finest = df.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_n"))
    reports = []
    for name, cols in candidate_keys.items():
        grouped = finest.groupBy(*cols).agg(F.sum("_n").alias("_n"))
        reports.append(
            grouped.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
            .select(F.lit(name).alias("candidate_key"), "duplicate_rows")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def reconcile_counts(source: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Per ``key`` value of the source: source rows, loaded rows and the gap.

    Both sides are counted per key before the (small) join.
    """
    src = source.groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    dst = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("loaded_rows"))
    joined = src.join(dst, key, "left")
    return joined.select(
        key,
        "source_rows",
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        (F.col("source_rows") - F.coalesce("loaded_rows", F.lit(0))).cast("bigint").alias("skipped_rows"),
    )
