"""Relational operators built from DataFrame primitives.

They are written so that a single hot key (a third of all rows under one
value) never lands whole in one task: aggregations combine map-side before
the shuffle, and percentiles first collapse each group to (value, count)
pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def least_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the least row comparing all columns in order.

    Columns compare left to right, ascending, nulls first, so full copies are
    interchangeable and the choice is deterministic.  Planned as an aggregate
    of ``min(struct(...))`` with a map-side partial step, so a skewed key is
    reduced before the shuffle instead of being sorted in one task.
    """
    cols = df.columns
    packed = F.min(F.struct(*[F.col(c) for c in cols])).alias("_least")
    # Key columns come from the grouping itself, so filters on them can be
    # pushed below the aggregation (and into the scan).
    out = [F.col(c) if c in keys else F.col(f"_least.{c}").alias(c) for c in cols]
    return df.groupBy(*keys).agg(packed).select(*out)


def latest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Ties on ``order`` go to the greatest remaining columns, so exact copies
    count once.  Aggregates ``max(struct(order..., row...))`` with a map-side
    partial step.
    """
    cols = df.columns
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order_cols)]
    packed = F.max(F.struct(*order_fields, *[F.col(c) for c in cols])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*[F.col(f"_latest.{c}").alias(c) for c in cols])


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group under ``order``.

    ``row_number`` with a filter on it is planned with a per-partition group
    limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group.

    Rows are first counted per (group, value); the percentile then runs over
    those counts as frequencies.  The result equals ``percentile`` over the raw
    rows, but a group's memory is bounded by its number of distinct values, not
    its rows, so a hot group does not exhaust one task.  Null values are
    ignored; a group with none gives null.  ``extra_aggs`` may use the column
    ``_n`` (rows per value, nulls included), e.g. ``F.sum("_n")``.
    """
    counted = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    pct = F.percentile(F.col(value).cast("double"), list(probs), F.col("_n"))
    out = counted.groupBy(*by).agg(pct.alias("_p"), *extra_aggs)
    return out.select(
        *by,
        *[c for c in out.columns if c not in set(by) | {"_p"}],
        *[F.col("_p")[i].alias(name) for i, name in enumerate(names)],
    )


def approx_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles with rank error about ``1 / accuracy``.

    Uses the mergeable quantile summary behind ``percentile_approx``: constant
    memory per group and a map-side partial step.  Every result is one of the
    group's values.
    """
    pct = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    out = df.groupBy(*by).agg(pct.alias("_p"))
    return out.select(*by, *[F.col("_p")[i].alias(name) for i, name in enumerate(names)])


def frequencies(df: DataFrame, key: str, name: str = "count", count_nulls_as_zero: bool = False) -> DataFrame:
    """Rows per value of ``key``; a null key is one group.

    With ``count_nulls_as_zero`` the count is ``count(key)``, which gives the
    null group 0, as ``COUNT(column)`` does in SQL.
    """
    counter = F.count(F.col(key)) if count_nulls_as_zero else F.count(F.lit(1))
    return df.groupBy(key).agg(counter.alias(name))
