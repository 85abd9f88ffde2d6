"""Relational, quality and load operators against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from farebox.operators.loads import earliest_source_rows, insert_new, upsert_latest
from farebox.operators.quality import duplicate_report, null_counts, reconcile_counts
from farebox.operators.relational import (
    approx_percentiles,
    exact_percentiles,
    latest_row_per_key,
    least_row_per_key,
    top_n_per_group,
)


def test_least_row_prefers_nulls_then_small_values(spark):
    df = spark.createDataFrame([("v", 1, "b"), ("v", None, "z"), ("v", 1, "a"), ("w", 5, None)],
                               "k string, x int, y string")
    got = sorted(tuple(r) for r in least_row_per_key(df, ["k"]).collect())
    assert got == [("v", None, "z"), ("w", 5, None)]


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("a", None),
                                ("b", None)], "g string, v double")
    got = {r["g"]: r["p90"] for r in exact_percentiles(df, ["g"], "v", [0.9], ["p90"]).collect()}
    assert abs(got["a"] - 3.7) < 1e-9
    assert got["b"] is None


def test_exact_percentiles_equal_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), float(rnd.randint(0, 40)) / 4) for _ in range(3000)]
    rows += [("hot", float(rnd.randint(0, 9))) for _ in range(3000)]  # one hot group
    df = spark.createDataFrame(rows, "g string, v double")
    fast = exact_percentiles(df, ["g"], "v", [0.9, 0.95, 0.97], ["a", "b", "c"])
    brute = df.groupBy("g").agg(F.percentile("v", [0.9, 0.95, 0.97]).alias("p"))
    want = {r["g"]: r["p"] for r in brute.collect()}
    for r in fast.collect():
        assert [r["a"], r["b"], r["c"]] == want[r["g"]]


def test_approx_percentiles_bounded_rank_error(spark):
    rnd = random.Random(3)
    values = [round(rnd.expovariate(0.1), 2) for _ in range(20000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    row = approx_percentiles(df, ["g"], "v", [0.9, 0.97], ["p90", "p97"]).first()
    n = len(values)
    for p, got in ((0.9, row["p90"]), (0.97, row["p97"])):
        assert got in set(values)
        below = sum(v < got for v in values) / n
        at_or_below = sum(v <= got for v in values) / n
        assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_top_n_per_group_breaks_ties(spark):
    df = spark.createDataFrame([("z", "b", 5.0), ("z", "a", 5.0), ("z", "c", None), ("z", "d", 1.0)],
                               "g string, d string, v double")
    out = top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("d")], 2)
    assert sorted(r["d"] for r in out.collect()) == ["a", "b"]


def test_latest_row_per_key_counts_exact_copies_once(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    df = spark.createDataFrame([(1, t0, "old"), (1, t1, "new"), (1, t1, "new"), (2, t0, "only")],
                               "id long, u timestamp_ntz, body string")
    got = sorted(tuple(r) for r in latest_row_per_key(df, ["id"], ["u"]).collect())
    assert got == [(1, t1, "new"), (2, t0, "only")]


def test_insert_new_keeps_batch_copies_and_reruns_add_nothing(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("b", 2), ("b", 2)], "k string, v int")
    first = insert_new(target, batch, ["k"])
    assert sorted(tuple(r) for r in first.collect()) == [("b", 2), ("b", 2)]
    assert insert_new(target.unionByName(first), batch, ["k"]).count() == 0


def test_earliest_source_rows_equal_serial_loads(spark):
    rnd = random.Random(11)
    rows = [(f"m{rnd.randint(1, 4)}", f"k{rnd.randint(1, 30)}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "filename string, k string, i int")
    got = sorted(tuple(r) for r in earliest_source_rows(df, "k", "filename").collect())
    seen, want = set(), []
    for f in sorted({r[0] for r in rows}):
        batch = [r for r in rows if r[0] == f]
        want += [r for r in batch if r[1] not in seen]
        seen |= {r[1] for r in batch}
    assert got == sorted(want)


def test_upsert_replaces_row_at_cursor(spark):
    t = dt.datetime(2020, 12, 2)
    target = spark.createDataFrame([(1, t, "v1"), (2, t, "keep")], "id long, u timestamp_ntz, s string")
    batch = spark.createDataFrame([(1, t + dt.timedelta(seconds=1), "v2")], "id long, u timestamp_ntz, s string")
    merged = upsert_latest(target, batch, ["id"], ["u"])
    assert sorted(r["s"] for r in merged.collect()) == ["keep", "v2"]
    again = upsert_latest(merged, batch, ["id"], ["u"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_null_counts_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(None, float("nan"), ""), ("a", 1.0, None)], "s string, d double, t string")
    got = {r[0]: r[1] for r in null_counts(df).collect()}
    assert got == {"s": 1, "d": 1, "t": 1}


def test_duplicate_report_equals_brute_force(spark):
    rows = [("B1", 1, 1), ("B1", 1, 1), ("B1", 1, 2), (None, 1, 1), (None, 1, 1), ("B2", None, None)]
    df = spark.createDataFrame(rows, "b string, p int, d int")
    got = {r[0]: r[1] for r in duplicate_report(df, {"two": ["b", "p"], "three": ["b", "p", "d"]}).collect()}
    assert got == {"two": 6 - len({(r[0], r[1]) for r in rows}), "three": 6 - len(set(rows))}


def test_reconcile_counts_reports_missing_files(spark):
    src = spark.createDataFrame([("f1",), ("f1",), ("f2",)], "filename string")
    loaded = spark.createDataFrame([("f1",)], "filename string")
    got = sorted(tuple(r) for r in reconcile_counts(src, loaded, "filename").collect())
    assert got == [("f1", 2, 1, 1), ("f2", 1, 0, 1)]


def test_created_tables_carry_column_descriptions(spark, tmp_path):
    from farebox.operators.storage import ensure_table

    path = str(tmp_path / "t")
    schema = spark.createDataFrame([("a", 1)], "k string, v int").schema
    ensure_table(spark, path, schema, {"k": "the key"})
    ensure_table(spark, path, schema, {"k": "ignored, the table exists"})
    assert spark.read.parquet(path).schema["k"].metadata == {"comment": "the key"}
