"""Physical plans: broadcast zone joins, pruned scans, pushed filters, no Python."""

from __future__ import annotations

import pytest

from farebox.plans import models, trip_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def plan_of(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_zone_joins_are_broadcast(spark, sf001):
    plan = plan_of(models.fact_trips_from(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_one_column_query_reads_one_column(spark, sf001):
    [scan] = scans(plan_of(trip_reports.run_distinct_pickup_locations(spark, sf001)))
    assert "ReadSchema: struct<PULocationID:string>" in scan


def test_day_filter_reaches_the_scan(spark, sf001):
    [scan] = scans(plan_of(trip_reports.run_yellow_trips_on_day(spark, sf001)))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in scan and "LessThan(tpep_pickup_datetime" in scan


def test_month_filter_passes_the_dedup(spark, sf001):
    plan = plan_of(models.fare_percentiles(models.fact_trips_from(spark, sf001)))
    trip_scans = [s for s in scans(plan) if "pickup_datetime" in s]
    assert len(trip_scans) == 2
    assert all("pickup_datetime,2020-04-01T00:00)" in s and "pickup_datetime,2020-05-01T00:00)" in s
               for s in trip_scans)


def test_date_range_prunes_partitions(spark, sf001):
    plan = plan_of(trip_reports.run_vendors_in_dropoff_range(spark, sf001))
    [scan] = scans(plan)
    assert "PartitionFilters: [isnotnull(dropoff_date" in scan and "dropoff_date" in scan


@pytest.mark.parametrize("job", [models.fact_trips_from, models.dim_fhv_trips_from,
                                 trip_reports.run_trips_with_zone_labels, trip_reports.run_yellow_null_counts,
                                 ])
def test_no_python_in_batch_jobs(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, models.quarterly_revenue(models.fact_trips_from(spark, sf001))
                                      .collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
