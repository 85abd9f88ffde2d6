"""Jobs that keep their tables, cursor and manifest under a given folder."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from farebox.plans import api_jobs, models, monthly_loads, trip_reports
from farebox.session import read_table
from tests.test_plans import plan_of, scans


def test_second_run_finds_no_pending_file(spark, sf001):
    root = tempfile.mkdtemp(prefix="farebox-releases-") + "/state"
    assert monthly_loads.run_pending_release_files(spark, sf001, root).count() > 0
    assert monthly_loads.run_pending_release_files(spark, sf001, root).count() == 0


def test_files_landed_but_not_recorded_are_not_landed_twice(spark, sf001):
    root = tempfile.mkdtemp(prefix="farebox-landing-") + "/state"
    target = f"{root}/fhv_tripdata"
    # A first run that ends after landing the rows and before recording the files.
    pending = monthly_loads.select_pending(spark, sf001, monthly_loads._manifest(spark, sf001, root), root)
    monthly_loads.land_release_rows(spark, read_table(spark, sf001, "fhv_trips"), pending, target)
    landed = spark.read.parquet(target).count()
    assert landed > 0
    assert monthly_loads.run_fhv_release_load(spark, sf001, root).count() == landed
    assert monthly_loads.run_fhv_release_load(spark, sf001, root).count() == landed


def _issue(number, day, title):
    at = dt.datetime(2020, 12, day)
    return (number, number, title, "open", "ann", ["bug"], 0, at, at, None, None)


def test_second_issue_run_starts_at_the_saved_cursor(spark):
    root = tempfile.mkdtemp(prefix="farebox-issues-")
    schema = ("id bigint, number bigint, title string, state string, user_login string, labels array<string>, "
              "comments bigint, created_at timestamp_ntz, updated_at timestamp_ntz, closed_at timestamp_ntz, "
              "body string")
    runs = ([_issue(1, 10, "old"), _issue(2, 20, "kept")],
            # Issue 3 is older than the cursor that the first run leaves, so it is not read.
            [_issue(1, 25, "new"), _issue(2, 20, "kept"), _issue(3, 15, "late")])
    for rows in runs:
        stored = api_jobs.incremental_issue_load(
            spark.createDataFrame(rows, schema), f"{root}/issues",
            api_jobs.CursorStore(spark, f"{root}/cursor"), api_jobs.AS_OF)
    assert {(r["id"], r["title"]) for r in stored.collect()} == {(1, "new"), (2, "kept")}
    assert api_jobs.CursorStore(spark, f"{root}/cursor").get(None) == dt.datetime(2020, 12, 25)


def test_comments_of_a_second_run_replace_the_stored_ones(spark, sf001):
    root = tempfile.mkdtemp(prefix="farebox-comments-")
    first = api_jobs.run_issue_comments_merge(spark, sf001, root).collect()
    second = api_jobs.run_issue_comments_merge(spark, sf001, root).collect()
    assert first and sorted(map(str, first)) == sorted(map(str, second))


def test_reports_scan_only_the_stored_facts(spark, sf001):
    root = tempfile.mkdtemp(prefix="farebox-models-")
    models.build_all_models(spark, sf001, root)
    stored = trip_reports.run_payment_type_summary(spark, sf001, root)
    [scan] = scans(plan_of(stored))
    assert f"{root}/fact_trips" in scan
    assert "tripid" not in scan and "pickup_zone" not in scan
    assert stored.exceptAll(trip_reports.run_payment_type_summary(spark, sf001)).count() == 0
    revenue = models.run_quarterly_revenue_yoy(spark, sf001, root)
    assert revenue.agg(F.count("*")).first()[0] == models.run_quarterly_revenue_yoy(spark, sf001).count()
