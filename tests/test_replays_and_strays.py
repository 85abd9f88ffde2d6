"""Loads with stray and missing pickup times, replayed streams, and texts that only look like JSON or numbers.

All rows and messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.functions import json_double
from farebox.plans.monthly_loads import MonthlyLoader
from farebox.session import work_dir
from tests import rows as R


@pytest.mark.parametrize("binary", [False, True])
def test_a_batch_with_a_thousand_days_loads_once(spark, binary):
    start = dt.datetime(2009, 1, 1, 8)
    trips = [{"VendorID": "1", "tpep_pickup_datetime": start + dt.timedelta(days=i), "filename": "f.csv"} for i in range(1_000)]
    trips.append({"VendorID": "2", "tpep_pickup_datetime": None, "filename": "f.csv"})
    batch = R.yellow(spark, trips).coalesce(2)
    loader = MonthlyLoader(spark, work_dir(spark, "test-days"), "yellow", binary=binary)
    assert loader.load(batch) == 1_001
    assert loader.load(batch) == 0


def test_numbers_are_decimal(spark):
    texts = {"5": 5.0, " 2.50 ": 2.5, "-1e3": -1000.0, ".5": 0.5, "5d": None, "2.5f": None, "0x1p3": None, "NaN": None,
             "Infinity": None, "1e999": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    got = {r["value"]: r["number"] for r in rows.select("value", json_double("value").alias("number")).collect()}
    assert got == texts
