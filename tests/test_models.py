"""Trip models on hand-built rows: dedup, keys, zone filters, growth, percentiles."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from farebox.plans import models
from tests import rows as R

T = dt.datetime(2020, 1, 1, 10, 0, 0)


def zone_rows(spark):
    return R.zones(spark, [(1, "Airfield", "Liberty Airfield", "EWR"), (2, "Westhaven", "Row", "Boro Zone"),
                           (3, "Westhaven", "Row", "Boro Zone"), (264, "Unknown", "NV", "N/A"),
                           (265, "Unknown", None, "N/A")])


def test_stage_keeps_one_row_per_vendor_and_pickup(spark):
    raw = R.green(spark, [
        {"VendorID": "2", "lpep_pickup_datetime": T, "PULocationID": "1", "fare_amount": 9.0, "filename": "f"},
        {"VendorID": "2", "lpep_pickup_datetime": T, "PULocationID": "1", "fare_amount": 5.0, "filename": "f"},
        {"VendorID": None, "lpep_pickup_datetime": T, "filename": "f"},
        {"VendorID": "1", "lpep_pickup_datetime": T, "PULocationID": "", "payment_type": None, "filename": "f"},
    ])
    out = {r["vendorid"]: r for r in models.stage_green(raw).collect()}
    assert set(out) == {1, 2}
    assert out[2]["fare_amount"] == Decimal("5.00")
    assert out[1]["pickup_locationid"] is None
    assert out[1]["payment_type"] == 0 and out[1]["payment_type_description"] == "EMPTY"
    assert out[2]["tripid"] == spark.sql("select md5('2-2020-01-01 10:00:00')").first()[0]


def test_fact_keeps_services_apart_and_drops_unknown_zones(spark):
    g = R.green(spark, [{"VendorID": "1", "lpep_pickup_datetime": T, "PULocationID": "1",
                         "DOLocationID": "2", "filename": "g"},
                        {"VendorID": "1", "lpep_pickup_datetime": T + dt.timedelta(1), "PULocationID": "1",
                         "DOLocationID": "264", "filename": "g"},
                        {"VendorID": "1", "lpep_pickup_datetime": T + dt.timedelta(2), "PULocationID": "1",
                         "DOLocationID": "999", "filename": "g"}])
    y = R.yellow(spark, [{"VendorID": "1", "tpep_pickup_datetime": T, "PULocationID": "3",
                          "DOLocationID": "1", "filename": "y"}])
    fact = models.fact_trips(models.stage_green(g), models.stage_yellow(y), models.dim_zones(zone_rows(spark)))
    got = sorted((r["service_type"], r["tripid"], r["year_quarter"]) for r in fact.collect())
    assert [g[0] for g in got] == ["Green", "Yellow"]
    assert got[0][1] == got[1][1]
    assert got[0][2] == "2020/Q1"


def test_dim_zones_renames_service_zone(spark):
    out = {r["locationid"]: r["service_zone"] for r in models.dim_zones(zone_rows(spark)).collect()}
    assert out[2] == "Green Zone" and out[1] == "EWR" and len(out) == 5


def _fact(spark, revenue_by_quarter):
    rows = [("Green", yq, int(yq[:4]), Decimal(v)) for yq, v in revenue_by_quarter]
    return spark.createDataFrame(rows, "service_type string, year_quarter string, trip_year int, "
                                       "total_amount decimal(18,2)")


def test_growth_uses_four_groups_back_and_null_for_zero(spark):
    quarters = [("2019/Q1", "0.00"), ("2019/Q2", "100.00"), ("2019/Q3", "100.00"), ("2019/Q4", "100.00"),
                ("2020/Q1", "50.00"), ("2020/Q2", "150.00"), ("2020/Q4", "300.00")]
    out = {r["year_quarter"]: r for r in models.quarterly_revenue(_fact(spark, quarters)).collect()}
    assert out["2020/Q1"]["yoy_growth"] is None
    assert out["2020/Q2"]["yoy_growth"] == 50.0
    # 2020/Q3 is missing, so 2020/Q4 compares with the fourth group back, 2019/Q4.
    assert out["2020/Q4"]["previous_year_revenue"] == Decimal("100.00")
    assert set(out) == {"2020/Q1", "2020/Q2", "2020/Q4"}


def test_slowest_routes_keep_name_twins(spark):
    # Dropoff ids 2 and 3 share the name "Row"; id 1 is a third, faster route.
    rows = []
    for do_id, seconds in ((2, 100), (3, 300), (1, 50)):
        start = dt.datetime(2019, 11, 5)
        rows.append((f"t{do_id}", 1, do_id, "Airfield", "Liberty Airfield", "Westhaven",
                     "Row" if do_id in (2, 3) else "Liberty Airfield", start,
                     start + dt.timedelta(seconds=seconds), "B1", None, None, 2019, 11))
    types = ["string", "int", "int", "string", "string", "string", "string", "timestamp_ntz",
             "timestamp_ntz", "string", "string", "string", "int", "int"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(models.FHV_COLUMNS, types)))
    out = models.slowest_routes(df, 2019, 11, ["Liberty Airfield"]).collect()
    got = sorted(((r["dropoff_zone"], r["p90_trip_duration"]) for r in out), key=lambda x: -x[1])
    assert got == [("Row", 300.0), ("Row", 100.0)]
