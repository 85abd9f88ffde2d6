"""Trip reports on rows written by hand, with nulls, ties and repeated rows."""

from __future__ import annotations

import datetime as dt

from farebox.plans import trip_reports as reports
from tests import rows as R

ZONES = [(1, "North", "Harbour", "Boro"), (2, "Unknown", "NV", None), (3, "South", "Mill", "Yellow"),
         (4, "South", "Mill", "Yellow")]


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2019, 10, day, hour, minute, second)


def trip(pu, do, total=1.0):
    return {"PULocationID": pu, "DOLocationID": do, "total_amount": total,
            "tpep_pickup_datetime": at(1), "tpep_dropoff_datetime": at(1, 1)}


def values(df):
    return [tuple(r) for r in df.collect()]


def test_zone_labels_need_a_known_id_at_both_ends(spark):
    trips = R.yellow(spark, [trip("1", "3"), trip("1", "3"), trip("2", "1"), trip("", "1"), trip(None, "1"),
                             trip("99", "1"), trip("1", "99")])
    got = reports.with_zone_labels(trips, R.zones(spark, ZONES)).select("pickup_loc", "dropoff_loc")
    assert sorted(values(got)) == [("North/Harbour", "South/Mill")] * 2 + [("Unknown/NV", "North/Harbour")]


def test_unknown_pickup_zones(spark):
    trips = R.yellow(spark, [trip("1", "3"), trip("99", "1"), trip("99", "1"), trip("", "1"), trip(None, "1")])
    zones = R.zones(spark, ZONES)
    got = reports.unknown_pickup_zone(trips, zones).select("PULocationID")
    assert values(got) == [("99",), ("99",)]
    # With a null zone id, no id can be said to be missing.
    with_null = zones.unionByName(R.zones(spark, [(None, "North", "Pier", "Boro")]))
    assert reports.unknown_pickup_zone(trips, with_null).count() == 0


def test_rarest_zones_count_nulls_as_none_and_break_ties_by_id(spark):
    trips = R.yellow(spark, [trip("1", "1")] * 3 + [trip("4", "1"), trip("3", "1"), trip(None, "1"), trip(None, "1")])
    got = reports.least_frequent_pickups(trips, R.zones(spark, ZONES), k=3).select("PULocationID", "qty")
    # The null group comes first with 0 and has no zone; ids 3 and 4 tie.
    assert sorted(values(got)) == [("3", 1), ("4", 1)]
    got = reports.least_frequent_pickups(trips, R.zones(spark, ZONES), k=2).select("PULocationID", "qty")
    assert values(got) == [("3", 1)]


def test_revenue_joins_ids_that_share_a_zone_name(spark):
    trips = R.yellow(spark, [trip("3", "1", 6.0), trip("4", "1", 5.0), trip("1", "1", 10.0), trip("1", "1", None),
                             trip("1", "1", 1.0) | {"tpep_pickup_datetime": at(2)}])
    got = reports.revenue_by_pickup_zone(trips, R.zones(spark, ZONES), "tpep_pickup_datetime", "2019-10-01", 10.0)
    assert values(got) == [("Mill", 11.0)]


def test_longest_trip_takes_the_earliest_of_equals(spark):
    spans = [(at(3, 1), at(3, 3, 30)), (at(2, 1), at(2, 3, 30)), (at(2, 1), at(2, 3, 30)), (at(1), None),
             (at(5, 2), at(5, 1))]
    trips = R.yellow(spark, [{"tpep_pickup_datetime": a, "tpep_dropoff_datetime": b} for a, b in spans])
    got = reports.longest_trip(trips, "tpep_pickup_datetime", "tpep_dropoff_datetime")
    assert values(got) == [(at(2, 1), at(2, 3, 30), 2.5, 2)]


def test_distance_bands_have_exclusive_lower_bounds(spark):
    miles = [0.0, 1.0, 1.01, 3.0, 7.5, 10.0, 10.0, None, float("nan")]
    trips = R.green(spark, [{"lpep_pickup_datetime": at(31, 23, 59, 59), "trip_distance": m} for m in miles]
                    + [{"lpep_pickup_datetime": dt.datetime(2019, 11, 1), "trip_distance": 50.0}])
    got = reports.trips_by_distance_band(trips, "lpep_pickup_datetime", "2019-10-01", "2019-10-31")
    assert values(got) == [("up to 1 mile", 2), ("1 to 3 miles", 2), ("3 to 7 miles", 0), ("7 to 10 miles", 3),
                           ("over 10 miles", 0)]
