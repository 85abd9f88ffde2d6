"""Month files with a load ledger, and CSV without a declared schema.  All trips and values are made up."""

from __future__ import annotations

import datetime as dt
import gzip
import threading

import pytest

from farebox.operators.loads import day_ranges, on_days
from farebox.plans import landing_jobs
from farebox.plans.delivered_loads import DeliveredTrips, load_deliveries
from farebox.schemas import GREEN_COLUMNS
from farebox.session import work_dir
from farebox.sources.untyped_csv import UntypedCsvTable, inferred_types, read_text_columns, type_summary


def month_file(folder, name, trips, broken=()):
    """A gzip CSV of (vendor, pickup, fare) trips, and lines that end early."""
    folder.mkdir(exist_ok=True)
    values = [{"VendorID": v, "lpep_pickup_datetime": t, "fare_amount": fare} for v, t, fare in trips]
    lines = [",".join(GREEN_COLUMNS), *(",".join(r.get(c, "") for c in GREEN_COLUMNS) for r in values), *broken]
    (folder / name).write_bytes(gzip.compress("\n".join(lines).encode()))


JANUARY = [("1", "2019-01-05 10:00:00", "5.5"), ("1", "2019-01-05 10:00:00", "5.5"), ("2", "2009-01-01 00:00:00", "1.0")]
FEBRUARY = [("1", "2019-01-05 10:00:00", "5.5"), ("2", "2009-01-01 00:00:00", "1.0"), ("2", "2019-02-01 00:00:00", "-3.0")]
LOADED = {("green", "green_tripdata_2019-01.csv", 3, 3, 0), ("green", "green_tripdata_2019-02.csv", 3, 1, 2)}


def deliver(spark, tmp_path):
    month_file(tmp_path / "green", "green_tripdata_2019-01.csv.gz", JANUARY, broken=["1,2019-01-06 10:00:00"])
    month_file(tmp_path / "green", "green_tripdata_2019-02.csv.gz", FEBRUARY)
    return {"green": str(tmp_path / "green")}, work_dir(spark, "test-loads")


def test_files_load_once_and_in_order(spark, tmp_path):
    folders, root = deliver(spark, tmp_path)
    assert {tuple(r) for r in load_deliveries(spark, folders, root).collect()} == LOADED
    trips = DeliveredTrips(spark, root, "green")
    assert trips.load(f"{folders['green']}/green_tripdata_2019-01.csv.gz", "green_tripdata_2019-01.csv") == 0
    assert {tuple(r) for r in load_deliveries(spark, folders, root).collect()} == LOADED
    assert DeliveredTrips(spark, root, "green").read().groupBy("filename").count().count() == 2
    assert [tuple(r) for r in trips.quarantine().distinct().collect()] == [("1,2019-01-06 10:00:00", "green_tripdata_2019-01.csv")]


def test_a_load_that_dies_before_its_log_entry_leaves_nothing(spark, tmp_path, monkeypatch):
    folders, root = deliver(spark, tmp_path)

    def die(*args):
        raise OSError("made-up crash")

    with monkeypatch.context() as broken:
        broken.setattr(DeliveredTrips, "_log", die)
        with pytest.raises(OSError, match="made-up"):
            load_deliveries(spark, folders, root)
    assert DeliveredTrips(spark, root, "green").read().count() == 0
    assert {tuple(r) for r in load_deliveries(spark, folders, root).collect()} == LOADED
    assert DeliveredTrips(spark, root, "green").read().count() == 4


def test_files_are_parsed_side_by_side(spark, tmp_path, monkeypatch):
    folders, root = deliver(spark, tmp_path)
    both, parse = threading.Barrier(2, timeout=60), DeliveredTrips.parse

    def parse_together(*args):
        both.wait()
        return parse(*args)

    monkeypatch.setattr(DeliveredTrips, "parse", parse_together)
    assert {tuple(r) for r in load_deliveries(spark, folders, root).collect()} == LOADED


def test_only_the_days_of_a_batch_are_read(spark, tmp_path):
    start = dt.datetime(2019, 12, 30, 12)
    stored = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(-400, 400)], "at timestamp_ntz")
    stored.selectExpr("at", "to_date(at) AS day").write.partitionBy("day").parquet(str(tmp_path / "stored"))
    batch = spark.createDataFrame([(dt.datetime(2008, 1, 1),), (start,), (start + dt.timedelta(days=1),), (dt.datetime(2041, 5, 5),), (None,)],
                                  "at timestamp_ntz")
    ranges = day_ranges(batch, "at")
    assert ranges == [(dt.date(2008, 1, 1),) * 2, (dt.date(2019, 12, 30), dt.date(2019, 12, 31)), (dt.date(2041, 5, 5),) * 2]
    near = on_days(spark.read.parquet(str(tmp_path / "stored")), ranges, ["at", "day"])
    assert near.count() == 2 and len(near.inputFiles()) > 2
    scan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scan and "2041-05-05" in scan


VALUES = {
    "integer": ["1", "-7", "+0", "9223372036854775807", ""],
    "double": ["1", "2.5", ".5", "1E7", "-3.e-2", "NaN", "-Infinity", "9223372036854775808"],
    "timestamp": ["2020-02-29 23:59:59", "2020-01-01 00:00:00.123"],
}
TEXTS = ["31/12/2020", "08:15:00", "N/A", " 1", "1 ", "1.5.2", "0x1F", "1e", "2020-02-30 00:00:00", "2020-01-01", "1,000", 'say "5"', "."]


@pytest.mark.parametrize(("kind", "values"), [*VALUES.items(), *(("text", ["1", t]) for t in TEXTS), ("text", [None, ""])])
def test_every_value_counts_towards_the_type(spark, kind, values):
    rows = spark.createDataFrame([(v,) for v in values], "`odd name.` string")
    found = inferred_types(type_summary(rows)).first()
    assert (found["column_name"], found["inferred_type"], found["filled_values"]) == ("odd name.", kind, sum(bool(v) for v in values))


def test_a_late_value_changes_the_type_of_the_whole_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,at,note\n" + "".join(f"{i},2020-01-01 00:00:00,\n" for i in range(3000)))
    (tmp_path / "b.csv").write_text('id,at,note\n7,2020-01-02 00:00:00,\n')
    (tmp_path / "c.csv").write_text('id,at,note\n007,,"a ""b"", c"\nx,, spaced \n')
    table = UntypedCsvTable(spark, work_dir(spark, "test-untyped"))
    assert dict(table.load(str(tmp_path / "a.csv")).dtypes) == {"id": "bigint", "at": "timestamp_ntz", "note": "string"}
    assert table.load(str(tmp_path / "b.csv")).where("id = 7").count() == 2 and len(table.table.versions()) == 1
    whole = table.load(str(tmp_path / "c.csv"))
    assert dict(whole.dtypes) == {"id": "string", "at": "timestamp_ntz", "note": "string"} and whole.count() == 3003
    assert {tuple(r) for r in whole.where("note IS NOT NULL").select("id", "note").collect()} == {("007", 'a "b", c'), ("x", " spaced ")}
    at_once = inferred_types(type_summary(read_text_columns(spark, [str(tmp_path / f"{n}.csv") for n in "abc"])))
    assert sorted(map(tuple, table.columns().collect())) == sorted(map(tuple, at_once.collect()))


def test_lines_left_out_of_an_external_table_are_stored(spark, tmp_path):
    month_file(tmp_path / "green", "a.csv.gz", JANUARY, broken=["1,2019-01-06 10:00:00"])
    counts = landing_jobs.rows_per_file(spark, f"{tmp_path}/green/*.gz", quarantine_path=str(tmp_path / "quarantine"))
    assert [(r["filename"], r["rows"]) for r in counts.collect()] == [("a.csv", 3)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == [("1,2019-01-06 10:00:00", "a.csv.gz")]
