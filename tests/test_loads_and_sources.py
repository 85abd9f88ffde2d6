"""Monthly loads, manifests, CSV quarantine, JDBC and the paged JSON source."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from farebox.plans import monthly_loads
from farebox.sources.api import read_pages
from farebox.sources.files import read_seed_csv, read_typed_csv
from tests import rows as R
from tests.test_plans import plan_of

T = dt.datetime(2019, 12, 31, 23, 0, 0)


def _month(spark, filename, specs):
    return R.yellow(spark, [{"VendorID": v, "tpep_pickup_datetime": T + dt.timedelta(minutes=m),
                             "tpep_dropoff_datetime": T + dt.timedelta(minutes=m + 5),
                             "PULocationID": pu, "DOLocationID": do, "fare_amount": 7.0,
                             "filename": filename} for v, m, pu, do in specs])


def test_monthly_load_is_insert_only_and_idempotent(spark):
    root = tempfile.mkdtemp(prefix="farebox-load-")
    for binary in (False, True):
        loader = monthly_loads.MonthlyLoader(spark, f"{root}/{binary}", "yellow", binary=binary)
        first = _month(spark, "yellow_tripdata_2019-12.csv", [("1", 0, "1", "23"), ("1", 10, "2", "2")])
        # A repeated line, a row colliding through the missing separator, and a known row.
        second = _month(spark, "yellow_tripdata_2020-01.csv",
                        [("1", 90, "5", "5"), ("1", 90, "5", "5"), ("1", 0, "12", "3"), ("1", 10, "2", "2")])
        assert loader.load(first) == 2
        assert loader.load(second) == 2
        assert loader.load(second) == 0
        stored = loader.read()
        assert stored.count() == 4
        assert dict(stored.groupBy("filename").count().collect())["yellow_tripdata_2019-12.csv"] == 2


def test_backfill_equals_serial_loads(spark):
    root = tempfile.mkdtemp(prefix="farebox-backfill-")
    files = {
        "yellow_tripdata_2019-01.csv": [("1", 0, "1", "1"), ("1", 0, "1", "1"), ("2", 5, "3", "4")],
        "yellow_tripdata_2019-02.csv": [("1", 0, "1", "1"), ("6", 9, "9", "9")],
        "yellow_tripdata_2019-03.csv": [("6", 9, "9", "9"), ("6", 9, "9", "9"), ("4", 1, "", "0")],
    }
    frames = [_month(spark, f, s) for f, s in files.items()]
    serial = monthly_loads.MonthlyLoader(spark, f"{root}/serial", "yellow")
    for f in frames:
        serial.load(f)
    bulk = monthly_loads.MonthlyLoader(spark, f"{root}/bulk", "yellow")
    union = frames[0].unionByName(frames[1]).unionByName(frames[2])
    bulk.backfill(union)
    assert bulk.backfill(union) == 0
    assert sorted(map(tuple, bulk.read().collect())) == sorted(map(tuple, serial.read().collect()))


def test_backfill_shuffles_fingerprints_not_rows(spark, monkeypatch):
    frames = [_month(spark, "yellow_tripdata_2019-01.csv", [("1", 0, "1", "1"), ("2", 5, "3", "4")]),
              _month(spark, "yellow_tripdata_2019-02.csv", [("1", 0, "1", "1"), ("6", 9, "9", "9")]),
              _month(spark, "yellow_tripdata_2019-03.csv", [("2", 5, "3", "4"), ("7", 1, "2", "2")])]
    loader = monthly_loads.MonthlyLoader(spark, tempfile.mkdtemp(prefix="farebox-backfill-"), "yellow")
    append, plans = loader._append_counted, []
    monkeypatch.setattr(loader, "_append_counted", lambda rows: plans.append(plan_of(rows)) or append(rows))
    two = frames[0].unionByName(frames[1])
    assert loader.backfill(two) == 3
    assert loader.backfill(two) == 0
    assert loader.backfill(two.unionByName(frames[2])) == 1
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)


def test_pending_files_and_manifest(spark):
    listing = spark.createDataFrame(
        [("fhv_tripdata_2019-01.csv.gz", "u1", "fhv"), ("fhv_tripdata_2019-02.csv.gz", "u2", "fhv"),
         ("fhv_tripdata_2019-02.csv.gz", "u0", "fhv"), ("fhv_tripdata_2018-12.csv.gz", "u3", "fhv"),
         ("green_tripdata_2019-01.csv.gz", "u4", "green")],
        "name string, browser_download_url string, release_tag string")
    root = tempfile.mkdtemp(prefix="farebox-manifest-")
    manifest = monthly_loads.FileManifest(spark, f"{root}/m")
    manifest.initialize(spark.createDataFrame([("fhv_tripdata_2019-01.csv.gz", "/x", dt.datetime(2020, 1, 1))],
                                              "name string, path string, loaded_at timestamp_ntz"))
    pending = monthly_loads.pending_files(listing, manifest.read(), "fhv", "2019").collect()
    assert [tuple(r) for r in pending] == [("fhv_tripdata_2019-02.csv.gz", "u0")]
    manifest.record(spark.createDataFrame(pending), "/landing")
    assert monthly_loads.pending_files(listing, manifest.read(), "fhv", "2019").count() == 0


def test_typed_csv_quarantines_incomplete_lines(spark):
    folder = tempfile.mkdtemp(prefix="farebox-csv-")
    path = os.path.join(folder, "m.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,2019-10-01 00:00:07,x\n2,2019-10-01 00:00:08\n,,\n3,2019-10-01 00:00:09,\"\"\n")
    good, bad = read_typed_csv(spark, path, "a int, b timestamp_ntz, c string",
                               os.path.join(folder, "staged"), os.path.join(folder, "quarantine"))
    rows = sorted(good.collect(), key=lambda r: (r["a"] is None, r["a"] or 0))
    assert [r["a"] for r in rows] == [1, 3, None]
    assert rows[1]["c"] == "" and rows[2]["c"] is None
    assert [r["raw_line"] for r in bad.collect()] == ["2,2019-10-01 00:00:08"]


def test_seed_keeps_na_texts(spark):
    folder = tempfile.mkdtemp(prefix="farebox-seed-")
    path = os.path.join(folder, "zones.csv")
    with open(path, "w") as fh:
        fh.write("LocationID,Borough,Zone,service_zone\n264,Unknown,NV,N/A\n265,Unknown,,NA\n")
    rows = read_seed_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [(264, "Unknown", "NV", "N/A"), (265, "Unknown", None, "NA")]


def _write_pages(folder, records, size, links):
    pages = [records[i:i + size] for i in range(0, len(records), size)]
    for n, page in enumerate(pages, start=1):
        body = {"items": page}
        if links:
            body["next"] = f"file://{folder}/page_{n + 1}.json" if n < len(pages) else None
        with open(os.path.join(folder, f"page_{n}.json"), "w") as fh:
            json.dump(body, fh)


def test_paged_source_reads_every_page(spark):
    records = [{"id": i, "title": f"t{i}"} for i in range(23)]
    for paginator in ("page_number", "next_link"):
        folder = tempfile.mkdtemp(prefix="farebox-pages-")
        _write_pages(folder, records, 3, links=paginator == "next_link")
        # The token is made up for the test; file pages ignore it.
        df = read_pages(spark, f"file://{folder}/page_{{page}}.json", paginator=paginator,
                        token="test-token", pages_per_task=2)
        got = sorted(r["id"] for r in df.select(F.get_json_object("record", "$.id").cast("int").alias("id")).collect())
        assert got == list(range(23))


def test_month_file_load_end_to_end(spark):
    import gzip

    folder = tempfile.mkdtemp(prefix="farebox-monthfile-")
    header = ",".join(monthly_loads.YELLOW_COLUMNS)
    line = "1,2020-01-01 00:00:00,2020-01-01 00:10:00,1,1.5,1,N,1,23,1,7.0,0,0.5,0,0,0.3,7.8,2.5"
    short = "2,2020-01-01 00:00:07,2020-01-01 00:10:00,1,1.5,1,N,1,2,1"
    path = os.path.join(folder, "yellow_tripdata_2020-01.csv.gz")
    with gzip.open(path, "wt") as fh:
        fh.write("\n".join([header, line, line, short]) + "\n")
    root = os.path.join(folder, "warehouse")
    inserted, bad = monthly_loads.load_month_file(spark, path, "yellow", root)
    assert inserted == 2 and bad.count() == 1
    again, _ = monthly_loads.load_month_file(spark, path, "yellow", root)
    assert again == 0
    stored = monthly_loads.MonthlyLoader(spark, root, "yellow").read().collect()
    assert {r["filename"] for r in stored} == {"yellow_tripdata_2020-01.csv"}


def test_landed_records_are_flat_and_typed(spark):
    from farebox.sources.api import land_records, snake_case

    assert [snake_case(n) for n in ("CreatedAt", "created-at", "Created At", "user_login")] == \
        ["created_at"] * 3 + ["user_login"]
    # Records made up for the test: a nested user object and a field that appears later.
    first = [{"id": 1, "User": {"Login": "a", "siteAdmin": False}, "createdAt": "2020-01-02T03:04:05"}]
    later = [{"id": 2, "User": {"Login": "b", "siteAdmin": True}, "createdAt": "2020-01-03T00:00:00",
              "Labels": ["x"]}]
    root = tempfile.mkdtemp(prefix="farebox-records-")
    land_records(spark, spark.createDataFrame([(json.dumps(r),) for r in first], "record string"), root)
    table = land_records(spark, spark.createDataFrame([(json.dumps(r),) for r in later], "record string"), root)
    assert set(table.columns) == {"id", "user__login", "user__site_admin", "created_at", "labels"}
    assert dict(table.dtypes)["created_at"].startswith("timestamp")
    rows = {r["id"]: r for r in table.collect()}
    assert rows[1]["labels"] is None and rows[2]["labels"] == ["x"] and rows[2]["user__login"] == "b"


def test_external_table_accepts_long_lines_and_drops_short_ones(spark):
    from farebox.sources.files import external_csv_table, incomplete_lines

    folder = tempfile.mkdtemp(prefix="farebox-ext-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('a,b,c\n1,x,"p,q"\n2,y,z,surplus\n3,only\n4,"w",\n')
    rows = external_csv_table(spark, "ext_test", f"{folder}/*.csv", "a int, b string, c string").collect()
    assert sorted((r["a"], r["b"], r["c"]) for r in rows) == [(1, "x", "p,q"), (2, "y", "z"), (4, "w", None)]
    assert {r["source_file"] for r in rows} == {"a.csv"}
    left_out = incomplete_lines(spark, f"{folder}/*.csv", "a int, b string, c string").collect()
    assert [(r["raw_line"], r["source_file"]) for r in left_out] == [("3,only", "a.csv")]
