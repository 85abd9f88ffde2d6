"""Keyed tables with change files, refreshed facts and the issue sync.  All records are made up unless read from the tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.change_table import ChangeTable
from farebox.plans import issue_sync, models, refreshes
from farebox.session import read_table, work_dir
from farebox.sources.api import fetch_resources
from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.rows import green, yellow, zones

SCHEMA = StructType().add("k", "string").add("at", "long").add("v", "double")


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(table) -> set[tuple]:
    return {tuple(r) for r in table.read().collect()}


def test_change_table_keeps_the_latest_row_per_key(spark):
    table = ChangeTable(spark, work_dir(spark, "test-changes"), ["k"], SCHEMA)
    assert rows_of(table) == set()
    table.replace(frame(spark, [("a", 1, 1.0), ("b", 1, 1.0), (None, 1, 1.0)]))
    assert table.upsert(frame(spark, [("a", 2, 2.0), ("a", 3, 3.0), ("b", 0, 9.0), ("c", 1, None)]), ["at"]).count() == 2
    assert rows_of(table) == {("a", 3, 3.0), ("b", 1, 1.0), ("c", 1, None), (None, 1, 1.0)}
    assert table.upsert(frame(spark, [("a", 3, 3.0), ("c", 1, None)]), ["at"]).count() == 0
    table.compact()
    found = table.bring_to(frame(spark, [("a", 3, 3.0 + 1e-12), ("b", 1, None), (None, 2, 1.0), ("d", 1, 1.0)]))
    assert {(r["k"], r["action"]) for r in found.collect()} == {("b", "update"), (None, "update"), ("c", "delete"), ("d", "insert")}
    assert rows_of(table) == {("a", 3, 3.0), ("b", 1, None), (None, 2, 1.0), ("d", 1, 1.0)}
    only = spark.createDataFrame([("b",)], "k string")
    assert [r["action"] for r in table.bring_to(frame(spark, []), within=only).collect()] == ["delete"]
    assert rows_of(table) == {("a", 3, 3.0), (None, 2, 1.0), ("d", 1, 1.0)}


def test_an_unfinished_change_is_passed_over(spark):
    root = work_dir(spark, "test-changes")
    table = ChangeTable(spark, root, ["k"], SCHEMA)
    table.upsert(frame(spark, [("a", 1, 1.0)]), ["at"])
    frame(spark, [("a", 2, 2.0)]).withColumn("deleted", F.lit(False)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/change=2")
    assert rows_of(table) == {("a", 1, 1.0)}
    table.upsert(frame(spark, [("b", 1, 1.0)]), ["at"])
    assert rows_of(table) == {("a", 1, 1.0), ("b", 1, 1.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_refresh_lists_every_difference(spark, scale):
    assert_same(refreshes.run_fact_trips_refresh(spark, data_dir(scale)), duck(data_dir(scale)), refreshes.FACT_TRIPS_REFRESH_SQL)


def test_facts_after_a_refresh_equal_a_full_build(spark):
    at = [dt.datetime(2020, 11, 30, 23, i) for i in range(5)]
    trip = {"VendorID": "1", "PULocationID": "1", "DOLocationID": "1"}
    old = [{**trip, "lpep_pickup_datetime": t, "total_amount": 5.0, "trip_distance": 2.0, "filename": "green_2020-11"} for t in at[:3]]
    new = [{**old[0], "filename": "green_2020-12"}, {**old[1], "trip_distance": 1.0, "total_amount": 7.0, "filename": "green_2020-12"},
           {**old[2], "PULocationID": "", "trip_distance": 0.5, "filename": "green_2020-12"}, {**old[0], "lpep_pickup_datetime": at[3], "filename": "green_2020-12"},
           {**old[0], "VendorID": None, "lpep_pickup_datetime": at[4], "filename": "green_2020-12"}]
    place = zones(spark, [(1, "East", "Pier", "Boro Zone")])
    none = yellow(spark, [])

    def facts(rows):
        return models.fact_trips(models.stage_green(green(spark, rows)), models.stage_yellow(none), models.dim_zones(place))

    table = refreshes.fact_table(spark, work_dir(spark, "test-facts"), facts(old))
    is_new = F.col("filename").contains("2020-12")
    found = refreshes.refresh_facts(table, green(spark, old + new), none, place, is_new)
    whole = facts(old + new)
    assert sorted(map(str, table.read().collect())) == sorted(map(str, whole.select(table.schema.fieldNames()).collect()))
    assert {r["action"] for r in found.collect()} >= {"insert"} and found.count() < 5
    assert refreshes.refresh_facts(table, green(spark, old + new), none, place, is_new).count() == 0


def synced(pages) -> set[tuple]:
    """The sync of (run, resource, page_id, body) pages in plain Python."""
    issues, comments = {}, {}
    for run in sorted({p[0] for p in pages}):
        cursor = max((i["updated_at"] for i, _ in issues.values()), default="2020-09-01T00:00:00Z")
        answers = []
        for own, resource, page_id, body in pages:
            try:
                found = json.loads(body)
            except (TypeError, ValueError):
                continue
            if own == run and isinstance(found, list):
                answers += [(resource, page_id, r) for r in found]
        loaded = [(r, p) for resource, p, r in answers if resource == "issues" and r["state"] == "open" and r["updated_at"] >= cursor]
        for store, batch in ((issues, loaded), (comments, [
                ({**c, "parent": parent}, p) for number, parent in {(r["number"], r["id"]) for r, _ in loaded}
                for resource, p, c in answers if resource == f"issues/{number}/comments"])):
            for r, p in batch:
                if r["id"] not in store or (r["updated_at"], p) > (store[r["id"]][0]["updated_at"], store[r["id"]][1]):
                    store[r["id"]] = r, p
    out = set()
    for r, _ in issues.values():
        times = [c["created_at"] for c, _ in comments.values() if c["parent"] == r["id"]]
        out.add((r["id"], r["number"], r["title"], r["updated_at"], len(times), max(times, default=None)))
    return out


def summary_of(sync) -> set[tuple]:
    text = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    return {tuple(r) for r in sync.select("id", "number", "title", F.date_format("updated_at", text), "comments_stored",
                                          F.date_format("last_comment_at", text)).collect()}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_sync_equals_a_run_by_run_simulation(spark, scale):
    pages = read_table(spark, data_dir(scale), "api_pages").select("run", "resource", "page_id", "body")
    got = summary_of(issue_sync.run_sync_issue_tracker(spark, data_dir(scale)))
    assert got == synced([tuple(r) for r in pages.collect()]) and got


def test_repeating_a_sync_changes_nothing_and_keeps_refused_answers_apart(spark):
    issue = {"id": 7, "number": 1, "title": "é", "state": "open", "updated_at": "2020-10-01T00:00:00Z", "created_at": "2020-01-01T00:00:00Z"}
    comment = {"id": 70, "body": "", "created_at": "2020-10-02T00:00:00Z", "updated_at": "2020-10-02T00:00:00Z"}
    pages = spark.createDataFrame([
        ("issues", 1, json.dumps([issue, {**issue, "id": 8, "number": 2, "state": "closed"}])), ("issues", 2, '{"message": "refused"}'), ("issues", 3, None),
        ("issues/1/comments", 4, json.dumps([comment, comment])), ("issues/2/comments", 5, json.dumps([{**comment, "id": 71}]))],
        "resource string, page_id long, body string")
    sync = issue_sync.IssueSync(spark, work_dir(spark, "test-sync"), "2020-09-01T00:00:00Z")
    for _ in range(2):
        sync.run(issue_sync.landed_answers(pages))
        assert summary_of(sync.summary()) == {(7, 1, "é", "2020-10-01T00:00:00Z", 1, "2020-10-02T00:00:00Z")}
    assert {r["answer_id"] for r in sync.quarantine().collect()} == {2, 3}
    assert {r["_issues_id"] for r in sync.comments.read().collect()} == {7}


def test_every_resource_is_fetched_to_its_end(spark, tmp_path):
    for name, pages in {"a": [[1, 2], [3]], "b": [[]], "c": []}.items():
        for i, page in enumerate(pages):
            (tmp_path / f"{name}-{i + 1}.json").write_text(json.dumps(page))
    wanted = spark.createDataFrame([("a",), ("b",), ("c",)], "resource string")
    got = fetch_resources(wanted, f"file://{tmp_path}/{{resource}}-{{page}}.json", tasks=2)
    assert {tuple(r) for r in got.collect()} == {("a", 1, "[1, 2]"), ("a", 2, "[3]")}
