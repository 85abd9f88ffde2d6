"""Feed documents: station rows, product projections and rounded means."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from farebox.plans import feeds
from farebox.session import work_dir


def docs(spark, bodies):
    rows = [(i, feed, dt.datetime(2020, 1, 1), body) for i, (feed, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, feed string, fetched_at timestamp_ntz, body string")


def test_products_absent_null_and_numbers(spark):
    body = '{"products": [{"brand": "  ACME ", "price": 12.50}, {"price": null}, {"brand": null, "price": 3}]}'
    out = feeds.keep_columns(feeds.product_records(docs(spark, [("products", body)])), ["brand", "price"])
    assert [tuple(r) for r in out.collect()] == [("  ACME ", "12.5"), ("N/A", None), (None, "3")]


def test_mean_price_rounds_half_away_from_zero(spark):
    rows = [("a", "1.005"), ("a", "N/A"), ("b", None), ("c", "-1.005"), ("N/A", "2")]
    got = {r[0]: r[1] for r in feeds.mean_price(spark.createDataFrame(rows, "brand string, price string")).collect()}
    assert got == {"a": Decimal("1.01"), "b": None, "c": Decimal("-1.01"), "N/A": Decimal("2.00")}


def test_station_rows_types_and_epoch(spark):
    body = json.dumps({"last_updated": 1580658339, "ttl": 2, "data": {"stations": [
        {"station_id": "27", "num_bikes_available": 2, "last_reported": 86400, "is_charging": False},
        {"station_id": 50, "num_bikes_available": None, "last_reported": None}]}})
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = {r["station_id"]: r for r in feeds.station_rows(docs(spark, [("station_status", body)])).collect()}
        assert rows["27"]["last_reported"] == dt.datetime(1970, 1, 2)
        assert rows["27"]["is_charging"] is False and rows["27"]["num_bikes_available"] == 2
        assert rows["50"]["num_bikes_available"] is None and rows["50"]["last_reported"] is None
        latest = feeds.latest_station_status(feeds.station_rows(docs(spark, [("station_status", body)] * 2)))
        assert {r["station_id"]: r["doc_id"] for r in latest.collect()} == {"27": 1, "50": 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_numbers_are_written_without_exponents(spark):
    texts = {"12345678.5": "12345678.5", "0.0001": "0.0001", "10000000.0": "10000000.0", "-2.5e-7": "-0.00000025",
             "1e25": "10000000000000000000000000.0", "100.0": "100.0", "1e300": "1.0E300", "0.0": "0.0"}
    rows = spark.createDataFrame([(t, float(t)) for t in texts], "t string, d double")
    assert {r[0]: r[1] for r in rows.select("t", feeds.decimal_text(rows.d)).collect()} == texts


def test_malformed_documents_are_found(spark):
    # Truncated and missing bodies made up for the test.
    table = docs(spark, [("products", '{"products": []}'), ("products", '{"products": ['), ("products", None)])
    assert sorted(r["doc_id"] for r in feeds.malformed_documents(table).collect()) == [1, 2]


def test_numbers_keep_all_their_digits(spark):
    texts = {"12345678901234567890": None, "-98765432109876543210": None, "9223372036854775807": None, "0.1234567890123456789": None,
             "12.50": "12.5", "100.0": "100.0", "-0.0": "0.0", "100": None, "1E2": "100.0", "2.5e-7": "0.00000025"}
    body = '{"products": [' + ", ".join(f'{{"brand": "{t}", "price": {t}}}' for t in texts) + "]}"
    out = feeds.keep_columns(feeds.product_records(docs(spark, [("products", body)])), ["brand", "price"])
    assert {r[0]: r[1] for r in out.collect()} == {t: want or t for t, want in texts.items()}


def test_documents_that_cannot_be_parsed_are_stored(spark):
    # A truncated and a missing body, made up for the test.
    good = '{"last_updated": 1, "ttl": 2, "data": {"stations": [{"station_id": "27"}]}}'
    table = docs(spark, [("station_status", good), ("station_status", good[:30]), ("station_status", None), ("products", "{")])
    root = work_dir(spark, "test-stations")
    assert feeds.land_station_status(table, root).count() == 1
    assert {r["doc_id"] for r in spark.read.parquet(f"{root}/quarantine").collect()} == {1, 2}
