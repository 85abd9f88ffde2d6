"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions import (
    elapsed_hours,
    elapsed_whole,
    fingerprint_hex,
    json_double,
    json_int,
    minutes_crossed,
    payment_description,
    surrogate_key,
    utc_text_to_timestamp,
    whole_number,
    zone_label,
)


def test_whole_number_accepts_only_whole_values(spark):
    df = spark.createDataFrame([("266",), ("3.0",), ("",), ("x",), ("2.5",), (None,), (" 12",)], "v string")
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [266, 3, None, None, None, None, 12]


def test_json_number_coercion(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("",), ("NaN",), ("3.5",), (None,), ("Infinity",)], "v string")
    rows = df.select(json_int("v"), json_double("v")).collect()
    assert [r[0] for r in rows] == [1, 1, None, None, None, None, None]
    assert [r[1] for r in rows] == [1.0, 1.0, None, None, 3.5, None, None]


def test_three_duration_rules(spark):
    start, end = dt.datetime(2019, 10, 1, 0, 0, 59), dt.datetime(2019, 10, 1, 0, 1, 1)
    df = spark.createDataFrame([(start, end), (end, start)], "s timestamp_ntz, e timestamp_ntz")
    rows = df.select(elapsed_whole("s", "e", "SECOND"), elapsed_whole("s", "e", "MINUTE"),
                     minutes_crossed("s", "e"), elapsed_hours("s", "e")).collect()
    assert tuple(rows[0][:3]) == (2, 0, 1)
    assert abs(rows[0][3] - 2 / 3600) < 1e-12
    assert tuple(rows[1][:3]) == (-2, 0, -1)


def test_durations_ignore_session_time_zone(spark):
    # A zoneless span across a daylight-saving change keeps its wall-clock length.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 1, 59, 59), dt.datetime(2019, 3, 10, 3, 0, 1))],
                                   "s timestamp_ntz, e timestamp_ntz")
        assert df.select(elapsed_whole("s", "e", "SECOND")).first()[0] == 3602
        assert df.select(minutes_crossed("s", "e")).first()[0] == 61
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fingerprint_without_separator_collides(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "123")], "a string, b string")
    plain = [r[0] for r in df.select(fingerprint_hex("a", "b")).collect()]
    assert plain[0] == plain[1] == plain[2]
    assert len(plain[0]) == 32 and plain[0] == plain[0].lower()
    separated = [r[0] for r in df.select(fingerprint_hex("a", "b", sep="|")).collect()]
    assert len(set(separated)) == 3


def test_surrogate_key_marks_nulls(spark):
    df = spark.createDataFrame([("B1", None), ("B1", "")], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] != keys[1]
    expected = spark.sql("select md5('B1-_dbt_utils_surrogate_key_null_')").first()[0]
    assert keys[0] == expected


def test_payment_descriptions(spark):
    df = spark.createDataFrame([("1",), ("7",), (None,), ("x",), ("6",)], "p string")
    got = [r[0] for r in df.select(payment_description("p")).collect()]
    assert got == ["Credit card", "EMPTY", "EMPTY", "EMPTY", "Voided trip"]


def test_zone_label_leaves_out_nulls(spark):
    df = spark.createDataFrame([("Unknown", None), ("Airfield", "Liberty Airfield")], "b string, z string")
    assert [r[0] for r in df.select(zone_label("b", "z")).collect()] == ["Unknown/", "Airfield/Liberty Airfield"]


def test_utc_text_parse_is_zone_independent(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2019-10-01 00:00:00",), ("bad",), (None,)], "t string")
        got = df.select(F.unix_timestamp(utc_text_to_timestamp("t"))).collect()
        assert [r[0] for r in got] == [1569888000, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_epoch_conversions(spark):
    from farebox.functions import from_epoch_ms, from_epoch_seconds

    df = spark.createDataFrame([("1000.9",), ("86400",), ("x",), (None,)], "v string")
    rows = df.select(F.unix_micros(from_epoch_ms("v")), F.unix_seconds(from_epoch_seconds("v"))).collect()
    assert [r[0] for r in rows] == [1_000_000, 86_400_000, None, None]
    assert [r[1] for r in rows] == [None, 86400, None, None]
