"""Builders of small raw trip frames for tests; unspecified fields are null."""

from __future__ import annotations

from farebox.schemas import GREEN_SCHEMA, YELLOW_SCHEMA

ZONES_SCHEMA = "locationid int, borough string, zone string, service_zone string"


def _frame(spark, schema: str, rows: list[dict], extra: str = ", filename string"):
    full = schema + extra
    names = [c.strip().split()[0] for c in full.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], full)


def green(spark, rows):
    return _frame(spark, GREEN_SCHEMA, rows)


def yellow(spark, rows):
    return _frame(spark, YELLOW_SCHEMA, rows)


def zones(spark, rows):
    return spark.createDataFrame(rows, ZONES_SCHEMA)
