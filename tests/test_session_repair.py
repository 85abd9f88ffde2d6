"""Repaired sessions against a walk over the messages in plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from farebox.plans.session_repair import run_session_table_repair
from farebox.session import read_table
from tests.conftest import data_dir

GAP, DELAY = dt.timedelta(minutes=5), dt.timedelta(seconds=5)


def place(value) -> int | None:
    try:
        number = float(value) if not isinstance(value, bool) else None
    except (TypeError, ValueError):
        return None
    return int(number) if number is not None and number == number // 1 else None


def repaired(messages) -> list[tuple]:
    latest, trips = None, {}
    for _, _, value in sorted(messages, key=lambda m: m[:2]):
        try:
            trip = json.loads(value)
            at = dt.datetime.strptime(trip["lpep_dropoff_datetime"], "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError, KeyError):
            continue
        late = latest is not None and latest - DELAY >= at + GAP
        latest = max(latest or at, at)
        trips.setdefault((place(trip.get("PULocationID")), place(trip.get("DOLocationID"))), []).append((at, late))
    out = []
    for pair, rides in trips.items():
        sessions: list[list] = []
        for at, late in sorted(rides):
            if not sessions or at > sessions[-1][-1][0] + GAP:
                sessions.append([])
            sessions[-1].append((at, late))
        out += [(s[0][0], s[-1][0], *pair, len(s), sum(late for _, late in s)) for s in sessions]
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_every_trip_counts_however_late(spark, scale):
    messages = [tuple(r) for r in read_table(spark, data_dir(scale), "hub_messages").select("broker_ts", "msg_id", "value").collect()]
    got = run_session_table_repair(spark, data_dir(scale))
    assert sorted((tuple(r) for r in got.collect()), key=str) == repaired(messages)
    assert got.where("late_trips > 0").count() or scale == "odd"
