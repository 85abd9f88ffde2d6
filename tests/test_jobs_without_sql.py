"""Jobs whose result SQL cannot state, checked against brute-force answers.

Approximate sketches are checked against exact counts and ranks; streaming
jobs against a batch run of the same transform and against a simulation of
watermark lateness in arrival order; publishing and database loads by round
trip.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from farebox.plans import feeds, models, stream_jobs, trip_reports
from tests.compare import duck, rows_of
from tests.conftest import data_dir

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    """The data folder: the regular tables, then the ones with nulls and repeats."""
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_approx_distinct_trips_within_five_percent(spark, sf001, con):
    got = {r[0]: r[1] for r in trip_reports.run_approx_distinct_trips_by_file(spark, sf001).collect()}
    exact = con.sql("SELECT filename, count(*) FROM (SELECT DISTINCT filename, VendorID, tpep_pickup_datetime, "
                    "tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance "
                    "FROM yellow_trips) GROUP BY 1").fetchall()
    assert set(got) == {f for f, _ in exact}
    for f, n in exact:
        assert abs(got[f] - n) <= 0.05 * n


def test_approx_distinct_pickups_within_five_percent(spark, sf001, con):
    got = {r[0]: r[1] for r in trip_reports.run_approx_distinct_pickups_by_day(spark, sf001).collect()}
    exact = con.sql("SELECT CAST(tpep_pickup_datetime AS DATE), count(DISTINCT PULocationID) FROM yellow_trips "
                    "GROUP BY 1").fetchall()
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_fare_percentiles_rank_error(spark, sf001, con):
    got = trip_reports.run_approx_monthly_fare_percentiles(spark, sf001).collect()
    fares = defaultdict(list)
    for s, y, m, f in con.sql(f"SELECT service_type, trip_year, trip_month, CAST(fare_amount AS DOUBLE) "
                              f"FROM ({models.FACT_TRIPS_SQL}) WHERE fare_amount > 0 AND trip_distance > 0 "
                              f"AND payment_type_description IN ('Cash', 'Credit card')").fetchall():
        fares[(s, y, m)].append(f)
    assert {(r[0], r[1], r[2]) for r in got} == set(fares)
    for r in got:
        values = fares[(r[0], r[1], r[2])]
        for p, v in zip((0.90, 0.95, 0.97), r[3:]):
            assert v in values
            assert sum(x < v for x in values) / len(values) <= p + 0.01
            assert sum(x <= v for x in values) / len(values) >= p - 0.01


def _messages(con, topic):
    return con.sql(f"SELECT msg_id, broker_ts, value FROM trip_messages WHERE topic = '{topic}' "
                   f"AND value IS NOT NULL ORDER BY broker_ts, msg_id").fetchall()


def _obj(value):
    try:
        v = json.loads(value)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    return int(d)


def _millis_time(v):
    try:
        d = Decimal(str(v).strip())
    except (InvalidOperation, TypeError):
        return None
    if not d.is_finite():
        return None
    return EPOCH + dt.timedelta(milliseconds=int(d))


def _late_allowance(events, slack: dt.timedelta, horizon):
    """Per message: late if the largest earlier event time minus ``slack`` reaches ``horizon(t)``."""
    best, late = None, []
    for t in events:
        late.append(t is not None and best is not None and best - slack >= horizon(t))
        if t is not None:
            best = t if best is None else max(best, t)
    return late, best


def test_tumbling_counts_follow_lateness_rule(spark, sf001, con):
    got = {(r[0].replace(tzinfo=None), r[1]): r[2] for r in
           stream_jobs.run_tumbling_test_counts(spark, sf001).collect()}
    msgs = [(_obj(v)) for _, _, v in _messages(con, "test-topic")]
    msgs = [m for m in msgs if m is not None]
    times = [_millis_time(m.get("event_timestamp")) for m in msgs]

    def window(t):
        return t.replace(second=0, microsecond=0)

    late, top = _late_allowance(times, dt.timedelta(seconds=1), lambda t: window(t) + dt.timedelta(minutes=1))
    full, lates = defaultdict(int), defaultdict(int)
    for m, t, is_late in zip(msgs, times, late):
        if t is None:
            continue
        key = (window(t), _int(m.get("test_data")))
        full[key] += 1
        lates[key] += is_late
    for key, n in full.items():
        c = got.get(key, 0)
        open_window = key[0] + dt.timedelta(minutes=1) > top - dt.timedelta(seconds=1)
        assert n - lates[key] <= c <= n or (open_window and c == 0)
        if lates[key] == 0 and not open_window:
            assert c == n
    assert set(got) <= set(full)


def _utc(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None


def test_sessions_follow_gap_and_lateness_rule(spark, sf001, con):
    gap, slack = dt.timedelta(minutes=5), dt.timedelta(seconds=5)
    msgs = [m for m in (_obj(v) for _, _, v in _messages(con, "green-trips")) if m is not None]
    events = [(_int(m.get("PULocationID")), _int(m.get("DOLocationID")), _utc(m.get("lpep_dropoff_datetime")))
              for m in msgs]
    late, top = _late_allowance([e[2] for e in events], slack, lambda t: t + gap)
    by_key, tainted = defaultdict(list), set()
    for (pu, do, t), is_late in zip(events, late):
        if t is not None:
            by_key[(pu, do)].append(t)
            if is_late:
                tainted.add((pu, do))
    expected = set()
    for (pu, do), ts in by_key.items():
        ts.sort()
        start = end = ts[0]
        n = 1
        for t in ts[1:]:
            if t - end <= gap:
                end, n = t, n + 1
            else:
                expected.add((start, end, pu, do, n))
                start = end = t
                n = 1
        expected.add((start, end, pu, do, n))
    for run in (stream_jobs.run_dropoff_sessions, stream_jobs.run_sessions_after_restart):
        got = {(r[0].replace(tzinfo=None), r[1].replace(tzinfo=None), r[2], r[3], r[4]) for r in
               run(spark, sf001).collect()}
        for s in expected:
            closed = s[1] + gap <= top - slack
            if (s[2], s[3]) not in tainted and closed:
                assert s in got
        for s in got - expected:
            assert (s[2], s[3]) in tainted


def test_published_messages_parse_back(spark, sf001, con):
    values = [json.loads(r[0]) for r in stream_jobs.run_publish_trip_messages(spark, sf001).collect()]
    rows = con.sql("SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), "
                   "strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), PULocationID, DOLocationID, "
                   "passenger_count, trip_distance, tip_amount FROM green_trips "
                   "WHERE filename = 'green_tripdata_2019-10.csv'").fetchall()
    keys = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
            "passenger_count", "trip_distance", "tip_amount"]
    assert all(sorted(v) == sorted(keys) for v in values)
    got = sorted((tuple(v[k] for k in keys) for v in values), key=str)
    want = sorted(((a, b, _int(c), _int(d), e, f, g) for a, b, c, d, e, f, g in rows), key=str)
    assert got == want


def test_products_match_python_parse(spark, sf001, con):
    got = sorted((tuple(r) for r in feeds.run_products_keep_columns(spark, sf001).collect()), key=str)
    want = []
    for (body,) in con.sql("SELECT body FROM feed_documents WHERE feed = 'products'").fetchall():
        for p in json.loads(body)["products"]:
            row = []
            for k in ("brand", "price"):
                if k not in p:
                    row.append("N/A")
                elif p[k] is None or isinstance(p[k], str):
                    row.append(p[k])
                else:
                    row.append(repr(float(p[k])) if isinstance(p[k], float) else str(p[k]))
            want.append(tuple(row))
    assert got == sorted(want, key=str)


def test_build_all_models_counts(spark, sf001, con):
    counts = {r[0]: (r[1], r[2]) for r in models.build_all_models(spark, sf001).collect()}
    sql = {"stage_green": models.STAGE_GREEN_SQL, "stage_yellow": models.STAGE_YELLOW_SQL,
           "stage_fhv": models.STAGE_FHV_SQL, "dim_zones": models.DIM_ZONES_SQL,
           "fact_trips": models.FACT_TRIPS_SQL, "dim_fhv_trips": models.DIM_FHV_TRIPS_SQL,
           "quarterly_revenue_yoy": models.QUARTERLY_REVENUE_SQL,
           "monthly_fare_percentiles": models.MONTHLY_FARE_PERCENTILES_SQL,
           "fhv_route_p90_top2": models.FHV_ROUTE_P90_TOP2_SQL}
    assert set(counts) == set(sql)
    for name, q in sql.items():
        assert counts[name][1] == con.sql(f"SELECT count(*) FROM ({q})").fetchall()[0][0]
        assert counts[name][0] == ("view" if name.startswith("stage_") else "table")


def _station_rows(con):
    out = []
    for doc_id, body in con.sql("SELECT doc_id, body FROM feed_documents WHERE feed = 'station_status'").fetchall():
        doc = json.loads(body)

        def epoch(v):
            v = _int(v)
            return None if v is None else dt.datetime.fromtimestamp(v)

        for s in doc["data"]["stations"]:
            out.append((doc_id, epoch(doc.get("last_updated")), _int(doc.get("ttl")),
                        None if s.get("station_id") is None else str(s["station_id"]),
                        *[_int(s.get(f)) for f in feeds.STATION_INT_FIELDS], epoch(s.get("last_reported")),
                        *[s.get(f) if isinstance(s.get(f), bool) else None for f in feeds.STATION_BOOL_FIELDS]))
    return out


def test_station_rows_match_python_parse(spark, sf001, con):
    got = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
           for r in feeds.run_station_status_rows(spark, sf001).collect()]
    assert rows_of(got) == rows_of(_station_rows(con))


def test_latest_station_status_matches_python(spark, sf001, con):
    best = {}
    for r in _station_rows(con):
        doc_id, last_updated, station, last_reported = r[0], r[1], r[3], r[11]
        key = (last_reported is not None, last_reported or dt.datetime.min, last_updated, doc_id)
        if station not in best or key > best[station][0]:
            best[station] = (key, (station, doc_id, last_updated, last_reported, r[4], r[6], r[8], r[9]))
    got = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
           for r in feeds.run_station_latest_status(spark, sf001).collect()]
    assert rows_of(got) == rows_of(v for _, v in best.values())


def test_mean_price_matches_python(spark, sf001):
    from decimal import ROUND_HALF_UP

    projected = feeds.run_products_keep_columns(spark, sf001).collect()
    groups = defaultdict(list)
    for brand, price in projected:
        try:
            groups[brand].append(Decimal(price))
        except (InvalidOperation, TypeError):
            groups.setdefault(brand, [])
    want = {b: (sum(v) / len(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if v else None
            for b, v in groups.items()}
    got = {r[0]: r[1] for r in feeds.run_mean_price_by_brand(spark, sf001).collect()}
    assert got == want
