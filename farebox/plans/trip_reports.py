"""Reports over trip records: zone labels, counts, durations, marts and sketches.

Every report reads only the columns it needs (the Parquet scan is pruned) and
puts its row filters where Spark pushes them into the scan.  Zone lookups are
broadcast within Spark's size limit, and then the trip side is not shuffled.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import (
    elapsed_hours,
    elapsed_micros,
    elapsed_whole,
    epoch_micros,
    minutes_crossed,
    whole_number,
    zone_label,
)
from farebox.operators.quality import duplicate_report, null_counts
from farebox.operators.relational import approx_percentiles, least_row_per_key
from farebox.operators.storage import list_dir, materialize, rewrite_as_files, write_by_date
from farebox.operators.stretches import in_stretches, running
from farebox.plans import models as models_sql
from farebox.plans.models import (
    FARE_NAMES,
    FARE_PROBS,
    dim_fhv_trips_from,
    dim_zones,
    fact_trips_from,
    known_zones,
    priced_trips,
)
from farebox.plans.monthly_loads import SERVICES
from farebox.schemas import GREEN_COLUMNS, YELLOW_COLUMNS
from farebox.session import read_table, work_dir

# Approximate sketches are sized for about 1% relative standard error.
APPROX_RSD = 0.01


def on_day(ts: str, day: str) -> F.Column:
    """Rows whose zoneless timestamp falls on ``day`` (midnight to midnight).

    Written as a range on the raw column so the Parquet reader can skip row
    groups by their min/max statistics.
    """
    start = dt.date.fromisoformat(day)
    end = start + dt.timedelta(days=1)
    return (F.col(ts) >= F.lit(f"{start} 00:00:00").cast("timestamp_ntz")) & \
        (F.col(ts) < F.lit(f"{end} 00:00:00").cast("timestamp_ntz"))


def between_days(ts: str, first: str, last: str) -> F.Column:
    """Rows from ``first`` 00:00:00 through the whole of ``last``."""
    end = dt.date.fromisoformat(last) + dt.timedelta(days=1)
    return (F.col(ts) >= F.lit(f"{first} 00:00:00").cast("timestamp_ntz")) & \
        (F.col(ts) < F.lit(f"{end} 00:00:00").cast("timestamp_ntz"))


def _zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_zones")


# ---------------------------------------------------------------------------
# Zone joins
# ---------------------------------------------------------------------------


def with_zone_labels(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup and dropoff ids both match a zone, with labels.

    A location id matches when its text is a whole number equal to
    ``locationid``; ``''`` matches nothing.  Unknown zones are kept.
    """
    z = zones.select("locationid", zone_label("borough", "zone").alias("label"))
    pu = z.select(F.col("locationid").alias("_pu"), F.col("label").alias("pickup_loc"))
    do = z.select(F.col("locationid").alias("_do"), F.col("label").alias("dropoff_loc"))
    t = trips.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                     whole_number("PULocationID").alias("_pu_id"),
                     whole_number("DOLocationID").alias("_do_id"))
    joined = t.join(pu, t["_pu_id"] == pu["_pu"]).join(do, F.col("_do_id") == do["_do"])
    return joined.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                         "pickup_loc", "dropoff_loc")


def unknown_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup id is a whole number found in no zone.

    This is ``NOT IN (SELECT locationid ...)`` with its null rule made
    explicit: if any zone id were null nothing would be reported, so that case
    is checked first (one tiny aggregate) and the rest is a plain anti join,
    which Spark can broadcast or shuffle; no nested-loop join is needed.
    """
    has_null_id = zones.filter(F.col("locationid").isNull()).limit(1).count() > 0
    t = trips.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                     "PULocationID", "DOLocationID",
                     whole_number("PULocationID").alias("_pu_id"))
    if has_null_id:
        t = t.filter(F.lit(False))
    ids = zones.select(F.col("locationid").alias("_pu_id"))
    found = t.filter(F.col("_pu_id").isNotNull()).join(ids, "_pu_id", "left_anti")
    return found.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                        "PULocationID", "DOLocationID")


def revenue_by_pickup_zone(trips: DataFrame, zones: DataFrame, pickup_col: str, day: str,
                           minimum: float) -> DataFrame:
    """Sum of ``total_amount`` by pickup zone name on one day, above ``minimum``.

    Ids sharing a zone name form one group; largest first.
    """
    z = zones.select("locationid", "zone")
    day_trips = trips.filter(on_day(pickup_col, day)).select(
        whole_number("PULocationID").alias("locationid"), "total_amount")
    summed = day_trips.join(z, "locationid").groupBy(F.col("zone").alias("pickup_location")) \
        .agg(F.sum("total_amount").alias("added_amount"))
    return summed.filter(F.col("added_amount") > minimum).orderBy(F.col("added_amount").desc())


def least_frequent_pickups(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` least frequent pickup ids, then their zone names.

    ``qty`` counts non-null ids, so the null group has 0.  The limit comes
    before the zone join (ids without a zone simply drop out), and is planned
    as a top-k: each task keeps only its ``k`` smallest groups.
    """
    counts = trips.groupBy("PULocationID").agg(F.count("PULocationID").alias("qty"))
    rarest = counts.orderBy(F.col("qty").asc(), F.col("PULocationID").asc_nulls_first()).limit(k)
    z = zones.select("locationid", "borough", "zone", "service_zone")
    joined = rarest.join(z, whole_number(rarest["PULocationID"]) == z["locationid"])
    return joined.select("PULocationID", "qty", "borough", "zone", "service_zone")


# Trip distance bands in miles: (label, lower bound exclusive, upper bound inclusive).
DISTANCE_BANDS = (
    ("up to 1 mile", None, 1.0),
    ("1 to 3 miles", 1.0, 3.0),
    ("3 to 7 miles", 3.0, 7.0),
    ("7 to 10 miles", 7.0, 10.0),
    ("over 10 miles", 10.0, None),
)


def distance_band(distance: str) -> F.Column:
    """The band of a trip distance; null (or NaN) distances have no band."""
    d = F.col(distance)
    expr = None
    for label, low, high in DISTANCE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (d > low)
        if high is not None:
            cond = cond & (d <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(~F.isnan(d), expr)


def trips_by_distance_band(trips: DataFrame, pickup: str, first: str, last: str) -> DataFrame:
    """Trips per distance band for pickups from ``first`` through ``last``.

    Every band is reported, with 0 when no trip falls in it.
    """
    counted = trips.filter(between_days(pickup, first, last)).groupBy(
        distance_band("trip_distance").alias("distance_band")).agg(F.count(F.lit(1)).alias("trips"))
    bands = trips.sparkSession.createDataFrame(
        [(i, label) for i, (label, _, _) in enumerate(DISTANCE_BANDS)], "band_order int, distance_band string")
    return bands.join(counted, "distance_band", "left").orderBy("band_order").select(
        "distance_band", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def longest_trip_day(trips: DataFrame, pickup: str) -> DataFrame:
    """The pickup day of the longest trip by distance (ties: the earliest pickup)."""
    best = F.max(F.struct(F.col("trip_distance").alias("d"), (-epoch_micros(pickup)).alias("p"),
                          F.to_date(pickup).alias("day")))
    return trips.filter(~F.isnan("trip_distance")).agg(best.alias("b")).select(
        F.col("b.day").alias("pickup_date"), F.col("b.d").alias("trip_distance"))


def largest_tip_dropoff(trips: DataFrame, zones: DataFrame, pickup: str, pickup_zone: str,
                        first: str, last: str) -> DataFrame:
    """For pickups in one zone and date range, the dropoff zone of the largest tip.

    Ties go to the dropoff zone name.  Both zone joins broadcast the lookup.
    """
    z = zones.select("locationid", "zone")
    picked = trips.filter(between_days(pickup, first, last)).select(
        whole_number("PULocationID").alias("_pu"), whole_number("DOLocationID").alias("_do"), "tip_amount")
    pu = z.filter(F.col("zone") == pickup_zone).select(F.col("locationid").alias("_pu"))
    do = z.select(F.col("locationid").alias("_do"), F.col("zone").alias("dropoff_zone"))
    joined = picked.join(pu, "_pu").join(do, "_do").filter(~F.isnan("tip_amount"))
    top = joined.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("tip_amount"))
    order = [F.col("tip_amount").desc(), F.col("dropoff_zone").asc_nulls_last()]
    return top.orderBy(*order).limit(1)


# ---------------------------------------------------------------------------
# Durations
# ---------------------------------------------------------------------------


def duration_measures(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Per trip: truncated seconds, fractional hours and minute boundaries crossed."""
    return trips.select(
        pickup, dropoff,
        elapsed_whole(pickup, dropoff, "SECOND").cast("bigint").alias("whole_seconds"),
        elapsed_hours(pickup, dropoff).alias("hours"),
        minutes_crossed(pickup, dropoff).alias("minutes_crossed"),
    )


def longest_trip(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """The longest trip in fractional hours, and the largest whole hours.

    One aggregation pass: the longest trip is the maximum of a struct ordered
    by duration, then earliest pickup, then earliest dropoff (negated epoch
    times), so no sort of the trips is needed.
    """
    dur = elapsed_micros(pickup, dropoff)
    best = F.max(F.struct(dur.alias("d"), (-epoch_micros(pickup)).alias("p"),
                          (-epoch_micros(dropoff)).alias("q"),
                          F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff")))
    out = trips.agg(best.alias("best"),
                    F.max(elapsed_whole(pickup, dropoff, "HOUR")).alias("whole_hours"))
    return out.select(
        F.col("best.pickup").alias(pickup), F.col("best.dropoff").alias(dropoff),
        (F.col("best.d") / F.lit(3_600_000_000.0)).alias("trip_duration_hours"),
        F.col("whole_hours").cast("bigint").alias("whole_hours"),
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _yellow(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "yellow_trips")


def _yellow_file(spark: SparkSession, base_dir: str, filename: str) -> DataFrame:
    return _yellow(spark, base_dir).filter(F.col("filename") == filename)


def run_trips_with_zone_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yellow trips with Borough/Zone labels at both ends."""
    return with_zone_labels(_yellow(spark, base_dir), _zones(spark, base_dir))


def run_trips_unknown_pickup_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yellow trips whose whole-number pickup id is in no zone."""
    return unknown_pickup_zone(_yellow(spark, base_dir), _zones(spark, base_dir))


def run_green_revenue_by_zone_on_day(spark: SparkSession, base_dir: str,
                                     day: str = "2019-10-18", minimum: float = 13000) -> DataFrame:
    """Green revenue by pickup zone name on one day, above a minimum."""
    green = read_table(spark, base_dir, "green_trips")
    return revenue_by_pickup_zone(green, _zones(spark, base_dir), "lpep_pickup_datetime", day, minimum)


def run_yellow_trips_on_day(spark: SparkSession, base_dir: str, day: str = "2019-10-15") -> DataFrame:
    """Yellow trips that started on one day."""
    trips = _yellow(spark, base_dir).filter(on_day("tpep_pickup_datetime", day))
    return trips.agg(F.count(F.lit(1)).alias("trips"))


MONTH_FILE = "yellow_tripdata_2019-10.csv"


def run_longest_trip_hours(spark: SparkSession, base_dir: str, filename: str = MONTH_FILE) -> DataFrame:
    """The longest trip of a month file in hours, and the largest whole hours."""
    return longest_trip(_yellow_file(spark, base_dir, filename), "tpep_pickup_datetime",
                        "tpep_dropoff_datetime")


def run_least_frequent_pickup_zones(spark: SparkSession, base_dir: str,
                                    filename: str = MONTH_FILE) -> DataFrame:
    """The ten least frequent pickup ids of a month file, with zone names."""
    return least_frequent_pickups(_yellow_file(spark, base_dir, filename), _zones(spark, base_dir))


def run_distinct_pickup_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct pickup location texts over all yellow trips."""
    return _yellow(spark, base_dir).agg(F.count_distinct("PULocationID").alias("distinct_pickups"))


def run_zero_fare_trip_count(spark: SparkSession, base_dir: str) -> DataFrame:
    # -0.0 compares equal to 0.0; null never equals anything.
    """Yellow trips with a fare of exactly zero."""
    return _yellow(spark, base_dir).agg(F.count_if(F.col("fare_amount") == 0.0).alias("trips"))


def run_vendor_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yellow trips per vendor text."""
    return _yellow(spark, base_dir).groupBy("VendorID").agg(F.count(F.lit(1)).alias("trips"))


def run_vendors_in_dropoff_range(spark: SparkSession, base_dir: str, first: str = "2020-03-01",
                                 last: str = "2020-03-15") -> DataFrame:
    """Lay yellow trips out by dropoff date, clustered by vendor, then query a range.

    The date filter on the partition column prunes whole folders; the filter
    on the timestamp itself keeps the exact bounds.
    """
    path = f"{work_dir(spark, 'yellow_by_dropoff')}/yellow_by_dropoff"
    write_by_date(_yellow(spark, base_dir), "tpep_dropoff_datetime", path, "dropoff_date",
                  cluster_by=["VendorID"])
    stored = spark.read.parquet(path)
    in_range = stored.filter(F.col("dropoff_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
                             & between_days("tpep_dropoff_datetime", first, last))
    return in_range.select("VendorID").distinct()


def run_rewrite_month_parquet(spark: SparkSession, base_dir: str, filename: str = MONTH_FILE,
                              files: int = 4) -> DataFrame:
    """Rewrite a month file as four balanced Parquet files and read them back."""
    path = f"{work_dir(spark, 'yellow_month')}/yellow_month"
    month = _yellow_file(spark, base_dir, filename)
    rewrite_as_files(month, path, files)
    written = [n for n in list_dir(spark, path) if n.endswith(".parquet")]
    if len(written) != files:
        raise RuntimeError(f"expected {files} Parquet files, found {len(written)}")
    return spark.read.parquet(path)


def run_trip_duration_measures(spark: SparkSession, base_dir: str, filename: str = MONTH_FILE) -> DataFrame:
    """Per trip of a month file: whole seconds, hours and minutes crossed."""
    return duration_measures(_yellow_file(spark, base_dir, filename), "tpep_pickup_datetime",
                             "tpep_dropoff_datetime")


def run_green_trips_by_distance_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Green trips per distance band for pickups in October 2019."""
    return trips_by_distance_band(read_table(spark, base_dir, "green_trips"), "lpep_pickup_datetime",
                                  "2019-10-01", "2019-10-31")


def run_green_longest_trip_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pickup day of the longest green trip by distance."""
    return longest_trip_day(read_table(spark, base_dir, "green_trips"), "lpep_pickup_datetime")


# Pickup zone of the largest-tip report (a zone of the lookup; any name can be passed).
TIP_REPORT_PICKUP_ZONE = "Orchard Row"


def run_green_largest_tip_dropoff_zone(spark: SparkSession, base_dir: str,
                                       pickup_zone: str = TIP_REPORT_PICKUP_ZONE) -> DataFrame:
    """For green pickups in one zone in October 2019, the dropoff zone of the largest tip."""
    return largest_tip_dropoff(read_table(spark, base_dir, "green_trips"), _zones(spark, base_dir),
                               "lpep_pickup_datetime", pickup_zone, "2019-10-01", "2019-10-31")


def run_mean_trip_minutes_crossed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean minute boundaries crossed over all yellow trips."""
    minutes = minutes_crossed("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return _yellow(spark, base_dir).agg(F.avg(minutes.cast("double")).alias("avg_minutes"))


FILE_NAME_PATTERN = r"^(yellow|green|fhv)_tripdata_(\d{4})-(\d{2})\.csv$"


def run_file_rows_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per service and file year, from the file name, not the pickup time.

    Rows are counted per file name first (combined map-side), so the name is
    parsed once per file rather than once per row.
    """
    per_file = None
    for table in ("yellow_trips", "green_trips", "fhv_trips"):
        part = read_table(spark, base_dir, table).groupBy("filename").agg(F.count(F.lit(1)).alias("n"))
        per_file = part if per_file is None else per_file.unionByName(part)
    parsed = per_file.select(
        F.regexp_extract("filename", FILE_NAME_PATTERN, 1).alias("service"),
        F.regexp_extract("filename", FILE_NAME_PATTERN, 2).cast("int").alias("file_year"), "n")
    return parsed.groupBy("service", "file_year").agg(F.sum("n").cast("bigint").alias("rows"))


def run_yellow_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the raw yellow trips (NaN counts as missing)."""
    return null_counts(_yellow(spark, base_dir))


FHV_CANDIDATE_KEYS = {
    "dispatching_base_num,pickup_datetime": ["dispatching_base_num", "pickup_datetime"],
    "dispatching_base_num,pickup_datetime,dropOff_datetime":
        ["dispatching_base_num", "pickup_datetime", "dropOff_datetime"],
}


def run_fhv_duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each candidate key would mark as duplicates in the for-hire trips."""
    fhv = read_table(spark, base_dir, "fhv_trips").filter(F.col("dispatching_base_num").isNotNull())
    return duplicate_report(fhv, FHV_CANDIDATE_KEYS)


TRIP_TUPLE = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
              "DOLocationID", "fare_amount", "trip_distance"]


def run_approx_distinct_trips_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trips per monthly file from a HyperLogLog++ sketch.

    The sketch is built over the whole tuple as a struct, so null fields stay
    distinct from each other's positions; its state is a few kilobytes per
    file however many rows the file holds.
    """
    trip = F.struct(*[F.col(c) for c in TRIP_TUPLE])
    return _yellow(spark, base_dir).groupBy("filename").agg(
        F.approx_count_distinct(trip, APPROX_RSD).alias("approx_trips"))


def run_approx_distinct_pickups_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct pickup ids per pickup date."""
    trips = _yellow(spark, base_dir)
    return trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.approx_count_distinct("PULocationID", APPROX_RSD).alias("approx_pickups"))


def run_approx_monthly_fare_percentiles(spark: SparkSession, base_dir: str,
                                        models_dir: str | None = None) -> DataFrame:
    """Approximate p90/p95/p97 fares for every service and month."""
    rows = priced_trips(fact_trips_from(spark, base_dir, models_dir))
    return approx_percentiles(rows, ["service_type", "trip_year", "trip_month"], "fare_amount",
                              FARE_PROBS, FARE_NAMES, accuracy=10_000)


# ---------------------------------------------------------------------------
# Marts over the fact tables
# ---------------------------------------------------------------------------


def payment_type_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("service_type", "trip_year", "trip_month", "payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone and service."""
    month = F.trunc(F.to_date("pickup_datetime"), "month")
    return fact.groupBy(F.col("pickup_zone").alias("revenue_zone"), month.alias("revenue_month"),
                        "service_type").agg(
        F.sum("fare_amount").cast("decimal(28,2)").alias("revenue_monthly_fare"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue_monthly_total_amount"),
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        # Averaged as double: a decimal average would round the mean to 6 places.
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


def monthly_trip_counts(fact: DataFrame, dim_fhv: DataFrame) -> DataFrame:
    taxi = fact.groupBy("service_type", "trip_year", "trip_month").agg(F.count(F.lit(1)).alias("trips"))
    fhv = dim_fhv.groupBy("trip_year", "trip_month").agg(F.count(F.lit(1)).alias("trips")) \
        .select(F.lit("FHV").alias("service_type"), "trip_year", "trip_month", "trips")
    return taxi.unionByName(fhv)


# Environment setting that gives the default look-back of recent_trips.
DAYS_BACK_ENV = "FAREBOX_DAYS_BACK"


def resolve_days_back(days_back: int | None = None, default: int = 30) -> int:
    """The look-back in days: the argument, else the environment, else ``default``."""
    if days_back is not None:
        return int(days_back)
    env = os.environ.get(DAYS_BACK_ENV)
    if env not in (None, ""):
        return int(env)
    return default


def recent_trips(fact: DataFrame, as_of: str, days_back: int | None = None) -> DataFrame:
    """Trips picked up at or after midnight ``days_back`` days before ``as_of``."""
    start = dt.date.fromisoformat(as_of) - dt.timedelta(days=resolve_days_back(days_back))
    cutoff = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    return fact.filter(F.col("pickup_datetime") >= cutoff).select(
        "service_type", "tripid", "pickup_datetime", "total_amount")


def run_payment_type_summary(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """Trips and revenue per service, month and payment description."""
    return payment_type_summary(fact_trips_from(spark, base_dir, models_dir))


def run_monthly_zone_revenue(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """Monthly revenue mart per pickup zone and service, stored as a table."""
    mart = monthly_zone_revenue(fact_trips_from(spark, base_dir, models_dir))
    return materialize(mart, "monthly_zone_revenue", "table",
                       f"{work_dir(spark, 'monthly_zone_revenue')}/monthly_zone_revenue")


def run_monthly_trip_counts(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """Trips per month for green, yellow and for-hire services after staging."""
    return monthly_trip_counts(fact_trips_from(spark, base_dir, models_dir), dim_fhv_trips_from(spark, base_dir, models_dir))


def run_recent_fact_trips(spark: SparkSession, base_dir: str, as_of: str = "2020-12-31",
                          days_back: int | None = None, models_dir: str | None = None) -> DataFrame:
    """Trips picked up in the last N days before 2020-12-31 (N: argument, environment, 30)."""
    return recent_trips(fact_trips_from(spark, base_dir, models_dir), as_of, days_back)


def peak_trips(fhv: DataFrame, path: str) -> DataFrame:
    """The most trips each dispatching base had under way at one moment, and when first.

    Trips end before those that start the same second.  Rows that differ only
    in their file are one trip; those without a base or a later dropoff are
    left out.  ``path`` takes the changes per moment in order; a busy base is
    spread over tasks.
    """
    trips = (fhv.where("dispatching_base_num IS NOT NULL AND dropOff_datetime > pickup_datetime")
             .drop("filename").distinct())
    changes = (trips.select("dispatching_base_num", F.inline(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")), F.struct(F.col("dropOff_datetime").alias("at"), F.lit(-1).alias("change")))))
        .groupBy("dispatching_base_num", "at").agg(F.sum("change").alias("change")))
    under_way = running(in_stretches(changes, "dispatching_base_num", ["at"], path), "dispatching_base_num", "at", "change", "total")
    peaks = under_way.groupBy("dispatching_base_num").agg(F.min(F.struct((-F.col("total")).alias("total"), "at")).alias("peak"))
    return (trips.groupBy("dispatching_base_num").agg(F.count("*").alias("trips")).join(peaks, "dispatching_base_num")
            .select("dispatching_base_num", "trips", (-F.col("peak.total")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))


def run_fhv_peak_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most for-hire trips each base had under way at once: the least number of vehicles it needs."""
    return peak_trips(read_table(spark, base_dir, "fhv_trips"), f"{work_dir(spark, 'peak_trips')}/changes")


def account_for_rows(raw: DataFrame, zones: DataFrame, service: str) -> DataFrame:
    """What became of each delivered row of a service on its way into the trip facts, counted per file.

    A row is without a vendor, a copy of the row kept for its vendor and
    pickup time, a different trip lost to that row, kept but in an unknown
    zone, or in the facts.
    """
    keys = ["VendorID", SERVICES[service]["pickup"]]
    content = F.struct(*[c for c in raw.columns if c != "filename"])
    kept = least_row_per_key(raw.where("VendorID IS NOT NULL"), keys)
    known = known_zones(dim_zones(zones)).select("locationid").distinct()
    ends = (kept.select("filename", whole_number("PULocationID").alias("pickup"), whole_number("DOLocationID").alias("dropoff"))
            .join(known.toDF("pickup").withColumn("from_known", F.lit(1)), "pickup", "left")
            .join(known.toDF("dropoff").withColumn("to_known", F.lit(1)), "dropoff", "left"))
    stored = ends.groupBy("filename").agg(F.count("*").alias("kept"), F.count_if(F.expr("from_known + to_known = 2")).alias("in_facts"))
    compared = raw.select("filename", *keys, content.alias("content")).join(kept.select(*keys, content.alias("kept_content")), keys, "left")
    rows = compared.groupBy("filename").agg(
        F.count("*").alias("rows_read"), F.count_if(F.col("VendorID").isNull()).alias("without_vendor"),
        F.count_if(F.expr("content <=> kept_content")).alias("alike"))
    none = F.lit(0)
    kept_rows, in_facts = F.coalesce("kept", none), F.coalesce("in_facts", none)
    return rows.join(stored, "filename", "left").select(
        F.lit(service.capitalize()).alias("service_type"), "filename", "rows_read", "without_vendor", (F.col("alike") - kept_rows).alias("copies"),
        (F.col("rows_read") - F.col("without_vendor") - F.col("alike")).alias("lost_trips"), (kept_rows - in_facts).alias("unknown_zone"), in_facts.alias("in_facts"))


def run_trip_row_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file, how many rows reach the trip facts and why the others don't."""
    zones = read_table(spark, base_dir, "taxi_zones")
    green, yellow = (account_for_rows(read_table(spark, base_dir, f"{s}_trips"), zones, s) for s in ("green", "yellow"))
    return green.unionByName(yellow)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the reports return; the tests
# compare the Spark jobs with it.
# ---------------------------------------------------------------------------


def _sql_id(x: str) -> str:
    d = f"TRY_CAST({x} AS DECIMAL(38,9))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


TRIPS_WITH_ZONE_LABELS_SQL = f"""
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
       concat_ws('', pz.borough, '/', pz.zone) AS pickup_loc,
       concat_ws('', dz.borough, '/', dz.zone) AS dropoff_loc
FROM yellow_trips t
JOIN taxi_zones pz ON {_sql_id('t.PULocationID')} = pz.locationid
JOIN taxi_zones dz ON {_sql_id('t.DOLocationID')} = dz.locationid"""

TRIPS_UNKNOWN_PICKUP_ZONE_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, PULocationID, DOLocationID
FROM yellow_trips
WHERE {_sql_id('PULocationID')} NOT IN (SELECT locationid FROM taxi_zones)"""

GREEN_REVENUE_BY_ZONE_ON_DAY_SQL = f"""
SELECT z.zone AS pickup_location, sum(t.total_amount) AS added_amount
FROM green_trips t JOIN taxi_zones z ON {_sql_id('t.PULocationID')} = z.locationid
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2019-10-18' AND t.lpep_pickup_datetime < TIMESTAMP '2019-10-19'
GROUP BY 1 HAVING sum(t.total_amount) > 13000"""

YELLOW_TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-10-15' AND tpep_pickup_datetime < TIMESTAMP '2019-10-16'"""

LONGEST_TRIP_HOURS_SQL = """
WITH m AS (SELECT * FROM yellow_trips WHERE filename = 'yellow_tripdata_2019-10.csv')
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 3600000000.0 AS trip_duration_hours,
       (SELECT max(CAST(trunc(epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 3600000000.0) AS BIGINT))
          FROM m) AS whole_hours
FROM m
ORDER BY epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) DESC, tpep_pickup_datetime, tpep_dropoff_datetime
LIMIT 1"""

LEAST_FREQUENT_PICKUP_ZONES_SQL = f"""
WITH c AS (
  SELECT PULocationID, count(PULocationID) AS qty FROM yellow_trips
  WHERE filename = 'yellow_tripdata_2019-10.csv' GROUP BY 1
  ORDER BY qty, PULocationID NULLS FIRST LIMIT 10)
SELECT c.PULocationID, c.qty, z.borough, z.zone, z.service_zone
FROM c JOIN taxi_zones z ON {_sql_id('c.PULocationID')} = z.locationid"""

DISTINCT_PICKUP_LOCATIONS_SQL = "SELECT count(DISTINCT PULocationID) AS distinct_pickups FROM yellow_trips"

ZERO_FARE_TRIP_COUNT_SQL = "SELECT count(*) FILTER (WHERE fare_amount = 0) AS trips FROM yellow_trips"

VENDOR_TRIP_COUNTS_SQL = "SELECT VendorID, count(*) AS trips FROM yellow_trips GROUP BY 1"

VENDORS_IN_DROPOFF_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime >= TIMESTAMP '2020-03-01' AND tpep_dropoff_datetime < TIMESTAMP '2020-03-16'"""

REWRITE_MONTH_PARQUET_SQL = "SELECT * FROM yellow_trips WHERE filename = 'yellow_tripdata_2019-10.csv'"

TRIP_DURATION_MEASURES_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(trunc(epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 1000000.0) AS BIGINT) AS whole_seconds,
       epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 3600000000.0 AS hours,
       date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS minutes_crossed
FROM yellow_trips WHERE filename = 'yellow_tripdata_2019-10.csv'"""

MEAN_TRIP_MINUTES_CROSSED_SQL = """
SELECT avg(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) AS avg_minutes FROM yellow_trips"""

FILE_ROWS_BY_YEAR_SQL = """
WITH f AS (SELECT filename FROM yellow_trips UNION ALL SELECT filename FROM green_trips
           UNION ALL SELECT filename FROM fhv_trips)
SELECT regexp_extract(filename, '^(yellow|green|fhv)_tripdata_', 1) AS service,
       CAST(regexp_extract(filename, '_tripdata_([0-9]{4})-', 1) AS INTEGER) AS file_year,
       count(*) AS rows
FROM f GROUP BY 1, 2"""

YELLOW_NULL_COUNTS_SQL = """
UNPIVOT (
  SELECT count(*) FILTER (WHERE VendorID IS NULL) AS VendorID,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS tpep_pickup_datetime,
         count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS tpep_dropoff_datetime,
         count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
         count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance)) AS trip_distance,
         count(*) FILTER (WHERE RatecodeID IS NULL) AS RatecodeID,
         count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS store_and_fwd_flag,
         count(*) FILTER (WHERE PULocationID IS NULL) AS PULocationID,
         count(*) FILTER (WHERE DOLocationID IS NULL) AS DOLocationID,
         count(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
         count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS fare_amount,
         count(*) FILTER (WHERE extra IS NULL OR isnan(extra)) AS extra,
         count(*) FILTER (WHERE mta_tax IS NULL OR isnan(mta_tax)) AS mta_tax,
         count(*) FILTER (WHERE tip_amount IS NULL OR isnan(tip_amount)) AS tip_amount,
         count(*) FILTER (WHERE tolls_amount IS NULL OR isnan(tolls_amount)) AS tolls_amount,
         count(*) FILTER (WHERE improvement_surcharge IS NULL OR isnan(improvement_surcharge)) AS improvement_surcharge,
         count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) AS total_amount,
         count(*) FILTER (WHERE congestion_surcharge IS NULL OR isnan(congestion_surcharge)) AS congestion_surcharge,
         count(*) FILTER (WHERE filename IS NULL) AS filename
  FROM yellow_trips)
ON COLUMNS(*) INTO NAME column_name VALUE null_count"""

FHV_DUPLICATE_KEY_REPORT_SQL = """
WITH f AS (SELECT * FROM fhv_trips WHERE dispatching_base_num IS NOT NULL)
SELECT 'dispatching_base_num,pickup_datetime' AS candidate_key,
       (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT dispatching_base_num, pickup_datetime FROM f))
         AS duplicate_rows
UNION ALL
SELECT 'dispatching_base_num,pickup_datetime,dropOff_datetime',
       (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT dispatching_base_num, pickup_datetime,
                                                          dropOff_datetime FROM f))"""

_FACT_SQL = models_sql.FACT_TRIPS_SQL
_FHV_SQL = models_sql.DIM_FHV_TRIPS_SQL

PAYMENT_TYPE_SUMMARY_SQL = f"""
SELECT service_type, trip_year, trip_month, payment_type_description, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
FROM ({_FACT_SQL}) f GROUP BY 1, 2, 3, 4"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT pickup_zone AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type, CAST(sum(fare_amount) AS DECIMAL(28,2)) AS revenue_monthly_fare,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips, avg(passenger_count) AS avg_monthly_passenger_count,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_monthly_trip_distance
FROM ({_FACT_SQL}) f GROUP BY 1, 2, 3"""

MONTHLY_TRIP_COUNTS_SQL = f"""
SELECT service_type, trip_year, trip_month, count(*) AS trips FROM ({_FACT_SQL}) f GROUP BY 1, 2, 3
UNION ALL
SELECT 'FHV', trip_year, trip_month, count(*) FROM ({_FHV_SQL}) d GROUP BY 1, 2, 3"""

RECENT_FACT_TRIPS_SQL = f"""
SELECT service_type, tripid, pickup_datetime, total_amount FROM ({_FACT_SQL}) f
WHERE pickup_datetime >= TIMESTAMP '2020-12-01 00:00:00'"""

GREEN_TRIPS_BY_DISTANCE_BAND_SQL = """
WITH t AS (SELECT trip_distance FROM green_trips
           WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND lpep_pickup_datetime < TIMESTAMP '2019-11-01'),
b AS (SELECT * FROM (VALUES (0, 'up to 1 mile'), (1, '1 to 3 miles'), (2, '3 to 7 miles'),
                            (3, '7 to 10 miles'), (4, 'over 10 miles')) v(band_order, distance_band))
SELECT b.distance_band, (SELECT count(*) FROM t WHERE CASE b.band_order
    WHEN 0 THEN trip_distance <= 1 WHEN 1 THEN trip_distance > 1 AND trip_distance <= 3
    WHEN 2 THEN trip_distance > 3 AND trip_distance <= 7 WHEN 3 THEN trip_distance > 7 AND trip_distance <= 10
    ELSE trip_distance > 10 END) AS trips
FROM b"""

GREEN_LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance FROM green_trips
WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)
ORDER BY trip_distance DESC, lpep_pickup_datetime LIMIT 1"""

GREEN_LARGEST_TIP_DROPOFF_ZONE_SQL = f"""
SELECT dz.zone AS dropoff_zone, max(t.tip_amount) AS tip_amount
FROM green_trips t
JOIN taxi_zones pz ON {_sql_id('t.PULocationID')} = pz.locationid
JOIN taxi_zones dz ON {_sql_id('t.DOLocationID')} = dz.locationid
WHERE pz.zone = 'Orchard Row' AND NOT isnan(t.tip_amount)
  AND t.lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND t.lpep_pickup_datetime < TIMESTAMP '2019-11-01'
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""

FHV_PEAK_TRIPS_SQL = """
WITH trips AS (SELECT DISTINCT * EXCLUDE (filename) FROM fhv_trips
               WHERE dispatching_base_num IS NOT NULL AND dropOff_datetime > pickup_datetime),
changes AS (SELECT dispatching_base_num AS b, moment, sum(change) AS change FROM (
    SELECT dispatching_base_num, pickup_datetime AS moment, 1 AS change FROM trips
    UNION ALL SELECT dispatching_base_num, dropOff_datetime, -1 FROM trips) GROUP BY 1, 2),
under_way AS (SELECT b, moment, sum(change) OVER (PARTITION BY b ORDER BY moment) AS n FROM changes),
peaks AS (SELECT b, n, moment, row_number() OVER (PARTITION BY b ORDER BY n DESC, moment) AS place FROM under_way)
SELECT b AS dispatching_base_num, (SELECT count(*) FROM trips WHERE dispatching_base_num = b) AS trips,
       CAST(n AS BIGINT) AS peak_trips, moment AS peak_at
FROM peaks WHERE place = 1"""


def _sql_accounting(service: str, columns: list[str]) -> str:
    pickup = SERVICES[service]["pickup"]
    order = ", ".join(f"{c} NULLS FIRST" for c in [*columns, "filename"])
    content = ", ".join(f"'{c}': {c}" for c in columns)
    known = "(SELECT locationid FROM taxi_zones WHERE borough <> 'Unknown')"
    return f"""
SELECT '{service.capitalize()}' AS service_type, filename, count(*) AS rows_read, count(*) FILTER (WHERE VendorID IS NULL) AS without_vendor,
       count(*) FILTER (WHERE place > 1 AND content IS NOT DISTINCT FROM kept) AS copies,
       count(*) FILTER (WHERE place > 1 AND content IS DISTINCT FROM kept) AS lost_trips,
       count(*) FILTER (WHERE place = 1 AND NOT known) AS unknown_zone, count(*) FILTER (WHERE place = 1 AND known) AS in_facts
FROM (SELECT *, CASE WHEN VendorID IS NOT NULL THEN row_number() OVER w END AS place, first_value(content) OVER w AS kept,
             coalesce({_sql_id('PULocationID')} IN {known} AND {_sql_id('DOLocationID')} IN {known}, false) AS known
      FROM (SELECT *, {{{content}}} AS content FROM {service}_trips)
      WINDOW w AS (PARTITION BY VendorID, {pickup} ORDER BY {order})) t
GROUP BY filename"""


TRIP_ROW_ACCOUNTING_SQL = f"{_sql_accounting('green', GREEN_COLUMNS)}\nUNION ALL{_sql_accounting('yellow', YELLOW_COLUMNS)}"
