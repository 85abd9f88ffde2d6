"""Trip models: staging views, the zone dimension, trip facts and marts.

Dependency order::

    green  -> stage_green  -+
    yellow -> stage_yellow -+-> fact_trips -> quarterly_revenue, fare_percentiles, ...
    zones  -> dim_zones    -+
                            +-> dim_fhv_trips -> fhv_route_p90, slowest_routes
    fhv    -> stage_fhv    -+

Staging casts raw text and numbers to one shared typed shape.  Zones are a
small lookup, which Spark broadcasts within its size limit; the trip side is
then not shuffled for the zone joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.types import IntegralType
from pyspark.sql import functions as F

from farebox.functions import (
    calendar_columns,
    elapsed_whole,
    payment_description,
    seconds_text,
    surrogate_key,
    whole_number,
)
from farebox.operators.relational import (
    exact_percentiles,
    least_row_per_key,
    top_n_per_group,
)
from farebox.operators.storage import materialize, read_current
from farebox.functions.expressions import SURROGATE_NULL as SURROGATE_NULL_SQL
from farebox.session import read_table, work_dir

MONEY = "decimal(18,2)"

# Columns of the staged green and yellow trips, in order.
STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount"]


def _as_int(raw: DataFrame, name: str) -> F.Column:
    """Integer value of a raw column: integer columns cast directly, text parsed."""
    if isinstance(raw.schema[name].dataType, IntegralType):
        return F.col(name).try_cast("int")
    return whole_number(name)


def _money(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY)


def _stage_taxi(raw: DataFrame, pickup: str, dropoff: str, trip_type, ehail_fee) -> DataFrame:
    kept = least_row_per_key(raw.filter(F.col("VendorID").isNotNull()), ["VendorID", pickup])
    payment = F.coalesce(_as_int(raw, "payment_type"), F.lit(0))
    return kept.select(
        surrogate_key("VendorID", seconds_text(pickup)).alias("tripid"),
        whole_number("VendorID").alias("vendorid"),
        whole_number("RatecodeID").alias("ratecodeid"),
        whole_number("PULocationID").alias("pickup_locationid"),
        whole_number("DOLocationID").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        _as_int(raw, "passenger_count").alias("passenger_count"),
        _money("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        _money("fare_amount").alias("fare_amount"),
        _money("extra").alias("extra"),
        _money("mta_tax").alias("mta_tax"),
        _money("tip_amount").alias("tip_amount"),
        _money("tolls_amount").alias("tolls_amount"),
        ehail_fee.alias("ehail_fee"),
        _money("improvement_surcharge").alias("improvement_surcharge"),
        _money("total_amount").alias("total_amount"),
        payment.alias("payment_type"),
        payment_description(payment, parsed=True).alias("payment_type_description"),
    )


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips: vendor present, one row per vendor and pickup time.

    Of rows sharing a vendor and pickup time, the least full row is kept.
    """
    return _stage_taxi(
        raw, "lpep_pickup_datetime", "lpep_dropoff_datetime",
        _as_int(raw, "trip_type"), _money("ehail_fee"),
    )


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips in the green shape, trip type 1 and no e-hail fee."""
    return _stage_taxi(
        raw, "tpep_pickup_datetime", "tpep_dropoff_datetime",
        F.lit(1).cast("int"), F.lit(0).cast(MONEY),
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Staged for-hire trips: base present; duplicates are kept on purpose."""
    kept = raw.filter(F.col("dispatching_base_num").isNotNull())
    return kept.select(
        surrogate_key("dispatching_base_num", seconds_text("pickup_datetime"),
                      seconds_text("dropoff_datetime")).alias("tripid"),
        whole_number("PUlocationID").alias("pickup_locationid"),
        whole_number("DOlocationID").alias("dropoff_locationid"),
        F.col("pickup_datetime").alias("pickup_datetime"),
        F.col("dropoff_datetime").alias("dropoff_datetime"),
        F.col("dispatching_base_num").alias("dispatching_base_num"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup with every ``Boro`` in ``service_zone`` replaced by ``Green``."""
    return zones.select(
        F.col("locationid").cast("int").alias("locationid"),
        "borough",
        "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zones(dim: DataFrame) -> DataFrame:
    """Zones whose borough is known (not ``Unknown``; a null borough also fails)."""
    return dim.filter(F.col("borough") != F.lit("Unknown"))


def _attach_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner-join both trip ends to ``zones``, adding borough and zone names."""
    z = zones.select("locationid", "borough", "zone")
    pu = z.select(F.col("locationid").alias("_pu_id"), F.col("borough").alias("pickup_borough"),
                  F.col("zone").alias("pickup_zone"))
    do = z.select(F.col("locationid").alias("_do_id"), F.col("borough").alias("dropoff_borough"),
                  F.col("zone").alias("dropoff_zone"))
    joined = trips.join(pu, trips["pickup_locationid"] == pu["_pu_id"], "inner")
    joined = joined.join(do, joined["dropoff_locationid"] == do["_do_id"], "inner")
    return joined.drop("_pu_id", "_do_id")


FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
    "trip_year", "trip_quarter", "trip_month", "year_quarter",
]


def fact_trips(green: DataFrame, yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """Green and yellow staged trips between known zones, with calendar columns.

    The key is (service_type, tripid): the two services may share a tripid.
    """
    trips = (green.withColumn("service_type", F.lit("Green"))
             .unionByName(yellow.withColumn("service_type", F.lit("Yellow"))))
    joined = _attach_zones(trips, known_zones(dim))
    return joined.withColumns(calendar_columns("pickup_datetime")).select(*FACT_COLUMNS)


FHV_COLUMNS = [
    "tripid", "pickup_locationid", "dropoff_locationid", "pickup_borough", "pickup_zone",
    "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
    "dispatching_base_num", "sr_flag", "affiliated_base_number", "trip_year", "trip_month",
]


def dim_fhv_trips(fhv: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged for-hire trips between known zones, with year and month."""
    joined = _attach_zones(fhv, known_zones(dim))
    cal = calendar_columns("pickup_datetime")
    return joined.withColumns({"trip_year": cal["trip_year"], "trip_month": cal["trip_month"]}) \
        .select(*FHV_COLUMNS)


def quarterly_revenue(fact: DataFrame, years: Sequence[int] = (2020,)) -> DataFrame:
    """Revenue per service and quarter, four quarters back, and YoY growth.

    "Four quarters back" counts groups in ``year_quarter`` order, so a missing
    quarter shifts the comparison.  The year filter applies after the lag, as
    earlier years feed the comparison.  The window runs over the aggregated
    quarters (a few hundred rows), never over trips.
    """
    revenue = fact.groupBy("service_type", "year_quarter", "trip_year").agg(
        F.sum("total_amount").alias("quarterly_revenue"))
    w = Window.partitionBy("service_type").orderBy("year_quarter")
    prev = F.lag("quarterly_revenue", 4).over(w)
    with_prev = revenue.withColumn("previous_year_revenue", prev)
    prev_d = F.col("previous_year_revenue").cast("double")
    growth = F.when(
        F.col("previous_year_revenue") != 0,
        (F.col("quarterly_revenue") - F.col("previous_year_revenue")).cast("double") / prev_d * 100,
    )
    out = with_prev.withColumn("yoy_growth", growth)
    return out.filter(F.col("trip_year").isin(list(years))).select(
        "year_quarter", "service_type",
        F.col("quarterly_revenue").cast("decimal(28,2)").alias("quarterly_revenue"),
        F.col("previous_year_revenue").cast("decimal(28,2)").alias("previous_year_revenue"),
        "yoy_growth", F.col("trip_year").cast("int").alias("trip_year"),
    )


def priced_trips(fact: DataFrame) -> DataFrame:
    """Cash and card trips with a positive fare and distance."""
    return fact.filter(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin("Cash", "Credit card"))


def pickup_within(year: int, month: int | None = None) -> F.Column:
    """``pickup_datetime`` inside a year or month, as a range on the raw column.

    Equivalent to filtering on ``trip_year``/``trip_month``, but a plain range
    on the timestamp is pushed through the zone joins and the staging dedup
    down to the Parquet scan, where row groups outside it are skipped.
    """
    if month is None:
        first, nxt = f"{year:04d}-01-01", f"{year + 1:04d}-01-01"
    else:
        first = f"{year:04d}-{month:02d}-01"
        nxt = f"{year + (month == 12):04d}-{month % 12 + 1:02d}-01"
    ts = F.col("pickup_datetime")
    return (ts >= F.lit(f"{first} 00:00:00").cast("timestamp_ntz")) & \
        (ts < F.lit(f"{nxt} 00:00:00").cast("timestamp_ntz"))


FARE_PROBS = (0.90, 0.95, 0.97)
FARE_NAMES = ("p90_fare", "p95_fare", "p97_fare")


def fare_percentiles(fact: DataFrame, year: int | None = 2020, month: int | None = 4) -> DataFrame:
    """Exact p90, p95 and p97 fares per service and month.

    The month filter is on grouping columns, so it is applied before the
    aggregation.  ``None`` reports every month.
    """
    rows = priced_trips(fact)
    if year is not None:
        rows = rows.filter((F.col("trip_year") == year) & pickup_within(year, month))
    if month is not None:
        rows = rows.filter(F.col("trip_month") == month)
    return exact_percentiles(rows, ["service_type", "trip_year", "trip_month"], "fare_amount",
                             FARE_PROBS, FARE_NAMES)


def with_duration(dim_fhv: DataFrame) -> DataFrame:
    """Add ``trip_duration``: whole seconds, truncated; null without dropoff."""
    return dim_fhv.withColumn("trip_duration", elapsed_whole("pickup_datetime", "dropoff_datetime"))


ROUTE_KEYS = ["trip_year", "trip_month", "pickup_locationid", "dropoff_locationid"]


def fhv_route_p90(dim_fhv: DataFrame) -> DataFrame:
    """Exact p90 duration and trip count per month and location pair.

    Zone names depend on the location ids, so grouping by them too does not
    change the groups.
    """
    out = exact_percentiles(
        with_duration(dim_fhv), ROUTE_KEYS + ["pickup_zone", "dropoff_zone"], "trip_duration",
        [0.9], ["p90_trip_duration"], extra_aggs=[F.sum("_n").cast("bigint").alias("trips")])
    return out.select(*ROUTE_KEYS, "pickup_zone", "dropoff_zone", "trips", "p90_trip_duration")


def slowest_routes(dim_fhv: DataFrame, year: int, month: int, pickup_zones: Sequence[str],
                   n: int = 2) -> DataFrame:
    """For each named pickup zone, the ``n`` dropoff zones with the longest p90.

    Percentiles are per location id pair; pairs are then reduced to distinct
    (pickup zone, dropoff zone, p90) rows, since zones can share a name.
    Ties go to the dropoff zone name.  The zone and month filters precede the
    aggregation.
    """
    rows = dim_fhv.filter((F.col("trip_year") == year) & (F.col("trip_month") == month)
                          & pickup_within(year, month) & F.col("pickup_zone").isin(list(pickup_zones)))
    p90 = fhv_route_p90(rows).select("pickup_zone", "dropoff_zone", "p90_trip_duration").distinct()
    order = [F.col("p90_trip_duration").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last()]
    return top_n_per_group(p90, ["pickup_zone"], order, n)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def staged_green(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_green(read_table(spark, base_dir, "green_trips"))


def staged_yellow(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_yellow(read_table(spark, base_dir, "yellow_trips"))


def staged_fhv(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_fhv(read_table(spark, base_dir, "fhv_trips"))


def zone_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_zones(read_table(spark, base_dir, "taxi_zones"))


def fact_trips_from(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """fact_trips as :func:`build_all_models` stored it in ``models_dir``.

    Without ``models_dir`` it is computed from the raw tables in ``base_dir``.
    """
    if models_dir:
        return read_current(spark, f"{models_dir}/fact_trips")
    return fact_trips(staged_green(spark, base_dir), staged_yellow(spark, base_dir),
                      zone_dimension(spark, base_dir))


def dim_fhv_trips_from(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """dim_fhv_trips, stored or computed as in :func:`fact_trips_from`."""
    if models_dir:
        return read_current(spark, f"{models_dir}/dim_fhv_trips")
    return dim_fhv_trips(staged_fhv(spark, base_dir), zone_dimension(spark, base_dir))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return materialize(df, name, "table", f"{work_dir(spark, name)}/{name}")


def load_zone_seed(zones: DataFrame, path: str) -> DataFrame:
    """Replace the zone table at ``path`` with the lookup and return the stored table.

    Loading twice leaves the same rows, since the table is replaced.
    """
    typed = zones.select(F.col("locationid").cast("int").alias("locationid"), "borough", "zone",
                         "service_zone")
    return materialize(typed, "taxi_zone_lookup", "table", path)


def run_load_zone_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the zone lookup as a replaced table (twice, leaving one copy)."""
    path = f"{work_dir(spark, 'zone_seed')}/taxi_zone_lookup"
    zones = read_table(spark, base_dir, "taxi_zones")
    load_zone_seed(zones, path)
    return load_zone_seed(zones, path)


def run_stage_green(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged green trips as a view."""
    return materialize(staged_green(spark, base_dir), "stage_green", "view")


def run_stage_yellow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged yellow trips as a view, in the green shape."""
    return materialize(staged_yellow(spark, base_dir), "stage_yellow", "view")


def run_stage_fhv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged for-hire trips as a view, duplicates kept."""
    return materialize(staged_fhv(spark, base_dir), "stage_fhv", "view")


def run_dim_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zone dimension, stored as a table."""
    return _stored(spark, zone_dimension(spark, base_dir), "dim_zones")


def run_fact_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Green and yellow trips between known zones, stored as a table."""
    return _stored(spark, fact_trips_from(spark, base_dir), "fact_trips")


def run_dim_fhv_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """For-hire trips between known zones, stored as a table."""
    return _stored(spark, dim_fhv_trips_from(spark, base_dir), "dim_fhv_trips")


def run_quarterly_revenue_yoy(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """Quarterly revenue and year-over-year growth for 2020, stored as a table."""
    return _stored(spark, quarterly_revenue(fact_trips_from(spark, base_dir, models_dir)), "quarterly_revenue_yoy")


def run_monthly_fare_percentiles(spark: SparkSession, base_dir: str,
                                 models_dir: str | None = None) -> DataFrame:
    """Exact p90/p95/p97 fares per service for April 2020, stored as a table."""
    return _stored(spark, fare_percentiles(fact_trips_from(spark, base_dir, models_dir)), "monthly_fare_percentiles")


def run_monthly_fare_percentiles_all(spark: SparkSession, base_dir: str,
                                     models_dir: str | None = None) -> DataFrame:
    """The whole fare-percentile mart: exact p90/p95/p97 for every service and month."""
    mart = fare_percentiles(fact_trips_from(spark, base_dir, models_dir), year=None, month=None)
    return _stored(spark, mart, "monthly_fare_percentiles_all")


def run_fhv_route_p90_monthly(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """Exact p90 for-hire duration per month and location pair, stored as a table."""
    return _stored(spark, fhv_route_p90(dim_fhv_trips_from(spark, base_dir, models_dir)), "fhv_route_p90_monthly")


# Pickup zones whose slowest routes the November report lists.
REPORT_PICKUP_ZONES = ("Liberty Airfield", "Orchard Row", "Upper Eastbrook South")


def run_fhv_route_p90_top2(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """The two slowest dropoff zones of three pickup zones in November 2019, stored."""
    top = slowest_routes(dim_fhv_trips_from(spark, base_dir, models_dir), 2019, 11, REPORT_PICKUP_ZONES)
    return _stored(spark, top, "fhv_route_p90_top2")


def build_all_models(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """Build every model in dependency order and report each one's row count.

    Staging models are views; the dimension, fact and mart models are stored
    tables, and the marts read the stored fact tables rather than recomputing
    them.  Rebuilding writes fresh tables and gives the same counts.  Give
    ``models_dir`` to let later marts and reports read the stored tables.
    """
    root = models_dir or work_dir(spark, "models")
    built: list[tuple[str, str, DataFrame]] = []

    def table(df: DataFrame, name: str) -> DataFrame:
        stored = materialize(df, name, "table", f"{root}/{name}")
        built.append((name, "table", stored))
        return stored

    def view(df: DataFrame, name: str) -> DataFrame:
        v = materialize(df, name, "view")
        built.append((name, "view", v))
        return v

    green = view(staged_green(spark, base_dir), "stage_green")
    yellow = view(staged_yellow(spark, base_dir), "stage_yellow")
    fhv = view(staged_fhv(spark, base_dir), "stage_fhv")
    dim = table(zone_dimension(spark, base_dir), "dim_zones")
    fact = table(fact_trips(green, yellow, dim), "fact_trips")
    dim_fhv = table(dim_fhv_trips(fhv, dim), "dim_fhv_trips")
    table(quarterly_revenue(fact), "quarterly_revenue_yoy")
    table(fare_percentiles(fact), "monthly_fare_percentiles")
    table(slowest_routes(dim_fhv, 2019, 11, REPORT_PICKUP_ZONES), "fhv_route_p90_top2")

    counts = [(name, kind, df.count()) for name, kind, df in built]
    return spark.createDataFrame(counts, "model string, kind string, rows bigint")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw tables, stating what each model
# returns; the tests compare the Spark jobs with it.
# ---------------------------------------------------------------------------


def _sql_whole(x: str) -> str:
    d = f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,9))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


def _sql_payment(x: str) -> str:
    whens = " ".join(f"WHEN {code} THEN '{text}'" for code, text in
                     [(1, "Credit card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"),
                      (5, "Unknown"), (6, "Voided trip")])
    return f"(CASE {x} {whens} ELSE 'EMPTY' END)"


def _sql_stage(table: str, pickup: str, dropoff: str, trip_type: str, ehail: str, cols: str) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols.split(", "))
    money = {c: f"CAST({c} AS DECIMAL(18,2))" for c in _AMOUNTS + ["trip_distance"]}
    return f"""
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime({pickup}, '%Y-%m-%d %H:%M:%S')) AS tripid,
       {_sql_whole('VendorID')} AS vendorid, {_sql_whole('RatecodeID')} AS ratecodeid,
       {_sql_whole('PULocationID')} AS pickup_locationid, {_sql_whole('DOLocationID')} AS dropoff_locationid,
       {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime, store_and_fwd_flag,
       {_sql_whole('passenger_count')} AS passenger_count, {money['trip_distance']} AS trip_distance,
       {trip_type} AS trip_type, {money['fare_amount']} AS fare_amount, {money['extra']} AS extra,
       {money['mta_tax']} AS mta_tax, {money['tip_amount']} AS tip_amount,
       {money['tolls_amount']} AS tolls_amount, {ehail} AS ehail_fee,
       {money['improvement_surcharge']} AS improvement_surcharge, {money['total_amount']} AS total_amount,
       coalesce({_sql_whole('payment_type')}, 0) AS payment_type,
       {_sql_payment(f"coalesce({_sql_whole('payment_type')}, 0)")} AS payment_type_description
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup} ORDER BY {order}) AS rn
      FROM {table} WHERE VendorID IS NOT NULL) t
WHERE rn = 1"""


_GREEN_RAW_COLUMNS = ("VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, "
                      "RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, "
                      "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, "
                      "improvement_surcharge, total_amount, payment_type, trip_type, "
                      "congestion_surcharge, filename")
_YELLOW_RAW_COLUMNS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
                       "trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, "
                       "payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                       "improvement_surcharge, total_amount, congestion_surcharge, filename")

STAGE_GREEN_SQL = _sql_stage("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                             _sql_whole("trip_type"), "CAST(ehail_fee AS DECIMAL(18,2))",
                             _GREEN_RAW_COLUMNS)
STAGE_YELLOW_SQL = _sql_stage("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                              "1", "CAST(0 AS DECIMAL(18,2))", _YELLOW_RAW_COLUMNS)

STAGE_FHV_SQL = f"""
SELECT md5(coalesce(dispatching_base_num, '{SURROGATE_NULL_SQL}') || '-' ||
           coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '{SURROGATE_NULL_SQL}') || '-' ||
           coalesce(strftime(dropOff_datetime, '%Y-%m-%d %H:%M:%S'), '{SURROGATE_NULL_SQL}')) AS tripid,
       {_sql_whole('PUlocationID')} AS pickup_locationid, {_sql_whole('DOlocationID')} AS dropoff_locationid,
       pickup_datetime, dropOff_datetime AS dropoff_datetime, dispatching_base_num,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL"""

LOAD_ZONE_SEED_SQL = """
SELECT CAST(locationid AS INTEGER) AS locationid, borough, zone, service_zone FROM taxi_zones"""

DIM_ZONES_SQL = """
SELECT CAST(locationid AS INTEGER) AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones"""

FACT_TRIPS_SQL = f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_SQL}) g
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_SQL}) y),
z AS (SELECT * FROM ({DIM_ZONES_SQL}) d WHERE borough <> 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_locationid,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
       t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type, t.fare_amount, t.extra,
       t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
       t.payment_type, t.payment_type_description,
       CAST(year(t.pickup_datetime) AS INTEGER) AS trip_year,
       CAST(quarter(t.pickup_datetime) AS INTEGER) AS trip_quarter,
       CAST(month(t.pickup_datetime) AS INTEGER) AS trip_month,
       CAST(year(t.pickup_datetime) AS VARCHAR) || '/Q' || CAST(quarter(t.pickup_datetime) AS VARCHAR) AS year_quarter
FROM trips t
JOIN z pz ON t.pickup_locationid = pz.locationid
JOIN z dz ON t.dropoff_locationid = dz.locationid"""

DIM_FHV_TRIPS_SQL = f"""
WITH z AS (SELECT * FROM ({DIM_ZONES_SQL}) d WHERE borough <> 'Unknown')
SELECT f.tripid, f.pickup_locationid, f.dropoff_locationid, pz.borough AS pickup_borough,
       pz.zone AS pickup_zone, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       f.pickup_datetime, f.dropoff_datetime, f.dispatching_base_num, f.sr_flag,
       f.affiliated_base_number, CAST(year(f.pickup_datetime) AS INTEGER) AS trip_year,
       CAST(month(f.pickup_datetime) AS INTEGER) AS trip_month
FROM ({STAGE_FHV_SQL}) f
JOIN z pz ON f.pickup_locationid = pz.locationid
JOIN z dz ON f.dropoff_locationid = dz.locationid"""

QUARTERLY_REVENUE_SQL = f"""
WITH q AS (
  SELECT service_type, year_quarter, trip_year, sum(total_amount) AS quarterly_revenue
  FROM ({FACT_TRIPS_SQL}) f GROUP BY 1, 2, 3),
l AS (
  SELECT *, lag(quarterly_revenue, 4) OVER (PARTITION BY service_type ORDER BY year_quarter)
            AS previous_year_revenue
  FROM q)
SELECT year_quarter, service_type, CAST(quarterly_revenue AS DECIMAL(28,2)) AS quarterly_revenue,
       CAST(previous_year_revenue AS DECIMAL(28,2)) AS previous_year_revenue,
       CASE WHEN previous_year_revenue <> 0 THEN
         CAST(quarterly_revenue - previous_year_revenue AS DOUBLE)
         / CAST(previous_year_revenue AS DOUBLE) * 100 END AS yoy_growth,
       CAST(trip_year AS INTEGER) AS trip_year
FROM l WHERE trip_year = 2020"""

_PRICED_SQL = f"""
SELECT * FROM ({FACT_TRIPS_SQL}) f
WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')"""

MONTHLY_FARE_PERCENTILES_SQL = f"""
SELECT service_type, trip_year, trip_month,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90_fare,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95_fare,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97_fare
FROM ({_PRICED_SQL}) p WHERE trip_year = 2020 AND trip_month = 4
GROUP BY 1, 2, 3"""

MONTHLY_FARE_PERCENTILES_ALL_SQL = f"""
SELECT service_type, trip_year, trip_month,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90_fare,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95_fare,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97_fare
FROM ({_PRICED_SQL}) p
GROUP BY 1, 2, 3"""

FHV_ROUTE_P90_SQL = f"""
SELECT trip_year, trip_month, pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone,
       count(*) AS trips,
       quantile_cont(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE), 0.9)
         AS p90_trip_duration
FROM ({DIM_FHV_TRIPS_SQL}) d
GROUP BY 1, 2, 3, 4, 5, 6"""

FHV_ROUTE_P90_TOP2_SQL = f"""
WITH r AS (
  SELECT DISTINCT pickup_zone, dropoff_zone, p90_trip_duration
  FROM ({FHV_ROUTE_P90_SQL}) p
  WHERE trip_year = 2019 AND trip_month = 11
    AND pickup_zone IN ('Liberty Airfield', 'Orchard Row', 'Upper Eastbrook South'))
SELECT pickup_zone, dropoff_zone, p90_trip_duration FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_zone
                               ORDER BY p90_trip_duration DESC NULLS LAST, dropoff_zone) AS rn
  FROM r) t WHERE rn <= 2"""
