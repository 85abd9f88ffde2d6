"""Stored facts and marts brought up to date when new month files arrive.

A new file can only change the facts of the trips that it mentions: staging
keeps one row per vendor and pickup time, whichever file it stands in.  A refresh therefore
recomputes those trips from all raw rows on the same days, compares them with
the stored facts and stores the differences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import seconds_text, surrogate_key
from farebox.operators.change_table import ChangeTable
from farebox.operators.loads import day_ranges, on_days
from farebox.operators.storage import append_table
from farebox.plans import models
from farebox.plans.monthly_loads import SERVICES
from farebox.plans.trip_reports import MONTHLY_ZONE_REVENUE_SQL, monthly_zone_revenue
from farebox.session import read_table, work_dir

FACT_KEYS = ["service_type", "tripid"]
_STAGES = {"green": models.stage_green, "yellow": models.stage_yellow}


def fact_table(spark: SparkSession, root: str, facts: DataFrame) -> ChangeTable:
    """A table of trip facts under ``root`` that starts with ``facts``."""
    table = ChangeTable(spark, root, FACT_KEYS, facts.schema)
    table.replace(facts)
    return table


def _mentioned(raw: DataFrame, is_new: Column, service: str) -> tuple[DataFrame, DataFrame]:
    """The trips of the new files as fact keys, and all raw rows of those trips."""
    pickup = SERVICES[service]["pickup"]
    new = raw.where(is_new & F.col("VendorID").isNotNull())
    trips = new.select("VendorID", pickup).distinct()
    keys = trips.select(F.lit(service.capitalize()).alias("service_type"),
                        surrogate_key("VendorID", seconds_text(pickup)).alias("tripid")).distinct()
    rows = on_days(raw, day_ranges(new, pickup), [pickup]).join(trips, ["VendorID", pickup], "left_semi")
    return keys, rows.select(*raw.columns)


def refresh_facts(table: ChangeTable, green: DataFrame, yellow: DataFrame, zones: DataFrame, is_new: Column) -> DataFrame:
    """Bring stored facts up to date with all raw rows, of which ``is_new`` marks those not yet seen.

    Returns the differences as :meth:`ChangeTable.bring_to` gives them: none if
    the new rows bring no new trip and displace no kept row.
    """
    keys, staged = [], []
    for service, raw in (("green", green), ("yellow", yellow)):
        mentioned, rows = _mentioned(raw, is_new, service)
        keys.append(mentioned)
        staged.append(_STAGES[service](rows))
    return table.bring_to(models.fact_trips(*staged, models.dim_zones(zones)), within=keys[0].unionByName(keys[1]))


def run_fact_trips_refresh(spark: SparkSession, base_dir: str, arriving: str = "2020-12") -> DataFrame:
    """Store the facts without one month's files, then refresh them with those files and list what changes."""
    green, yellow, zones = (read_table(spark, base_dir, t) for t in ("green_trips", "yellow_trips", "taxi_zones"))
    is_new = F.col("filename").contains(arriving)
    known = ~F.coalesce(is_new, F.lit(False))
    before = models.fact_trips(models.stage_green(green.where(known)), models.stage_yellow(yellow.where(known)), models.dim_zones(zones))
    table = fact_table(spark, f"{work_dir(spark, 'fact_refresh')}/fact_trips", before)
    changes = refresh_facts(table, green, yellow, zones, is_new)
    return changes.select(*FACT_KEYS, F.col("action").alias("change"), F.col("before.total_amount").alias("old_total_amount"),
                          F.col("after.total_amount").alias("new_total_amount"))


#: Stored marts: key columns, the fact table that feeds each, and how.
MARTS: dict[str, tuple[list[str], str, Callable[[DataFrame], DataFrame]]] = {
    "quarterly_revenue_yoy": (["service_type", "year_quarter"], "taxi", models.quarterly_revenue),
    "monthly_fare_percentiles": (["service_type", "trip_year", "trip_month"], "taxi", models.fare_percentiles),
    "monthly_zone_revenue": (["revenue_zone", "revenue_month", "service_type"], "taxi", monthly_zone_revenue),
    "fhv_route_p90_monthly": (models.ROUTE_KEYS, "fhv", models.fhv_route_p90),
    "fhv_route_p90_top2": (["pickup_zone", "dropoff_zone", "p90_trip_duration"], "fhv",
                           lambda trips: models.slowest_routes(trips, 2019, 11, models.REPORT_PICKUP_ZONES)),
}


class StoredMarts:
    """The marts under ``root``, each a keyed table that a refresh changes where its rows differ."""

    def __init__(self, spark: SparkSession, root: str, taxi: DataFrame, fhv: DataFrame):
        self.tables = {}
        for name, mart in self._build(taxi, fhv).items():
            self.tables[name] = ChangeTable(spark, f"{root}/{name}", MARTS[name][0], mart.schema)
            self.tables[name].replace(mart)

    @staticmethod
    def _build(taxi: DataFrame, fhv: DataFrame) -> dict[str, DataFrame]:
        facts = {"taxi": taxi, "fhv": fhv}
        return {name: build(facts[source]) for name, (_, source, build) in MARTS.items()}

    def refresh(self, taxi: DataFrame, fhv: DataFrame) -> DataFrame:
        """Bring every mart to what the facts now give; returns its row counts before and after, and the rows that changed."""
        spark, report = taxi.sparkSession, []
        for name, mart in self._build(taxi, fhv).items():
            before = self.tables[name].read().count()
            actions = dict(self.tables[name].bring_to(mart).groupBy("action").count().collect())
            added, removed, changed = (actions.get(a, 0) for a in ("insert", "delete", "update"))
            report.append((name, before, before + added - removed, added, removed, changed))
        return spark.createDataFrame(report, "mart string, rows_before long, rows_after long, rows_added long, rows_removed long, rows_changed long")


def run_marts_refresh(spark: SparkSession, base_dir: str, arriving: str = "2020-12") -> DataFrame:
    """Store facts and marts without one month's files, take those files in, and count what changes in each mart."""
    green, yellow, fhv, zones = (read_table(spark, base_dir, t) for t in ("green_trips", "yellow_trips", "fhv_trips", "taxi_zones"))
    is_new = F.coalesce(F.col("filename").contains(arriving), F.lit(False))
    root, dim = work_dir(spark, "marts_refresh"), models.dim_zones(zones)
    taxi = fact_table(spark, f"{root}/fact_trips", models.fact_trips(
        models.stage_green(green.where(~is_new)), models.stage_yellow(yellow.where(~is_new)), dim))
    fhv_path = f"{root}/dim_fhv_trips"
    append_table(models.dim_fhv_trips(models.stage_fhv(fhv.where(~is_new)), dim), fhv_path)
    marts = StoredMarts(spark, f"{root}/marts", taxi.read(), spark.read.parquet(fhv_path))

    refresh_facts(taxi, green, yellow, zones, is_new)
    # For-hire staging keeps every row, so new files only add to the table.
    append_table(models.dim_fhv_trips(models.stage_fhv(fhv.where(is_new)), dim), fhv_path)
    return marts.refresh(taxi.read(), spark.read.parquet(fhv_path))


# Expected differences (DuckDB dialect): the facts of all files against those without the arriving month.
def _sql_before(sql: str) -> str:
    for table in ("green_trips", "yellow_trips", "fhv_trips"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE NOT contains(filename, '2020-12')) {table}")
    return sql


FACT_TRIPS_REFRESH_SQL = f"""
WITH old AS ({_sql_before(models.FACT_TRIPS_SQL)}), new AS ({models.FACT_TRIPS_SQL})
SELECT coalesce(n.service_type, o.service_type) AS service_type, coalesce(n.tripid, o.tripid) AS tripid,
       CASE WHEN o.tripid IS NULL THEN 'insert' WHEN n.tripid IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.total_amount AS old_total_amount, n.total_amount AS new_total_amount
FROM old o FULL JOIN new n ON o.service_type = n.service_type AND o.tripid = n.tripid
WHERE o.tripid IS NULL OR n.tripid IS NULL OR o IS DISTINCT FROM n"""


def _sql_mart(name: str, sql: str, numbers: list[str]) -> str:
    keys = " AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in MARTS[name][0])
    same = " AND ".join(f"(o.{c} IS NOT DISTINCT FROM n.{c} OR coalesce(abs(o.{c} - n.{c}) <= 1e-9 * greatest(abs(o.{c}), abs(n.{c})), false))"
                        for c in numbers) or "true"
    return f"""
SELECT '{name}' AS mart, count(o.here) AS rows_before, count(n.here) AS rows_after, count(*) FILTER (WHERE o.here IS NULL) AS rows_added,
       count(*) FILTER (WHERE n.here IS NULL) AS rows_removed, count(*) FILTER (WHERE o.here = n.here AND NOT ({same})) AS rows_changed
FROM (SELECT *, 1 AS here FROM ({_sql_before(sql)}) a) o FULL JOIN (SELECT *, 1 AS here FROM ({sql}) b) n ON {keys}"""


MARTS_REFRESH_SQL = "\nUNION ALL".join([
    _sql_mart("quarterly_revenue_yoy", models.QUARTERLY_REVENUE_SQL, ["quarterly_revenue", "previous_year_revenue", "yoy_growth"]),
    _sql_mart("monthly_fare_percentiles", models.MONTHLY_FARE_PERCENTILES_SQL, list(models.FARE_NAMES)),
    _sql_mart("monthly_zone_revenue", MONTHLY_ZONE_REVENUE_SQL, [
        "revenue_monthly_fare", "revenue_monthly_total_amount", "total_monthly_trips", "avg_monthly_passenger_count", "avg_monthly_trip_distance"]),
    _sql_mart("fhv_route_p90_monthly", models.FHV_ROUTE_P90_SQL, ["trips", "p90_trip_duration"]),
    _sql_mart("fhv_route_p90_top2", models.FHV_ROUTE_P90_TOP2_SQL, []),
])
