"""Lasting trip tables fed by delivered month files, with a ledger of every load.

A load parses one file, keeps the rows whose fingerprint the table lacks, and
stores them in a folder of its own.  The ledger entry written last is what makes
them part of the table.  A run that dies before it leaves a folder that nobody
reads, and the file is simply loaded again; there is no moment at which rows
are stored but not logged, or logged but not stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fingerprint_hex
from farebox.operators.loads import day_ranges, insert_new, on_days
from farebox.operators.storage import append_table, list_dir, path_exists
from farebox.plans.monthly_loads import SERVICE_SCHEMAS, SERVICES, fingerprint_fields
from farebox.sources.files import CORRUPT, NO_NULL_TEXT

LEDGER = ("load_number long, service string, filename string, folder string, rows_read long, rows_inserted long, "
          "rows_skipped long, lines_quarantined long, loaded_at timestamp")

#: Size of the row groups of a parsed file.
ROW_GROUP_BYTES = 16 << 20


class DeliveredTrips:
    """The trip table of one service under ``root``; one writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str, service: str):
        self.spark, self.service = spark, service
        self.root = f"{root.rstrip('/')}/{service}"
        self.pickup = SERVICES[service]["pickup"]
        self.columns = SERVICES[service]["columns"]
        self.schema = f"unique_row_id string, filename string, {SERVICE_SCHEMAS[service]}"

    def ledger(self) -> DataFrame:
        """One row per load, repeated loads of a file included."""
        path = f"{self.root}/ledger"
        return self.spark.read.schema(LEDGER).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], LEDGER)

    @cached_property
    def loads(self) -> list[tuple[str, str, int]]:
        """File name, folder and rows inserted of each logged load, in order; this object adds its own."""
        return [tuple(r) for r in self.ledger().orderBy("load_number").select("filename", "folder", "rows_inserted").collect()]

    def read(self) -> DataFrame:
        """The rows of all logged loads, each with its fingerprint and file name."""
        paths = [f"{self.root}/loads/{folder}/rows" for _, folder, inserted in self.loads if inserted]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def quarantine(self) -> DataFrame:
        """Lines that did not parse (``raw_line``) with their file's name, of all logged loads."""
        folders = [r["folder"] for r in self.ledger().where("lines_quarantined > 0").select("folder").collect()]
        paths = [f"{self.root}/loads/{folder}/parsed" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], "raw_line string, filename string")
        return (self.spark.read.parquet(*paths).where(F.col(CORRUPT).isNotNull())
                .select(F.col(CORRUPT).alias("raw_line"), "filename"))

    def parse(self, csv_path: str, filename: str) -> str:
        """Store the file's lines in the table's shape and return their folder; those that don't parse keep their raw text.

        This needs no earlier load, so several files may be parsed at once.
        """
        folder = uuid.uuid4().hex
        lines = (self.spark.read.schema(f"{SERVICE_SCHEMAS[self.service]}, {CORRUPT} string").option("header", "true")
                 .option("nullValue", NO_NULL_TEXT).option("mode", "PERMISSIVE")
                 .option("columnNameOfCorruptRecord", CORRUPT).csv(csv_path))
        # A gzip file becomes a single Parquet file, which later tasks share by its row groups.
        (lines.select(fingerprint_hex(*fingerprint_fields(self.service)).alias("unique_row_id"),
                      F.lit(filename).alias("filename"), *self.columns, CORRUPT)
         .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{self.root}/loads/{folder}/parsed"))
        return folder

    def load(self, csv_path: str, filename: str) -> int:
        """Load one delivered CSV file (plain or gzip); returns the number of rows inserted.

        A row is inserted if no row stored before this load has its
        fingerprint, so copies inside the file all are and a second load of the
        file inserts nothing.
        """
        return self.insert(self.parse(csv_path, filename), filename)

    def insert(self, folder: str, filename: str) -> int:
        """The second half of a load: insert the new rows of a parsed file.

        The table is read only on the days of the file's pickups.
        """
        path = f"{self.root}/loads/{folder}"
        parsed = self.spark.read.parquet(f"{path}/parsed")
        rows = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
        new = rows
        if any(inserted for _, _, inserted in self.loads):
            new = insert_new(on_days(self.read(), day_ranges(rows, self.pickup), [self.pickup]), rows, ["unique_row_id"])
        new.select("unique_row_id", "filename", *self.columns).write.parquet(f"{path}/rows")
        lines, quarantined = parsed.agg(F.count("*"), F.count(CORRUPT)).first()
        inserted = self.spark.read.schema(self.schema).parquet(f"{path}/rows").count()
        read = lines - quarantined
        self._log(filename, folder, read, inserted, read - inserted, quarantined)
        self.loads.append((filename, folder, inserted))
        return inserted

    def _log(self, filename: str, folder: str, *counts: int) -> None:
        entry = (len(self.loads) + 1, self.service, filename, folder, *counts, dt.datetime.now(dt.UTC))
        append_table(self.spark.createDataFrame([entry], LEDGER).coalesce(1), f"{self.root}/ledger")


def load_deliveries(spark: SparkSession, folders: Mapping[str, str], root: str) -> DataFrame:
    """Load the month files that the ledger lacks, in order of their names, and return the first load of every file.

    ``folders`` maps a service to the folder of its files, ``*.csv`` or
    ``*.csv.gz``.  The tables of the services don't depend on each other, so
    they are fed side by side.  A gzip file is read by a single task; files are
    therefore parsed side by side too, as many as there are cores, and only
    their rows are inserted one file after the other.  A later run goes on with
    the files that came since, or that a broken run did not get to.
    """

    def feed(service: str) -> None:
        trips = DeliveredTrips(spark, root, service)
        done = {filename for filename, _, _ in trips.loads}
        files = {file: file.removesuffix(".gz") for file in sorted(list_dir(spark, folders[service]))}
        due = {file: name for file, name in files.items() if name.endswith(".csv") and name not in done}
        parsers = ThreadPoolExecutor(max(2, spark.sparkContext.defaultParallelism))
        try:
            parsed = parsers.map(lambda file: trips.parse(f"{folders[service]}/{file}", due[file]), due)
            for name, folder in zip(due.values(), parsed, strict=True):
                trips.insert(folder, name)
        finally:
            parsers.shutdown(cancel_futures=True)

    with ThreadPoolExecutor(len(folders)) as pool:
        list(pool.map(feed, folders))
    ledgers = [DeliveredTrips(spark, root, service).ledger() for service in folders]
    logged = ledgers[0]
    for more in ledgers[1:]:
        logged = logged.unionByName(more)
    first = F.min_by(F.struct("rows_read", "rows_inserted", "rows_skipped"), "load_number").alias("load")
    return logged.groupBy("service", "filename").agg(first).select("service", "filename", "load.*")


# Expected ledger (DuckDB dialect) once all files are loaded by name: a fingerprint's rows are inserted by the first file that has it.
def _sql_ledger(service: str) -> str:
    fields = ", ".join(f"CAST({c} AS VARCHAR)" for c in fingerprint_fields(service))
    return f"""
SELECT '{service}' AS service, filename, count(*) AS rows_read, count(*) FILTER (WHERE filename = first_file) AS rows_inserted,
       count(*) FILTER (WHERE filename <> first_file) AS rows_skipped
FROM (SELECT filename, min(filename) OVER (PARTITION BY concat_ws('', {fields})) AS first_file FROM {service}_trips) t
GROUP BY filename"""


SCHEDULED_TRIP_LOADS_SQL = f"{_sql_ledger('green')}\nUNION ALL{_sql_ledger('yellow')}"
