"""Idempotent monthly loads of trip files, backfills and load bookkeeping.

A monthly file is staged (emptied and refilled), every row gets a fingerprint
and its file name, and rows whose fingerprint the target lacks are appended:
an insert-only merge, so rerunning a month adds nothing.  A backfill over a
range of months is one set-based job with the same result as loading the
months one at a time in order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fingerprint_binary, fingerprint_hex
from farebox.operators.loads import day_ranges, earliest_source_rows, insert_new, late_copies, on_days
from farebox.operators.quality import reconcile_counts
from farebox.operators.storage import (
    VersionedTable,
    append_table,
    ensure_table,
    path_exists,
    replace_table,
)
from farebox.schemas import GREEN_COLUMNS, GREEN_SCHEMA, YELLOW_COLUMNS, YELLOW_SCHEMA
from farebox.session import read_table, work_dir
from farebox.sources.files import read_typed_csv

SERVICES = {
    "green": {"columns": GREEN_COLUMNS, "pickup": "lpep_pickup_datetime",
              "dropoff": "lpep_dropoff_datetime"},
    "yellow": {"columns": YELLOW_COLUMNS, "pickup": "tpep_pickup_datetime",
               "dropoff": "tpep_dropoff_datetime"},
}


def fingerprint_fields(service: str, binary: bool = False) -> list[str]:
    """Fields of the row fingerprint: vendor, both times, both locations, and
    (for the hex form) fare and distance."""
    s = SERVICES[service]
    fields = ["VendorID", s["pickup"], s["dropoff"], "PULocationID", "DOLocationID"]
    return fields if binary else fields + ["fare_amount", "trip_distance"]


def month_file(service: str, month: str) -> str:
    """Name of the monthly file of ``service`` for ``month`` (``YYYY-MM``)."""
    return f"{service}_tripdata_{month}.csv"


def month_range(first: str, last: str) -> list[str]:
    """Months ``first`` to ``last`` inclusive, as ``YYYY-MM``."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# Descriptions of the columns a load adds to the raw trip columns.
COLUMN_DESCRIPTIONS = {
    "unique_row_id": "MD5 fingerprint of the trip fields; rows with an equal id are one trip",
    "filename": "Monthly source file the row was loaded from",
}


class MonthlyLoader:
    """Insert-only monthly loads into a trip table.

    ``root`` holds the target and a staging table.  With ``binary`` the
    fingerprint is the 16-byte MD5 of five fields and the target is
    partitioned by pickup date, so the merge reads only the dates present in
    the month's rows.
    """

    def __init__(self, spark: SparkSession, root: str, service: str, binary: bool = False):
        self.spark = spark
        self.service = service
        self.binary = binary
        self.columns = SERVICES[service]["columns"]
        self.pickup = SERVICES[service]["pickup"]
        self.target = f"{root}/{service}_tripdata"
        self.staging = f"{root}/{service}_tripdata_staging"
        self.schema = None

    @property
    def partition_col(self) -> str | None:
        return "pickup_date" if self.binary else None

    def fingerprint(self, df: DataFrame) -> F.Column:
        fields = fingerprint_fields(self.service, self.binary)
        return fingerprint_binary(*fields) if self.binary else fingerprint_hex(*fields)

    def stage(self, rows: DataFrame, filename: F.Column | None = None) -> DataFrame:
        """Rows in the stored shape: fingerprint, file name, then the columns."""
        name = filename if filename is not None else F.col("filename")
        staged = rows.select(self.fingerprint(rows).alias("unique_row_id"),
                             name.alias("filename"), *self.columns)
        if self.partition_col:
            staged = staged.withColumn(self.partition_col, F.to_date(self.pickup))
        return staged

    def ensure_tables(self, sample: DataFrame) -> None:
        """Create target and staging tables with the staged schema if absent."""
        schema = sample.schema
        self.schema = schema
        if not path_exists(self.spark, self.target):
            if self.partition_col:
                self.spark.createDataFrame([], schema).write.partitionBy(self.partition_col) \
                    .parquet(self.target)
            else:
                ensure_table(self.spark, self.target, schema, COLUMN_DESCRIPTIONS)
        staging = VersionedTable(self.spark, self.staging)
        if not staging.versions():
            staging.commit(self.spark.createDataFrame([], schema))

    def _target(self) -> DataFrame:
        # The schema is given explicitly: an empty partitioned table has no
        # data files to infer it from.
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.target)

    def read(self) -> DataFrame:
        """The target table in its stored column order (without the partition column)."""
        return self._target().select("unique_row_id", "filename", *self.columns)

    def load(self, rows: DataFrame) -> int:
        """Load one file's rows; returns the number of rows inserted."""
        staged = self.stage(rows)
        self.ensure_tables(staged)
        # Staging is emptied and refilled: each load writes a fresh version.
        batch = self.spark.read.parquet(replace_table(staged, self.staging))
        # Rows with equal fingerprints have the same pickup time, null or not.
        columns = [self.pickup, *([self.partition_col] if self.partition_col else [])]
        near = on_days(self._target(), day_ranges(batch, self.pickup), columns)
        new = insert_new(near, batch, ["unique_row_id"])
        if self.partition_col:
            # Few files per date, and a hot date still split across tasks.
            new = new.hint("rebalance", self.partition_col)
        return self._append_counted(new)

    def _append_counted(self, rows: DataFrame) -> int:
        """Append ``rows`` to the target; returns how many were added.

        The count is the difference of the target's row counts, which Parquet
        answers from file footers, so the appended rows are not cached.
        One writer at a time is assumed.
        """
        before = self._target().count()
        writer = rows.write.mode("append")
        if self.partition_col:
            writer = writer.partitionBy(self.partition_col)
        writer.parquet(self.target)
        return self._target().count() - before

    def backfill(self, rows: DataFrame) -> int:
        """Load many files at once, as if loaded one by one in file-name order.

        A fingerprint is kept only from the earliest file holding it, all its
        copies there, and only if the target lacks it, so a rerun adds nothing.
        Both are found from the fingerprints alone, as 16 bytes each; the rows
        themselves stay where they are unless very many are to be left out.
        """
        staged = self.stage(rows)
        self.ensure_tables(staged)
        short = F.col("unique_row_id") if self.binary else F.unhex("unique_row_id")
        batch = staged.withColumn("_id", short)
        if not self._target().isEmpty():
            unseen = insert_new(self._target().select(short.alias("_id")), batch.select("_id"), ["_id"]).distinct()
            unseen = self.spark.read.parquet(replace_table(unseen, f"{self.target}_unseen"))
            if unseen.isEmpty():
                return 0
            batch = batch.join(unseen, "_id", "left_semi")
        late = self.spark.read.parquet(replace_table(late_copies(batch, "_id", "filename"), f"{self.target}_late"))
        return self._append_counted(earliest_source_rows(batch, "_id", "filename", late).select(*staged.columns))


SERVICE_SCHEMAS = {"green": GREEN_SCHEMA, "yellow": YELLOW_SCHEMA}


def load_month_file(spark: SparkSession, csv_path: str, service: str, root: str,
                    binary: bool = False) -> tuple[int, DataFrame]:
    """Load one delivered monthly CSV (plain or gzip) end to end.

    The file is read by position into the service's declared types; lines
    that do not parse go to a quarantine table of the run.  Each loaded row
    is stamped with its file's name (without ``.gz``), fingerprinted and
    merged insert-only into the trip table under ``root``.  Returns (rows
    inserted, quarantined lines).
    """
    run = f"{root}/_runs/{dt.datetime.now():%Y%m%d%H%M%S%f}"
    good, bad = read_typed_csv(spark, csv_path, SERVICE_SCHEMAS[service], f"{run}/parsed",
                               f"{run}/quarantine", file_name_col="filename")
    return MonthlyLoader(spark, root, service, binary).load(good), bad


def _raw(spark: SparkSession, base_dir: str, service: str) -> DataFrame:
    return read_table(spark, base_dir, f"{service}_trips")


def load_month_twice(spark: SparkSession, base_dir: str, service: str, initial: str, month: str,
                     binary: bool = False) -> DataFrame:
    """Start from ``initial``'s file, then load ``month``'s file twice."""
    raw = _raw(spark, base_dir, service)
    loader = MonthlyLoader(spark, work_dir(spark, f"load_{service}"), service, binary)
    loader.load(raw.filter(F.col("filename") == month_file(service, initial)))
    month_rows = raw.filter(F.col("filename") == month_file(service, month))
    if binary:
        # Query the month's rows in place through a view, as over an external table.
        view = f"{service}_tripdata_{month.replace('-', '_')}_ext"
        month_rows.createOrReplaceTempView(view)
        month_rows = spark.table(view)
    loader.load(month_rows)
    second = loader.load(month_rows)
    if second:
        raise RuntimeError(f"rerun of {month} inserted {second} rows")
    return loader.read()


def run_load_green_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start from the 2019-09 green file, then load 2019-10 twice; returns the target."""
    return load_month_twice(spark, base_dir, "green", "2019-09", "2019-10")


def run_load_yellow_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start from the 2019-12 yellow file, then load 2020-01 twice; returns the target."""
    return load_month_twice(spark, base_dir, "yellow", "2019-12", "2020-01")


def run_load_yellow_month_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yellow monthly load with binary fingerprints into a date-partitioned target."""
    return load_month_twice(spark, base_dir, "yellow", "2019-12", "2020-01", binary=True)


def backfill(spark: SparkSession, base_dir: str, service: str, first: str, last: str,
             root: str | None = None) -> MonthlyLoader:
    raw = _raw(spark, base_dir, service)
    files = [month_file(service, m) for m in month_range(first, last)]
    loader = MonthlyLoader(spark, root or work_dir(spark, f"backfill_{service}"), service)
    loader.backfill(raw.filter(F.col("filename").isin(files)))
    return loader


def run_backfill_yellow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the yellow files of 2019-01 to 2020-12 into an empty target, twice.

    The second run must add nothing.
    """
    root = work_dir(spark, "backfill_yellow")
    stored = backfill(spark, base_dir, "yellow", "2019-01", "2020-12", root).read().count()
    loader = backfill(spark, base_dir, "yellow", "2019-01", "2020-12", root)
    added = loader.read().count() - stored
    if added:
        raise RuntimeError(f"rerun of the backfill inserted {added} rows")
    return loader.read()


def run_reconcile_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per yellow file: source rows, rows the backfill stored, and rows skipped."""
    loader = backfill(spark, base_dir, "yellow", "2019-01", "2020-12")
    return reconcile_counts(_raw(spark, base_dir, "yellow").select("filename"),
                            loader.read().select("filename"), "filename")


# ---------------------------------------------------------------------------
# Release listings and the load manifest
# ---------------------------------------------------------------------------


class FileManifest:
    """The table of files already landed: ``name``, ``path``, ``loaded_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def initialize(self, snapshot: DataFrame) -> None:
        """Start the manifest from a listing of landed files, unless it exists already."""
        if path_exists(self.spark, self.path):
            return
        snapshot.select("name", "path", "loaded_at").write.mode("errorifexists").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def record(self, files: DataFrame, landing_root: str) -> None:
        """Append a row per file in ``files`` (column ``name``)."""
        rows = files.select(
            "name",
            F.concat(F.lit(landing_root.rstrip("/") + "/"), F.col("name")).alias("path"),
            F.localtimestamp().alias("loaded_at"))
        append_table(rows, self.path)


def pending_files(listing: DataFrame, manifest: DataFrame, release_tag: str,
                  name_contains: str) -> DataFrame:
    """Release files matching the filter whose name the manifest lacks.

    One row per name; a name listed twice keeps its smallest URL.
    """
    wanted = listing.filter((F.col("release_tag") == release_tag)
                            & F.col("name").contains(name_contains))
    new = wanted.join(manifest.select("name"), "name", "left_anti")
    return new.groupBy("name").agg(F.min("browser_download_url").alias("browser_download_url"))


LANDING_ROOT = "/landing/fhv"


def select_pending(spark: SparkSession, base_dir: str, manifest: FileManifest, root: str,
                   tag: str = "fhv", year: str = "2019") -> DataFrame:
    """Store the selection of release files that the manifest lacks.

    It is written out because the selection itself reads the manifest, which
    changes once the files have landed.
    """
    listing = read_table(spark, base_dir, "release_assets")
    pending_path = f"{root}/pending_{tag}_{year}_{dt.datetime.now():%Y%m%d%H%M%S%f}"
    pending_files(listing, manifest.read(), tag, year).write.mode("errorifexists").parquet(pending_path)
    return spark.read.parquet(pending_path)


def _manifest(spark: SparkSession, base_dir: str, root: str) -> FileManifest:
    manifest = FileManifest(spark, f"{root}/loaded_files")
    manifest.initialize(read_table(spark, base_dir, "loaded_files"))
    return manifest


def run_pending_release_files(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Pick the 2019 for-hire release files the manifest lacks, and record them.

    The manifest stays under ``root``, so that the next run there finds no file
    again; without one every run starts anew.
    """
    root = root or work_dir(spark, "releases")
    manifest = _manifest(spark, base_dir, root)
    pending = select_pending(spark, base_dir, manifest, root)
    manifest.record(pending, LANDING_ROOT)
    return pending


FHV_COLUMNS: Sequence[str] = ["dispatching_base_num", "pickup_datetime", "dropOff_datetime",
                              "PUlocationID", "DOlocationID", "SR_Flag", "Affiliated_base_number",
                              "filename"]


def land_release_rows(spark: SparkSession, rows: DataFrame, pending: DataFrame, target: str) -> None:
    """Append the rows of the pending files (file name plus ``.gz``) to ``target``.

    Files that ``target`` already holds are passed over: they landed in a run
    that ended before it could record them.
    """
    names = pending.select(F.col("name").alias("_release_name"))
    landed = rows.join(names, F.concat(F.col("filename"), F.lit(".gz")) == F.col("_release_name"),
                       "left_semi").select(*FHV_COLUMNS)
    if path_exists(spark, target):
        stored = spark.read.parquet(target).select("filename").distinct()
        landed = landed.join(stored, "filename", "left_anti").select(*FHV_COLUMNS)
    append_table(landed, target)


def run_fhv_release_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Land the rows of the pending for-hire files, then record the files in the manifest.

    Table and manifest stay under ``root`` for the next run; without one every
    run starts anew.
    """
    root = root or work_dir(spark, "fhv_release")
    manifest = _manifest(spark, base_dir, root)
    target = f"{root}/fhv_tripdata"
    pending = select_pending(spark, base_dir, manifest, root)
    land_release_rows(spark, read_table(spark, base_dir, "fhv_trips"), pending, target)
    manifest.record(pending, LANDING_ROOT)
    again = select_pending(spark, base_dir, manifest, root)
    if again.count():
        raise RuntimeError("manifest did not record the landed files")
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the loads leave in the target.
# ---------------------------------------------------------------------------


def _sql_fingerprinted(table: str, service: str) -> str:
    fields = ", ".join(f"CAST({c} AS VARCHAR)" for c in fingerprint_fields(service))
    cols = ", ".join(SERVICES[service]["columns"])
    return f"SELECT md5(concat_ws('', {fields})) AS unique_row_id, filename, {cols} FROM {table}"


def _sql_month_load(service: str, initial: str, month: str) -> str:
    return f"""
WITH t AS ({_sql_fingerprinted(f'{service}_trips', service)}),
init AS (SELECT * FROM t WHERE filename = '{month_file(service, initial)}')
SELECT * FROM init
UNION ALL
SELECT * FROM t WHERE filename = '{month_file(service, month)}'
  AND unique_row_id NOT IN (SELECT unique_row_id FROM init)"""


LOAD_GREEN_MONTH_SQL = _sql_month_load("green", "2019-09", "2019-10")
LOAD_YELLOW_MONTH_SQL = _sql_month_load("yellow", "2019-12", "2020-01")

BACKFILL_YELLOW_SQL = f"""
WITH t AS ({_sql_fingerprinted('yellow_trips', 'yellow')}
           WHERE filename BETWEEN 'yellow_tripdata_2019-01.csv' AND 'yellow_tripdata_2020-12.csv')
SELECT * EXCLUDE (first_file) FROM (
  SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM t) x
WHERE filename = first_file"""

RECONCILE_FILE_COUNTS_SQL = f"""
WITH s AS (SELECT filename, count(*) AS source_rows FROM yellow_trips GROUP BY 1),
l AS (SELECT filename, count(*) AS loaded_rows FROM ({BACKFILL_YELLOW_SQL}) b GROUP BY 1)
SELECT s.filename, s.source_rows, coalesce(l.loaded_rows, 0) AS loaded_rows,
       s.source_rows - coalesce(l.loaded_rows, 0) AS skipped_rows
FROM s LEFT JOIN l USING (filename)"""

PENDING_RELEASE_FILES_SQL = """
SELECT name, min(browser_download_url) AS browser_download_url FROM release_assets
WHERE release_tag = 'fhv' AND contains(name, '2019')
  AND name NOT IN (SELECT name FROM loaded_files)
GROUP BY name"""

FHV_RELEASE_LOAD_SQL = f"""
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
       Affiliated_base_number, filename
FROM fhv_trips WHERE filename || '.gz' IN (SELECT name FROM ({PENDING_RELEASE_FILES_SQL}) p)"""

LOAD_YELLOW_MONTH_PARTITIONED_SQL = f"""
WITH t AS (
  SELECT unhex(md5(concat_ws('', {", ".join(f"CAST({c} AS VARCHAR)" for c in fingerprint_fields("yellow", True))})))
           AS unique_row_id, filename, {", ".join(YELLOW_COLUMNS)}
  FROM yellow_trips),
init AS (SELECT * FROM t WHERE filename = 'yellow_tripdata_2019-12.csv')
SELECT * FROM init
UNION ALL
SELECT * FROM t WHERE filename = 'yellow_tripdata_2020-01.csv'
  AND unique_row_id NOT IN (SELECT unique_row_id FROM init)"""
