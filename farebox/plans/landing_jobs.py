"""Jobs that land data delivered as files or pages: typed CSV, external CSV
tables and paged API resources.  Each takes the delivered input's location."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import GREEN_SCHEMA, YELLOW_SCHEMA
from farebox.sources.api import land_records, read_pages
from farebox.sources.files import external_csv_table, incomplete_lines, read_typed_csv, source_file_name
from farebox.sources.untyped_csv import UntypedCsvTable
from farebox.session import work_dir


def load_typed_month(spark: SparkSession, csv_path: str, schema: str = YELLOW_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Load a monthly CSV into declared types; returns (rows, quarantined lines)."""
    root = work_dir(spark, "typed_csv")
    return read_typed_csv(spark, csv_path, schema, f"{root}/parsed", f"{root}/quarantine")


def rows_per_file(spark: SparkSession, glob: str, schema: str = GREEN_SCHEMA,
                  table: str = "green_tripdata_external", quarantine_path: str | None = None) -> DataFrame:
    """Row count and total amount per file of an external CSV table.

    The lines that the table leaves out are stored at ``quarantine_path``, if one is given.
    """
    ext = external_csv_table(spark, table, glob, schema)
    if quarantine_path:
        incomplete_lines(spark, glob, schema).write.parquet(quarantine_path)
    return ext.groupBy(source_file_name(".gz", "source_file").alias("filename")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("total_amount_sum"))


ISSUE_RECORD_SCHEMA = (
    "id bigint, number int, title string, state string, user_login string, labels array<string>, "
    "comments int, created_at timestamp_ntz, updated_at timestamp_ntz, closed_at timestamp_ntz, "
    "body string")


def land_issue_pages(spark: SparkSession, url: str, paginator: str = "page_number",
                     token: str | None = None) -> DataFrame:
    """Read every page of an issue resource, type the records and land them."""
    pages = read_pages(spark, url, paginator=paginator, token=token)
    records = pages.select(F.from_json("record", ISSUE_RECORD_SCHEMA,
                                       {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}).alias("r")) \
        .select("r.*")
    path = f"{work_dir(spark, 'issue_pages')}/issues"
    records.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def land_issue_records(spark: SparkSession, url: str, paginator: str = "page_number",
                       token: str | None = None) -> DataFrame:
    """Read every page of an issue resource and land the records as they come.

    Unlike :func:`land_issue_pages` no schema is declared: it is inferred,
    nested objects are flattened and names made snake_case.
    """
    pages = read_pages(spark, url, paginator=paginator, token=token)
    return land_records(spark, pages, f"{work_dir(spark, 'issue_records')}/issues")


def land_untyped(spark: SparkSession, deliveries: Mapping[str, str], root: str) -> DataFrame:
    """Load CSV folders without a declared schema into typed tables under ``root``, and report their columns.

    Returns ``source``, ``column_name``, ``inferred_type`` and ``filled_values``
    for every column of every source.
    """
    reports = []
    for source, path in deliveries.items():
        table = UntypedCsvTable(spark, f"{root}/{source}")
        table.load(path)
        reports.append(table.columns().select(F.lit(source).alias("source"), "column_name", "inferred_type", "filled_values"))
    return reduce(DataFrame.unionByName, reports)
