"""File sources: CSV (typed, with quarantine), external tables, Parquet, JSON.

Gzip CSV is read transparently; a gzip file is not splittable, so the read
parallelism comes from the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Null marker for CSV reads.  No field spells null, so only an unquoted empty
# field is null, while a quoted empty field ("") stays empty text.
NO_NULL_TEXT = "\u0000"


def read_csv(spark: SparkSession, paths: str | Sequence[str], infer: bool = True) -> DataFrame:
    """Headered CSV with inferred types (``infer``) or all columns as text."""
    return spark.read.option("header", "true").option("inferSchema", str(infer).lower()).csv(paths)


def source_file_name(strip_suffix: str = ".gz", column: str = "_metadata.file_name") -> Column:
    """The name of the file each row was read from, without ``strip_suffix``."""
    name = F.col(column)
    if strip_suffix:
        name = F.regexp_replace(name, rf"{strip_suffix.replace('.', '[.]')}$", "")
    return name


def read_typed_csv(spark: SparkSession, path: str | Sequence[str], schema: str, staging_path: str,
                   quarantine_path: str, file_name_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load headered CSV by position into declared types, quarantining bad lines.

    A line with too few or too many fields, or a value that does not parse as
    its column's type, is not loaded: its raw text goes to the quarantine
    table.  The parse is written once to ``staging_path`` (cutting the lineage,
    and because Spark refuses a query that reads only the corrupt-record
    column of a CSV scan), then split into (loaded rows, quarantined lines).
    Loaded plus quarantined equals the lines read; both folders must not
    exist yet.  With ``file_name_col``
    the loaded rows carry the name of their source file (without ``.gz``).
    """
    parsed = (spark.read.schema(f"{schema}, {CORRUPT} string").option("header", "true")
              .option("nullValue", NO_NULL_TEXT).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    if file_name_col:
        parsed = parsed.select("*", source_file_name(".gz").alias(file_name_col))
    parsed.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    columns = [c for c in staged.columns if c != CORRUPT]
    bad = staged.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"))
    bad.write.mode("errorifexists").parquet(quarantine_path)
    good = staged.filter(F.col(CORRUPT).isNull()).select(*columns)
    return good, spark.read.parquet(quarantine_path)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields of a raw CSV line (quoted commas ignored)."""
    unquoted = F.regexp_replace(line, r'"([^"\\]|\\.)*"', "")
    return F.size(F.split(unquoted, ",", -1))


def external_csv_table(spark: SparkSession, name: str, glob: str | Sequence[str], schema: str) -> DataFrame:
    """Query CSV files in place under ``name``, through one or more wildcards.

    Lines with surplus trailing fields are accepted (the extra fields are
    ignored); lines with too few fields are left out, and
    :func:`incomplete_lines` gives them.  Spark flags both kinds as malformed,
    so the raw line's field count tells them apart.  The view
    adds ``source_file``, the name of the file each row came from.
    """
    columns = [part.strip().split()[0] for part in schema.split(",")]
    df = (spark.read.schema(f"{schema}, {CORRUPT} string").option("header", "true")
          .option("nullValue", NO_NULL_TEXT).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT)
          # With pruned columns Spark does not notice that a line ends early.
          .option("columnPruning", "false").csv(glob))
    complete = F.col(CORRUPT).isNull() | (field_count(F.col(CORRUPT)) >= len(columns))
    table = df.filter(complete).select(*columns, F.col("_metadata.file_name").alias("source_file"))
    table.createOrReplaceTempView(name)
    return table


def incomplete_lines(spark: SparkSession, glob: str | Sequence[str], schema: str) -> DataFrame:
    """The lines that :func:`external_csv_table` leaves out: ``raw_line`` and ``source_file``."""
    lines = spark.read.text(glob).where(F.trim("value") != "")
    return (lines.where(field_count(F.col("value")) < len(schema.split(",")))
            .select(F.col("value").alias("raw_line"), F.col("_metadata.file_name").alias("source_file")))


def read_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One or many Parquet files or folders as one table."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.parquet(*paths)


ZONE_SEED_SCHEMA = "locationid int, borough string, zone string, service_zone string"


def read_seed_csv(spark: SparkSession, path: str, schema: str = ZONE_SEED_SCHEMA) -> DataFrame:
    """A small headered lookup CSV with declared types.

    Only an empty field is null: texts such as ``NA``, ``N/A`` or ``Unknown``
    stay text.
    """
    return (spark.read.schema(schema).option("header", "true").option("nullValue", "")
            .option("mode", "FAILFAST").csv(path))
