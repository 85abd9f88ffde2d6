"""Table storage on Parquet: existence checks, layouts and materialization.

Tables are Parquet folders on shared storage.  Path checks go through the
Hadoop FileSystem of the session, so the same code works on local disks, HDFS
and object stores.  Nothing here deletes data: replacing a table writes a new
version beside the old one, and plain writes refuse an existing folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def make_dir(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and those above it."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a file or folder that this library wrote."""
    fs, p = _fs_path(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def with_descriptions(schema: StructType, descriptions: Mapping[str, str]) -> StructType:
    """``schema`` with a ``comment`` in the metadata of each described column."""
    fields = []
    for f in schema.fields:
        meta = dict(f.metadata or {})
        if f.name in descriptions:
            meta["comment"] = descriptions[f.name]
        fields.append(StructField(f.name, f.dataType, f.nullable, meta))
    return StructType(fields)


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 descriptions: Mapping[str, str] | None = None) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` if absent.

    ``descriptions`` become column comments, stored with the Parquet schema.
    """
    if not path_exists(spark, path):
        typed = with_descriptions(schema, descriptions or {})
        spark.createDataFrame([], typed).write.mode("errorifexists").parquet(path)


def replace_table(df: DataFrame, path: str) -> str:
    """Make ``df`` the whole content of the table at ``path``; returns its folder.

    The content is written as a new version (see :class:`VersionedTable`), so
    the previous content is never deleted and readers never see a half-written
    table.  Read it with :func:`read_current`.
    """
    return VersionedTable(df.sparkSession, path).commit(df)


def read_current(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The current version of a table written with :func:`replace_table`."""
    return VersionedTable(spark, path).read(schema)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "table", location: str | None = None) -> DataFrame:
    """Store a query as a replaced table or a view named ``name``.

    ``kind='view'`` registers a temporary view (nothing is computed);
    ``kind='table'`` writes a new version of the Parquet table at ``location``
    and registers a view over the stored files, so later readers scan the
    table, not the query.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    if location is None:
        raise ValueError("a table needs a location")
    stored = spark.read.parquet(replace_table(df, location))
    stored.createOrReplaceTempView(name)
    return stored


def write_by_date(
    df: DataFrame,
    ts_col: str,
    path: str,
    date_col: str,
    cluster_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` partitioned by the date of ``ts_col``, clustered within dates.

    Rows are rebalanced on the date: hash-partitioned so each date's rows meet
    in few tasks (few files per date), while adaptive execution splits a
    partition that grows too large, so a date holding a large share of the
    rows is written by several tasks instead of one.  Unlike range
    partitioning this needs no sampling pass over the input.  Sorting on the
    cluster columns inside each date gives tight Parquet min/max statistics
    for them.
    """
    dated = df.withColumn(date_col, F.to_date(F.col(ts_col)))
    order: list[Column] = [F.col(date_col), *[F.col(c) for c in cluster_by]]
    laid_out = dated.hint("rebalance", date_col).sortWithinPartitions(*order)
    laid_out.write.mode(mode).partitionBy(date_col).parquet(path)


def rewrite_as_files(df: DataFrame, path: str, files: int) -> None:
    """Rewrite ``df`` as exactly ``files`` Parquet files of near-equal size.

    Round-robin repartitioning spreads rows evenly; an explicit partition count
    is not coalesced by adaptive execution.
    """
    df.repartition(files).write.mode("errorifexists").parquet(path)


class VersionedTable:
    """A Parquet table replaced by writing whole new versions.

    Parquet files cannot be updated in place and a path cannot be overwritten
    while it is being read, so an upsert writes ``v=<n+1>`` beside ``v=<n>`` and
    readers take the highest complete version.  A version is complete once its
    ``_SUCCESS`` marker exists, so a failed write is never read.  One writer at
    a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_dir(self.spark, self.root):
            if name.startswith("v=") and name[2:].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    found.append(int(name[2:]))
        return sorted(found)

    def current_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/v={versions[-1]}" if versions else None

    def read(self, schema: StructType | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"no version of {self.root} exists")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def commit(self, df: DataFrame) -> str:
        versions = self.versions()
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self.root}/v={nxt}"
        df.write.mode("errorifexists").parquet(path)
        return path
