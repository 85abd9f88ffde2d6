"""CSV files without a declared schema: every value has a say in its column's type.

One pass counts, for each column, the filled values and those that each type
can't hold.  Such counts add up over deliveries, so a later file changes a type
only through its own values and no earlier file is read again to find out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.storage import VersionedTable, append_table, list_dir
from farebox.sources.files import NO_NULL_TEXT

#: Types by preference with the Spark type that holds them; ``text`` holds everything.
STORED_AS = {"integer": "bigint", "double": "double", "timestamp": "timestamp_ntz", "text": "string"}
_DECIMAL = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_NOT_FINITE = r"(?i)\A(nan|[+-]?inf(inity)?)\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"


def _fits(value: Column) -> dict[str, Column]:
    return {"integer": value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
            "double": value.rlike(_DECIMAL) | value.rlike(_NOT_FINITE),
            "timestamp": value.rlike(_TIME) & value.try_cast("timestamp_ntz").isNotNull()}


def read_text_columns(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Headered CSV with every column as text, spaces kept; unquoted empty fields are null.

    Set ``multi_line`` if quoted fields hold line breaks; such files are not split.
    """
    return (spark.read.option("header", "true").option("escape", '"').option("nullValue", NO_NULL_TEXT)
            .option("multiLine", str(multi_line).lower()).csv(paths))


def type_summary(rows: DataFrame) -> DataFrame:
    """Per text column: ``place``, ``column_name``, ``filled_values`` and ``misfits`` by type."""
    names = rows.columns
    counts = []
    for i, name in enumerate(names):
        value = F.col(f"`{name}`")
        filled = value != ""
        counts.append(F.struct(
            F.lit(i).alias("place"), F.lit(name).alias("column_name"), F.count_if(filled).alias("filled_values"),
            F.struct(*[F.count_if(filled & ~fit).alias(kind) for kind, fit in _fits(value).items()]).alias("misfits")))
    return rows.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def inferred_types(summaries: DataFrame) -> DataFrame:
    """``place``, ``column_name``, ``filled_values`` and ``inferred_type`` from the summaries of all deliveries.

    The type is the first of integer, double and timestamp without a misfit,
    else text; a column without filled values is text.
    """
    kinds = [k for k in STORED_AS if k != "text"]
    total = summaries.groupBy("column_name").agg(
        F.min("place").alias("place"), F.sum("filled_values").alias("filled_values"),
        *[F.sum(f"misfits.{k}").alias(k) for k in kinds])
    fitting = F.coalesce(*[F.when((F.col("filled_values") > 0) & (F.col(k) == 0), F.lit(k)) for k in kinds], F.lit("text"))
    return total.select("place", "column_name", "filled_values", fitting.alias("inferred_type"))


def with_types(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Text columns as the inferred types; empty text is null in all but text columns."""
    return rows.select(*[
        F.col(f"`{name}`") if kind == "text" else F.nullif(F.col(f"`{name}`"), F.lit("")).cast(STORED_AS[kind]).alias(name)
        for name, kind in types.items()])


class UntypedCsvTable:
    """A table fed by CSV deliveries; its column types follow from all values delivered so far.

    ``root`` holds the delivered text, the type summary of each delivery and
    the typed table.  A delivery that leaves all types as they were is
    appended; one that changes a type makes a new version of the table.  One
    writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/typed")

    def columns(self) -> DataFrame:
        """The columns with their types and numbers of filled values, as :func:`inferred_types` gives them."""
        return inferred_types(self.spark.read.parquet(f"{self.root}/summaries"))

    def _types(self) -> dict[str, str]:
        return {r["column_name"]: r["inferred_type"] for r in self.columns().orderBy("place", "column_name").collect()}

    def load(self, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
        """Load one delivery and return the whole typed table; a column that a delivery lacks is null there."""
        known = self._types() if self.table.versions() else None
        delivery = f"{self.root}/text/delivery={len(list_dir(self.spark, f'{self.root}/text'))}"
        read_text_columns(self.spark, paths, multi_line).write.parquet(delivery)
        rows = self.spark.read.parquet(delivery)
        append_table(type_summary(rows), f"{self.root}/summaries")
        types = self._types()
        if types == known and set(rows.columns) == set(types):
            append_table(with_types(rows, types), self.table.current_path())
        else:
            everything = self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/text")
            self.table.commit(with_types(everything, types))
        return self.table.read()
