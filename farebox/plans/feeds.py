"""JSON feed documents: station status rows and product projections.

Documents are parsed with Spark's ``VARIANT`` type, which keeps each JSON
value's kind (string, number, null, object), so absent keys, explicit nulls
and numbers sent as text can be told apart without any Python code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions import from_epoch_seconds, whole_number
from farebox.operators.relational import latest_row_per_key
from farebox.session import read_table, work_dir


def _field_text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def json_records(docs: DataFrame, array_path: str, keep: Sequence[str] = (),
                 doc_fields: dict[str, Column] | None = None) -> DataFrame:
    """One row per element of the array at ``array_path`` in ``docs.body``.

    The element is returned as a ``VARIANT`` column ``item``, with the ``keep``
    columns of the document.  ``doc_fields`` are expressions over the parsed
    document (column ``doc``), evaluated once per document before the
    explode, so element rows do not carry the whole document.  Documents that
    are not valid JSON give no rows; :func:`malformed_documents` finds them.
    """
    parsed = docs.select(*keep, F.try_parse_json("body").alias("doc"))
    items = F.try_variant_get(F.col("doc"), array_path, "array<variant>")
    extra = [expr.alias(name) for name, expr in (doc_fields or {}).items()]
    return parsed.select(*keep, *extra, items.alias("_items")) \
        .select(*keep, *(doc_fields or {}), F.explode("_items").alias("item"))


def malformed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose body is missing or not valid JSON."""
    return docs.where(F.try_parse_json("body").isNull())


STATION_INT_FIELDS = ["num_bikes_available", "num_bikes_disabled", "num_docks_available",
                      "num_docks_disabled", "is_installed", "is_renting", "is_returning"]
STATION_BOOL_FIELDS = ["eightd_has_available_keys", "is_charging"]


def station_rows(docs: DataFrame) -> DataFrame:
    """Typed rows, one per station report in ``station_status`` documents.

    Epoch seconds become instants (86400 is 1970-01-02 00:00:00 UTC); an absent
    or null field gives null.
    """
    status = docs.filter(F.col("feed") == "station_status")

    def epoch(v: Column, path: str) -> Column:
        return from_epoch_seconds(_field_text(v, path))

    doc = F.col("doc")
    rows = json_records(status, "$.data.stations", keep=["doc_id"], doc_fields={
        "last_updated": epoch(doc, "$.last_updated"),
        "ttl": whole_number(_field_text(doc, "$.ttl")),
    })
    item = F.col("item")
    return rows.select(
        "doc_id", "last_updated", "ttl",
        _field_text(item, "$.station_id").alias("station_id"),
        *[whole_number(_field_text(item, f"$.{f}")).alias(f) for f in STATION_INT_FIELDS],
        epoch(item, "$.last_reported").alias("last_reported"),
        *[F.try_variant_get(item, f"$.{f}", "boolean").alias(f) for f in STATION_BOOL_FIELDS],
    )


LATEST_STATUS_COLUMNS = ["station_id", "doc_id", "last_updated", "last_reported",
                         "num_bikes_available", "num_docks_available", "is_installed", "is_renting"]


def latest_station_status(rows: DataFrame) -> DataFrame:
    """Per station, the report with the latest ``last_reported`` (nulls lose).

    Ties go to the later ``last_updated``, then the larger ``doc_id``.
    """
    slim = rows.select(*LATEST_STATUS_COLUMNS)
    return latest_row_per_key(slim, ["station_id"], ["last_reported", "last_updated", "doc_id"])


def decimal_text(number: Column) -> Column:
    """The shortest text of a double that reads back as it, without an exponent.

    Doubles outside the range of decimals (38 digits, 18 of them behind the
    point) keep their exponent.
    """
    short = number.cast("string")
    long = F.coalesce(*[
        F.when(places.cast("double") == number, places.cast("string"))
        for places in (short.try_cast("decimal(38,18)"), short.try_cast("decimal(38,1)"))])
    trimmed = F.regexp_replace(long, r"(\.\d+?)0+$", "$1")
    return F.when(short.contains("E"), F.coalesce(trimmed, short)).otherwise(short)


def parsed_decimal_text(number: Column) -> Column:
    """The digits of a number that JSON parsing kept as an exact decimal, given as plain text without closing zeros.

    One without a fraction was written like ``100.0``, or is too long for an
    integer; the latter stays as written.
    """
    as_written = number.contains(".") | number.try_cast("bigint").isNull()
    return F.when(as_written, number).otherwise(F.concat(number, F.lit(".0")))


def keep_columns(items: DataFrame, columns: Sequence[str], default: str = "N/A") -> DataFrame:
    """Project JSON records to ``columns`` as text.

    An absent key gives ``default``; an explicit JSON null stays null; strings
    are kept unchanged; numbers become decimal text with all of their digits, never in exponent form.
    """
    item = F.col("item")
    out = []
    for name in columns:
        sub = F.variant_get(item, f"$.{name}", "variant")
        kind = F.schema_of_variant(sub)
        text = (F.when(sub.isNull(), F.lit(default))
                .when(F.is_variant_null(sub), F.lit(None).cast("string"))
                .when(kind == "STRING", F.variant_get(sub, "$", "string"))
                .when(kind.startswith("DECIMAL"), parsed_decimal_text(F.variant_get(sub, "$", "string")))
                .when(kind.isin("DOUBLE", "FLOAT"), decimal_text(F.variant_get(sub, "$", "double")))
                .otherwise(F.variant_get(sub, "$", "string")))
        out.append(text.alias(name))
    return items.select(*out)


def product_records(docs: DataFrame) -> DataFrame:
    return json_records(docs.filter(F.col("feed") == "products"), "$.products")


def mean_price(products: DataFrame, brand: str = "brand", price: str = "price") -> DataFrame:
    """Mean numeric price per brand text, rounded half away from zero to cents.

    Prices that are not numbers (e.g. ``N/A``) are ignored; the mean is taken
    in decimal arithmetic so rounding is exact.
    """
    value = F.col(price).try_cast("decimal(38,10)")
    avg = F.round(F.avg(value), 2).cast("decimal(18,2)")
    return products.groupBy(brand).agg(avg.alias("avg_price")) \
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col(brand).asc_nulls_first())


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def land_station_status(docs: DataFrame, root: str) -> DataFrame:
    """Land the station rows under ``root`` and return them; documents that can't be parsed go to ``quarantine`` there.

    The documents are counted while they are read for either table; an error
    tells if one has gone missing between the two.
    """
    spark = docs.sparkSession
    status = docs.where("feed = 'station_status'")
    read, parsed, kept_out = Observation(), Observation(), Observation()
    usable = status.observe(read, F.count("*").alias("n")).where(F.try_parse_json("body").isNotNull()).observe(parsed, F.count("*").alias("n"))
    station_rows(usable).write.mode("errorifexists").parquet(f"{root}/station_status")
    malformed_documents(status).observe(kept_out, F.count("*").alias("n")).write.mode("errorifexists").parquet(f"{root}/quarantine")
    if read.get["n"] != parsed.get["n"] + kept_out.get["n"]:
        raise RuntimeError(f"read {read.get['n']} documents, parsed {parsed.get['n']}, kept out {kept_out.get['n']}")
    return spark.read.parquet(f"{root}/station_status")


def run_station_status_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land station rows as a table and return the landed table; documents that can't be parsed are stored beside it."""
    return land_station_status(read_table(spark, base_dir, "feed_documents"), work_dir(spark, "stations"))


def run_station_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest report of every station across all status feeds."""
    return latest_station_status(run_station_status_rows(spark, base_dir))


PRODUCT_COLUMNS = ("brand", "price")


def run_products_keep_columns(spark: SparkSession, base_dir: str,
                              columns: Sequence[str] = PRODUCT_COLUMNS) -> DataFrame:
    """Project products to ``columns``, write them as JSON and read them back."""
    projected = keep_columns(product_records(read_table(spark, base_dir, "feed_documents")), columns)
    path = f"{work_dir(spark, 'products')}/products_json"
    projected.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).json(path)


def run_mean_price_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean numeric product price per brand text, rounded to cents, largest first."""
    return mean_price(run_products_keep_columns(spark, base_dir))
