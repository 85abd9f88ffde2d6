"""How far the word use of each source lies from that of the others in its language.

Every text becomes an exact sparse vector of term counts; the vectors are added
up per language and source.  Smoothed shares, as whole billionths, are then
compared term by term.  All terms that a source lacks have one share there, so
two sources are compared over the terms that they hold, not the vocabulary.
"""

from __future__ import annotations

import string

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import read_table, work_dir

MIN_DOCUMENTS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
#: ASCII characters that are no letters; they separate terms.
_BREAKS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters)


def _entries(lang: str, text: str) -> Column:
    """The terms of a text, each behind its language in hexadecimal and a colon; an empty term for adjacent breaks."""
    lowered = F.translate(text, string.ascii_uppercase + _BREAKS, string.ascii_lowercase + " " * len(_BREAKS))
    mark = F.concat(F.lit(" "), F.hex(lang), F.lit(":"))
    return F.split(F.replace(F.concat(F.lit(" "), lowered), F.lit(" "), mark), " ")


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Occurrences of every kept term: ``lang``, ``source``, ``entry``, ``term``, ``count``.

    ``docs`` has ``lang``, ``source`` and ``text``, none null.  A language keeps
    the terms that at least ``min_documents`` of its documents hold.  One
    vocabulary, of languages with terms, serves them all in one pass; ``entry``
    is the place in it.
    """
    entries = docs.select("lang", "source", _entries("lang", "text").alias("entries"))
    model = CountVectorizer(inputCol="entries", outputCol="vector", minDF=float(min_documents), vocabSize=2**31 - 1).fit(entries)
    names = docs.sparkSession.createDataFrame(list(enumerate(model.vocabulary)), "entry int, name string")
    kept = names.select("entry", F.substring_index("name", ":", -1).alias("term")).where("term != ''")
    vectors = model.transform(entries).select("lang", "source", F.unwrap_udt("vector").alias("vector"))
    sums = (vectors.select("lang", "source", F.inline(F.arrays_zip("vector.indices", "vector.values")))
            .toDF("lang", "source", "entry", "value").groupBy("lang", "source", "entry").agg(F.sum("value").cast("long").alias("count")))
    return sums.join(kept, "entry").select("lang", "source", "entry", "term", "count")


def _share(count: Column) -> Column:
    """The smoothed share of a term with ``count`` occurrences among ``total`` of ``terms`` kept ones; decimals can't overflow."""
    above = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", above, (F.col("total") + SMOOTHING * F.col("terms")).cast("decimal(19,0)"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum of absolute differences of shares, over all kept terms, for each source and each other one of its language.

    ``absent`` is the share of a term without occurrences.  The distance starts
    as if both sources lacked every term; each term that one of them holds then
    corrects it, and so does each term that both hold.
    """
    one = groups.select("lang", F.col("source").alias("a"), "terms", F.col("absent").alias("absent_a"))
    other = groups.select("lang", F.col("source").alias("b"), F.col("absent").alias("absent_b"))
    pairs = one.join(other, "lang").where("a != b")
    levels = shares.groupBy("lang", F.col("source").alias("a"), "share").agg(F.count("*").alias("held"))
    own = (pairs.join(levels, ["lang", "a"]).groupBy("lang", "a", "b")
           .agg(F.expr("sum(held * (abs(share - absent_b) - abs(absent_a - absent_b)))").alias("value")))
    left = shares.select("lang", "entry", F.col("source").alias("a"), F.col("share").alias("share_a"), F.col("absent").alias("absent_a"))
    right = shares.select("entry", F.col("source").alias("b"), F.col("share").alias("share_b"), F.col("absent").alias("absent_b"))
    both = (left.join(right, "entry").where("a < b").groupBy("lang", "a", "b").agg(F.expr(
        "sum(abs(share_a - share_b) - abs(share_a - absent_b) - abs(absent_a - share_b) + abs(absent_a - absent_b))").alias("value")))
    start = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"),
                         F.expr("coalesce(terms * abs(absent_a - absent_b), 0)").alias("value"))
    # Corrections hold for both directions of a pair.
    corrections = own.unionByName(both).select("lang", F.explode(F.expr("array(struct(a AS one, b AS other), struct(b AS one, a AS other))")).alias("pair"), "value")
    return (start.unionByName(corrections.select("lang", F.col("pair.one").alias("source"), F.col("pair.other").alias("item"), "value"))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def compare_sources(docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text",
                    min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of a language, and the terms that mark each source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` lists every other source of the language with its distance,
    greatest first; part ``term`` the ``top_terms`` terms whose share in the
    source lies furthest above that in the whole language.  Null texts,
    languages and sources count as empty ones.  A language without kept terms
    gives distances of 0 and no terms; repeated rows count each time.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "source-divergence")
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                         ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    term_counts(rows, min_documents).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    in_lang = counts.groupBy("lang", "entry").agg(F.sum("count").alias("lang_count"))
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs.drop("total"), "lang", "left")
              .withColumn("total", F.coalesce("total", F.lit(0))).withColumn("absent", _share(F.lit(0))))
    groups.write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count")))
    whole = in_lang.join(langs, "lang").select("entry", _share(F.col("lang_count")).alias("lang_share"))
    marking = (shares.join(whole, "entry").where("share > lang_share")
               .select("lang", "source", F.col("term").alias("item"), F.expr("share - lang_share").alias("value")))
    return _ranked(_pair_distances(groups, shares), "pair").unionByName(
        _ranked(marking, "term").where(F.col("rank") <= top_terms))


def run_compare_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances and marking terms of all sources of the documents."""
    return compare_sources(read_table(spark, base_dir, "documents"))
