"""Exact n-gram Jaccard join with adaptive multi-match prefixes.

Two texts link if their sets of word n-grams overlap enough.  With all n-grams
in one order, linked sets must share at least ``l`` of their first
``size - overlap + l`` n-grams, for any ``l``.  Rare n-grams come first.  Each
set picks the ``l`` with the lowest estimated cost: a longer prefix meets more
other sets, but more matches are asked of them before their sets are compared.

Links serve to find groups, so pairs inside a group that is already joined are
not compared: a round that compares each set with one central neighbour goes
first, and only pairs that it leaves apart go through the multi-match search.
No limit is set on groups or candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.text_scan import TextChunk, mix, sequence_hashes, text_chunks
from farebox.session import read_table, work_dir

#: Words in an n-gram, and the least share of n-grams that linked sets have in common, unless a caller says otherwise.
WORDS, PERCENT = 4, 85
#: Largest number of shared n-grams that a prefix may ask for, and the cost of comparing two sets against that of one match.
LEVELS, COMPARE_COST = 8, 20.0
#: Sketches of a set that are compared before its n-grams, and 64-bit words in each.
SKETCHES, SKETCH_WORDS = 2, 8
#: In the first pass a prefix asks for one more match for every so many n-grams.
FIRST_PASS_STEP = 20


def least_overlap(size, percent: int = PERCENT):
    """The least overlap of a linked pair that has a set of ``size``."""
    return -(-percent * size // 100)


def first_pass_matches(size):
    """Matches that the first pass asks for, which never fall as sets grow."""
    return 1 + size // FIRST_PASS_STEP


def ngram_sets(chunk: TextChunk, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams; a shorter text is one n-gram."""
    at, hashes = chunk.window_hashes(words)
    bounds = chunk.word_bounds
    whole = sequence_hashes(chunk.word_hashes, bounds[:-1], bounds[1:])
    cuts = np.searchsorted(at, bounds)
    sizes = np.diff(bounds)
    return [np.unique(hashes[a:b]) if b > a else whole[i:i + 1] if sizes[i] else hashes[:0]
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]


def set_key(ngrams: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([mix(ngrams).sum(dtype=np.uint64), mix(ngrams ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)]).tobytes()


def set_sketches(ngrams: np.ndarray) -> np.ndarray:
    """Bit maps of a set: each n-gram flips one bit in every sketch.

    Two sketches differ in no more bits than their sets do in n-grams.
    """
    bits = SKETCH_WORDS * 64
    at = [((ngrams >> np.uint64(9 * i + 3)) % np.uint64(bits)).astype(np.int64) + i * bits for i in range(SKETCHES)]
    flips = np.bincount(np.concatenate(at), minlength=SKETCHES * bits) % 2
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def read_sets(docs: DataFrame, prefix_only: bool, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The n-gram sets of ``id``, ``text_key`` and ``text``.

    Adds ``n``, ``key``, ``ngrams`` (all, or the first pass's prefix) and
    ``sketches`` (null with prefixes).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(2), lower=True):
                sets = ngram_sets(chunk, words)
                sizes = np.array([len(s) for s in sets])
                kept = sizes - least_overlap(sizes, percent) + first_pass_matches(sizes) if prefix_only else sizes
                held = [s[:k] for s, k in zip(sets, kept.tolist(), strict=True)]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in held])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, len(chunk)), batch.column(1).slice(chunk.first_row, len(chunk)),
                     pa.array(sizes), pa.array([set_key(s) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(held).view(np.int64))),
                     pa.array([None if prefix_only else set_sketches(s) for s in sets], pa.list_(pa.int64()))],
                    ["id", "text_key", "n", "key", "ngrams", "sketches"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text_key", "text").mapInArrow(
        run, f"id {kind}, text_key binary, n long, key binary, ngrams array<long>, sketches array<long>")


def _least_overlap(size: Column, percent: int) -> Column:
    return F.ceil(size * percent / 100)


def _short(key: str) -> Column:
    return F.xxhash64(key)


def possible_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keys of sets that share enough of their prefix with other sets to link with any."""
    prefixes = sets.where("n > 0 AND id IS NOT NULL").select(_short("key").alias("short"), F.explode("ngrams").alias("ngram"))
    shared = (prefixes.groupBy("ngram").agg(F.min("short").alias("low"), F.max("short").alias("high"))
              .where("low <> high").select("ngram"))
    matches = prefixes.join(shared, "ngram").groupBy("short").agg(F.count("*").alias("matches"))
    return (sets.where("n > 0 AND id IS NOT NULL").groupBy("key").agg(F.min("n").alias("n"), F.min("id").alias("id"))
            .withColumn("short", _short("key")).join(matches, "short")
            .where(F.col("matches") >= 1 + F.floor(_least_overlap(F.col("n"), percent) / FIRST_PASS_STEP)).select("key", "id"))


def prefix_entries(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The adaptive prefixes of ``key``, ``n`` and ``ngrams``: a row for each n-gram that other sets have too.

    ``own`` counts n-grams found in no other set, ``asked`` is the number of
    matches that the set chose, and ``level`` the least such number whose prefix
    holds the n-gram.
    """
    ngrams = sets.select("key", "n", F.explode("ngrams").alias("ngram"))
    shared = ngrams.groupBy("ngram").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (ngrams.join(shared, "ngram").groupBy("key", "n")
               .agg(F.array_sort(F.collect_list(F.struct("sets", "ngram"))).alias("shared"))
               .withColumn("own", F.col("n") - F.size("shared"))
               .withColumn("free", F.col("n") - _least_overlap(F.col("n"), percent) - F.col("own")).where("free >= 0"))

    def cost(level: Column) -> Column:
        met = F.aggregate(F.slice("shared", F.lit(1), (F.col("free") + level).cast("int")), F.lit(0.0), lambda s, x: s + x["sets"])
        return F.struct((met * (1 + COMPARE_COST / level)).alias("cost"), level.alias("level"))

    levels = F.sequence(F.lit(1), F.least(F.lit(LEVELS), _least_overlap(F.col("n"), percent)).cast("int"))
    return (ordered.withColumn("asked", F.array_min(F.transform(levels, cost))["level"])
            .select("key", "n", "own", "free", "asked", F.posexplode(
                F.slice("shared", F.lit(1), (F.col("free") + LEVELS).cast("int"))).alias("at", "entry"))
            .select("key", "n", "own", "asked", "entry.ngram",
                    F.greatest(F.lit(1), F.col("at") + 1 - F.col("free")).alias("level")))


def linked(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets overlap enough."""
    left = sets.select(F.col("key").alias("a"), F.col("ngrams").alias("x"))
    right = sets.select(F.col("key").alias("b"), F.col("ngrams").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def central_pairs(entries: DataFrame) -> DataFrame:
    """For each set the neighbour with the fewest n-grams of its own that it meets most often."""
    centres = entries.groupBy("ngram").agg(F.min(F.struct("own", "key"))["key"].alias("centre"))
    met = entries.join(centres, "ngram").where("key <> centre").groupBy("key", "centre").count()
    return met.groupBy("key").agg(F.max(F.struct("count", "centre"))["centre"].alias("b")).withColumnRenamed("key", "a")


def near_enough(n: Column, m: Column, percent: int = PERCENT) -> Column:
    """Whether the sketches of sets ``x`` and ``y``, of sizes ``n`` and ``m``, allow a link."""
    fits = F.lit(True)
    for i in range(SKETCHES):
        words = range(i * SKETCH_WORDS, (i + 1) * SKETCH_WORDS)
        apart = sum(F.bit_count(F.col("x.sketches")[w].bitwiseXOR(F.col("y.sketches")[w])) for w in words)
        fits &= (100 + percent) * apart <= (100 - percent) * (n + m)
    return fits


def separate_pairs(entries: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of sets from different groups that share as many prefix n-grams as the smaller key asks for.

    For every n-gram, sets outside its largest group are matched with all
    others, so a group that is already joined costs nothing.  Which set of a
    pair is outside changes with the n-gram; the matches of both cases count
    together.
    """
    marked = (entries.join(groups.select(F.col("node").alias("key"), F.col("component").alias("joined")), "key", "left")
              .withColumn("group", F.coalesce("joined", "key")).drop("joined"))
    largest = (marked.groupBy("ngram", "group").count().groupBy("ngram")
               .agg(F.max(F.struct("count", "group"))["group"].alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    placed = (marked.join(largest, "ngram").withColumn("outside", F.col("group") != F.col("largest"))
              .join(sketches.select("key", "sketches"), "key"))
    x, y = placed.where("outside").alias("x"), placed.alias("y")
    asked = F.when(F.col("x.key") < F.col("y.key"), F.col("x.asked")).otherwise(F.col("y.asked"))
    n, m = F.col("x.n"), F.col("y.n")
    reachable = F.least(n - F.col("x.own"), m - F.col("y.own"), n, m)
    return (x.join(y, (F.col("x.ngram") == F.col("y.ngram")) & (F.col("x.group") != F.col("y.group"))
                   & (~F.col("y.outside") | (F.col("x.key") < F.col("y.key")))
                   & (100 * reachable >= percent * (n + m - reachable))
                   & (F.greatest("x.level", "y.level") <= asked) & near_enough(n, m, percent))
            .groupBy(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"))
            .agg(F.count("*").alias("matches"), F.first(asked).alias("asked"))
            .where("matches >= asked").select("a", "b"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents link if at least ``percent`` of their n-grams of ``words``
    words are common to both (Jaccard).

    Returns the id column, ``text_key`` (MD5 of the text), ``n_shingles`` (size
    of its set) and ``component_id``, the smallest id of the group.  Texts
    without words, null ones included, have an empty set and stand alone.
    Documents without an id link with nothing and have no group.  Equal texts
    always share a group; repeated rows are kept.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "similar-groups")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col(id_column).alias("id"), F.unhex(F.md5(F.coalesce(text_column, F.lit("")).cast("binary"))).alias("text_key"),
                        F.col(text_column).alias("text"))
    all_sets = stored(read_sets(texts, True, words, percent), "prefixes")
    possible = stored(possible_sets(all_sets, percent), "possible")
    chosen = read_sets(texts.join(possible.select("id").distinct(), "id"), False, words, percent)
    sets = stored(chosen.join(possible.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("key", "n", "ngrams", "sketches"), "sets")
    entries = stored(prefix_entries(sets, percent), "entries")
    near_centres = stored(linked(central_pairs(entries), sets, percent), "central-links")
    groups = connected_components(near_centres)
    others = linked(separate_pairs(entries, groups, sets, percent), sets, percent)
    groups = connected_components(near_centres.union(others))

    grouped = (all_sets.select("id", "text_key", "n", "key").join(groups.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "key"))))
    named = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(named, "component", "left").select(
        F.col("id").alias(id_column), "text_key", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents of ``docs`` with the smallest id of their group; texts without words or id all stay."""
    groups = similar_groups(docs, id_column, text_column, words, percent)
    first = (groups.where(F.col("component_id").isNotNull() & (F.col("n_shingles") > 0)).groupBy("component_id")
             .agg(F.min(F.struct(id_column, "text_key")).alias("first")).select("first.*"))
    alone = groups.where(F.col("component_id").isNull() | (F.col("n_shingles") == 0)).select(id_column, "text_key").distinct()
    marked = docs.withColumn("__text_key", F.unhex(F.md5(F.coalesce(text_column, F.lit("")).cast("binary"))))
    kept = first.withColumn("__single", F.lit(True)).union(alone.withColumn("__single", F.lit(False))).toDF("__id", "__key", "__single")
    joined = marked.join(kept, F.col(id_column).eqNullSafe(F.col("__id")) & (F.col("__text_key") == F.col("__key")))
    return (joined.where("__single").dropDuplicates([id_column]).select(docs.columns)
            .union(joined.where("NOT __single").select(docs.columns)))


def run_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by at least 85%."""
    return similar_groups(read_table(spark, base_dir, "documents")).select("doc_id", "n_shingles", "component_id")
