"""Mixing sources to target weights, in DataFrame operations throughout.

The texts of a source are packed end to end into blocks of a fixed number of
words.  The mix consists of shards of a fixed number of slots.  A source gets
slots in proportion to its target, and a pseudorandom permutation deals the
slots of all sources out to the shards.  So every count of a source in a shard
is drawn: the counts follow a multinomial, given that they add up to the target.

A second permutation, one for each source, says in which turn a block is taken;
it comes again only after all others came.  Both permutations are arithmetic on
block numbers, so the plan of the mix is never stored: each text finds the slots
of its own blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.stretches import in_stretches, running
from farebox.session import read_table, work_dir

BLOCK_WORDS, SHARD_SLOTS, MOST_REPEATS = 128, 1024, 3
#: Least number of texts in a stretch of a source; stretches are packed side by side.
STRETCH_ROWS = 1_000
PERMUTATION_ROUNDS = 16
#: Shards are written once and read often, so they are packed tightly.
SHARD_STORAGE = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}
#: A word with the white space behind it.
_WORD = r"(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+)"

#: Gives a source's weight from its place in code point order (null last) and its name.
Weight = Callable[[Column, Column], Column]


def fill_targets(sources: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``: the sum of ``size`` shared by ``weight``; what exceeds ``most`` times a size is shared among the rest."""
    level, full_before = 0.0, -1
    while True:
        full = F.col("weight") * level > most * F.col("size")
        now = sources.where("size > 0").agg(
            F.count_if(full).alias("full"), F.sum("size").alias("all"), F.sum(F.when(full, F.col("size")).otherwise(0)).alias("held"),
            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if now["open"] is None or now["full"] == full_before:
            break
        level, full_before = (now["all"] - most * now["held"]) / now["open"], now["full"]
    return sources.withColumn("target", F.when(F.col("size") > 0, F.least(most * F.col("size"), F.col("weight") * level))
                              .otherwise(0.0).cast("double"))


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def permute(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of ``0 .. size - 1``, different for each ``key``.

    In each round an index and its mirror image about a keyed point are swapped
    or not, as a hash of the larger one says.
    """

    def swap(x: Column, step: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(key, step), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, mirrored), step, key) % 2 == 0, mirrored).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index.cast("long"), swap)


def cut_text(text: Column, start: Column) -> Column:
    """The pieces of a text whose first word is word ``start`` of its source, one for each block that it reaches."""
    first = (F.lit(BLOCK_WORDS) - start % BLOCK_WORDS).cast("string")
    pattern = F.concat(F.lit(rf"^[\x20\x09-\x0D]*+{_WORD}{{1,"), first, F.lit(f"}}+|{_WORD}{{1,{BLOCK_WORDS}}}+"))
    return F.regexp_extract_all(text, pattern, F.lit(0))


def plan_sources(rows: DataFrame, weight: Weight, path: str) -> DataFrame:
    """The sources of ``rows`` (``name``, ``size``), however many there are.

    ``source`` is the place in code point order, ``blocks`` and ``slots`` are the
    numbers of its blocks and of its slots in the mix, ``first`` counts the slots
    of the sources before it, and ``stretches`` those that its texts are dealt to.
    """
    spark = rows.sparkSession
    order = F.struct(F.col("name").isNull().alias("unnamed"), F.col("name")).alias("order")
    totals = rows.groupBy("name").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    ordered = in_stretches(totals.select(F.lit(0).alias("all"), order, "name", "size", "rows", F.lit(1).alias("one")),
                           "all", ["order"], f"{path}/ordered-sources")
    placed = (running(ordered, "all", "order", "one", "before", own=False).withColumn("source", F.coalesce("before", F.lit(0)).cast("long"))
              .withColumn("weight", weight(F.col("source"), F.col("name")).cast("double")))
    placed.write.parquet(f"{path}/weighed-sources")
    blocks = F.ceil(F.col("size") / BLOCK_WORDS)
    slots = F.least(MOST_REPEATS * F.col("blocks"), F.round(F.col("target") * F.col("blocks") / F.greatest("size", F.lit(1))).cast("long"))
    planned = (fill_targets(spark.read.parquet(f"{path}/weighed-sources")).withColumn("blocks", blocks).withColumn("slots", slots)
               .withColumn("stretches", 1 + F.floor(F.col("rows") / (STRETCH_ROWS + F.sqrt("rows")))))
    (running(planned, "all", "order", "slots", "ahead", own=False)
     .select("source", "name", F.col("size").alias("source_size"), "target", "blocks", "slots", F.coalesce("ahead", F.lit(0)).alias("first"),
             "stretches").write.parquet(f"{path}/sources"))
    return spark.read.parquet(f"{path}/sources")


def place_texts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Give every text its first word's position in its source (``start``).

    Texts are dealt to stretches by hash, so no source, however large, is
    numbered by one task.
    """
    named = sources.select("source", F.col("name").alias("named"), "stretches")
    dealt = (rows.join(named, F.col("name").eqNullSafe(F.col("named")))
             .withColumn("stretch", F.pmod(F.xxhash64("id", "size"), F.col("stretches"))).drop("name", "named", "stretches"))
    own = Window.partitionBy("source", "stretch").orderBy("id", "size", "mark").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("source", "stretch").agg(F.sum("size").alias("held"))
               .select("source", "stretch", F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("before")))
    return (dealt.withColumn("inner", F.coalesce(F.sum("size").over(own), F.lit(0))).join(offsets, ["source", "stretch"])
            .withColumn("start", F.col("before") + F.col("inner")).drop("stretch", "inner", "before"))


def _turn(block: Column, seed: int) -> Column:
    """The turn in which a block of column ``source`` is taken."""
    return permute(block, F.col("blocks"), F.xxhash64("source", F.lit(seed)))


def _times(turn: Column) -> Column:
    """How many slots the block with this turn fills."""
    return F.greatest(F.lit(0), F.ceil((F.col("slots") - turn) / F.col("blocks")))


def _text_marks(id_column: str, source_column: str, text_column: str) -> list[Column]:
    """Two hashes that together tell texts apart, except for repeated rows: of the whole row, and of its id."""
    return [F.xxhash64(id_column, source_column, text_column).alias("mark"), F.xxhash64(id_column).alias("id_key")]


def plan_mix(docs: DataFrame, weight: Weight, path: str, id_column: str, source_column: str,
             text_column: str) -> tuple[DataFrame, DataFrame]:
    """Where every text lies in its source (see :func:`place_texts`), and the sources (see :func:`plan_sources`)."""
    spark = docs.sparkSession
    docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("name"), count_words(F.col(text_column)).alias("size"),
                _text_marks(id_column, source_column, text_column)[0]).write.parquet(f"{path}/sizes")
    rows = spark.read.parquet(f"{path}/sizes")
    sources = plan_sources(rows, weight, path)
    place_texts(rows, sources).write.parquet(f"{path}/placed")
    return spark.read.parquet(f"{path}/placed"), sources


def write_shards(docs: DataFrame, placed: DataFrame, sources: DataFrame, seed: int, path: str, id_column: str, source_column: str,
                 text_column: str) -> None:
    """Cut the texts into blocks and write these to their slots.

    A row is a slot: ``shard``, ``position`` in it, ``source`` (its place in code
    point order), ``text`` and ``parts``, which has the ``start`` and ``words``
    of each text in the block.  A shard lies in one file, in order.  Texts keep
    their white space; a line break parts two texts.
    """
    total = sources.agg(F.sum("slots")).first()[0] or 1
    wanted = (placed.where("size > 0").join(sources.where("slots > 0"), "source")
              .select("mark", F.xxhash64("id").alias("id_key"), "source", "start", "blocks", "slots", "first"))
    texts = (docs.select(*_text_marks(id_column, source_column, text_column), F.col(text_column).alias("text"))
             .dropDuplicates(["mark", "id_key"]))
    block = F.floor(F.col("start") / BLOCK_WORDS) + F.col("at")
    slot = permute(F.col("first") + F.col("turn") + F.col("again") * F.col("blocks"), F.lit(total), F.lit(seed))
    pieces = (texts.join(wanted, ["mark", "id_key"])
              .select("source", "start", "blocks", "slots", "first", F.posexplode(cut_text(F.col("text"), F.col("start"))).alias("at", "piece"))
              .withColumn("turn", _turn(block, seed)).where("turn < slots")
              .withColumn("again", F.explode(F.sequence(F.lit(0), F.greatest(_times(F.col("turn")), F.lit(1)) - 1)))
              .select(slot.alias("slot"), "source", "start", "piece"))
    shard = F.floor(F.col("slot") / SHARD_SLOTS)
    (pieces.repartition(shard).select(shard.alias("shard"), "slot", "source", F.struct("start", count_words(F.col("piece")).alias("words"), "piece").alias("part"))
     .groupBy("shard", "slot", "source").agg(F.array_sort(F.collect_list("part")).alias("all"))
     .select("shard", (F.col("slot") % SHARD_SLOTS).cast("int").alias("position"), "source", F.array_join("all.piece", "\n").alias("text"),
             F.arrays_zip(F.col("all.start").alias("start"), F.col("all.words").alias("words")).alias("parts"))
     .sortWithinPartitions("shard", "position").write.options(**SHARD_STORAGE).parquet(path))


def mix_sources(docs: DataFrame, weight: Weight, seed: int = 0, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text", shards_path: str | None = None) -> DataFrame:
    """Mix the sources of ``docs`` by weight into as many words as they hold together.

    The shards are written to ``shards_path``, a new folder (by default one in
    the shared work folder); see :func:`write_shards`.

    ``weight`` takes a source's place in code point order (null last) and its
    name, both as columns.  No source is repeated more than three times.  Returns
    one row per text: the id column, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words that its source is to have in the mix) and ``taken`` (words
    of this text in the written shards, repeats counted).  Texts without words
    take part with size 0; repeated rows each have their own place; null ids are
    allowed.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "mix")
    shards = shards_path or f"{path}/shards"
    placed, sources = plan_mix(docs, weight, path, id_column, source_column, text_column)
    write_shards(docs, placed, sources, seed, shards, id_column, source_column, text_column)
    written = (spark.read.parquet(shards).select("source", F.inline("parts")).groupBy("source", "start")
               .agg(F.sum("words").alias("taken")))
    taken = (placed.where("size > 0").join(written, ["source", "start"], "left").select("source", "id", "size", "taken")
             .unionByName(placed.where("size = 0").select("source", "id", "size", F.lit(None).cast("long").alias("taken"))))
    return taken.join(sources, "source").select(
        F.col("id").alias(id_column), F.col("name").alias("source"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def repeat_to_targets(docs: DataFrame, weight: Weight, seed: int = 0, id_column: str = "doc_id",
                      source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Whole documents in the proportions of the mix; columns unchanged.

    A document comes as often as the mix would take its words on average; a
    fraction is rounded up or down by a hash, so that sources still meet their
    targets.  Documents without words are left out.
    """
    placed, sources = plan_mix(docs, weight, work_dir(docs.sparkSession, "mix"), id_column, source_column, text_column)
    end = F.col("start") + F.col("size")

    def add(taken: Column, block: Column) -> Column:
        held = F.least(end, (block + 1) * BLOCK_WORDS) - F.greatest(F.col("start"), block * BLOCK_WORDS)
        return taken + held * _times(_turn(block, seed))

    reached = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.greatest(end, F.col("start") + 1) - 1) / BLOCK_WORDS))
    chance = F.pmod(F.xxhash64("mark", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    times = F.floor(F.aggregate(reached, F.lit(0).cast("long"), add) / F.col("size") + chance).cast("int")
    wanted = (placed.where("size > 0").join(sources.where("slots > 0"), "source")
              .select("mark", F.xxhash64("id").alias("id_key"), times.alias("times"))
              .groupBy(F.col("mark").alias("__mark"), F.col("id_key").alias("__key")).agg(F.max("times").alias("__times")).where("__times > 0"))
    mark, key = _text_marks(id_column, source_column, text_column)
    return (docs.withColumns({"__docs_mark": mark, "__docs_key": key})
            .join(wanted, (F.col("__docs_mark") == F.col("__mark")) & (F.col("__docs_key") == F.col("__key")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(docs.columns))


def one_two_three(place: Column, name: Column) -> Column:
    """Weights 1, 2, 3, repeating in the order of the sources."""
    return place % 3 + 1


def run_mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"), one_two_three)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
