"""Quality rules: repetition within a document and lines that many documents of a host share.

Base rules look at one document: its number of words, and the words that lie in
passages it repeats.  The cross-document rule counts, for each host, the
distinct documents in which a normalised line stands.  Lines above the limit
are page furniture (menus, notices, signatures) and are removed; a document
that loses most of its words with them is rejected.

Copies must not make each other's lines look like furniture.  Equal texts of a
host therefore count once, and so does a group of near copies.  These are found
by signatures of their word n-grams, not by the lines they share: pages under
the same menu share most lines too, and each of them counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.text_scan import TextChunk, mix, sequence_hashes, text_chunks
from farebox.session import read_table, work_dir

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
#: A line is furniture above this many documents of its host, and above this share of them.
LINE_DOCUMENTS, LINE_SHARE = 50, 0.001
#: A document is depleted if less than this share of its words remains.
REMAINING_SHARE = 0.3
#: A signature has this many bands of eight 8-bit minima, over n-grams of so many words.
BANDS, NGRAM_WORDS = 16, 4
#: Texts are near copies if this share of their minima is equal, which estimates the share of common n-grams.
COPY_SHARE = 0.8

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_PROFILE = ("id {kind}, host string, text_key binary, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, lines array<struct<line:long,words:long>>, signature array<long>")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys that occur more than once, and of those that have an earlier equal."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_equal = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_equal[order[1:]] = same
    any_equal[order[:-1]] |= same
    return any_equal, later


def text_figures(chunk: TextChunk) -> dict[str, np.ndarray]:
    """The counts that the base rules use, for each text of a chunk."""
    bounds = chunk.word_bounds
    at, windows = chunk.window_hashes(WINDOW_WORDS)
    text_of = np.searchsorted(bounds, at, side="right") - 1
    repeated, _ = _repeats(windows ^ mix(text_of.astype(np.uint64) + np.uint64(1)))
    cover = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + WINDOW_WORDS, -1)
    rows, starts, ends = chunk.lines
    _, again = _repeats(chunk.span_hashes(starts, ends) ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    characters = chunk.in_word & ((chunk.data & 0xC0) != 0x80)
    return {"n_words": np.diff(bounds), "word_chars": _per_text(characters, chunk.offsets),
            "n_symbols": _per_text(_SYMBOLS[chunk.data], chunk.offsets),
            "n_dup_lines": np.bincount(rows[again], minlength=len(chunk)),
            "n_repeat_words": _per_text(np.cumsum(cover[:-1]) > 0, bounds)}


def normalised_lines(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, start, end, hash and number of words of each line with a word.

    The hash is that of the line's words; give a lower-cased chunk to ignore the
    case of A-Z.
    """
    rows, starts, ends = chunk.lines
    first, last = np.searchsorted(chunk.words[0], starts), np.searchsorted(chunk.words[0], ends)
    return rows, starts, ends, sequence_hashes(chunk.word_hashes, first, last), last - first


def _line_lists(chunk: TextChunk) -> pa.ListArray:
    """The distinct normalised lines of each text with the words that they hold in it."""
    rows, _, _, lines, words = normalised_lines(chunk)
    _, first, which = np.unique(lines ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True)
    total = np.bincount(which, weights=words, minlength=len(first)).astype(np.int64)
    order = np.argsort(first)
    first, total = first[order], total[order]
    offsets = np.searchsorted(rows[first], np.arange(len(chunk) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(lines[first].view(np.int64)), pa.array(total)], ["line", "words"]))


def signatures(chunk: TextChunk) -> pa.Array:
    """The signature of each text's word n-grams, a 64-bit integer for each band; null for texts too short to have any.

    N-grams are dealt to bins by hash, and each bin keeps the last bits of its
    smallest hash.  An empty bin takes the value of the next one that is filled.
    """
    bins = BANDS * 8
    at, hashes = chunk.window_hashes(NGRAM_WORDS)
    text_of = np.searchsorted(chunk.word_bounds, at, side="right") - 1
    least = np.full(len(chunk) * bins, np.iinfo(np.uint64).max)
    np.minimum.at(least, text_of * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes // np.uint64(bins))
    least = least.reshape(len(chunk), bins)
    filled = least != np.iinfo(np.uint64).max
    where = np.where(np.tile(filled, 2), np.arange(2 * bins), 2 * bins)
    source = np.minimum.accumulate(where[:, ::-1], axis=1)[:, ::-1][:, :bins] % bins
    minima = np.take_along_axis(least, source, axis=1).astype(np.uint8)
    return pa.array([row if any_ else None for row, any_ in zip(minima.view(np.int64), filled.any(axis=1), strict=True)],
                    pa.list_(pa.int64()))


def near_copies(texts: DataFrame) -> DataFrame:
    """Groups (``text_key``, ``component``) of the texts whose ``signature`` is nearly that of another.

    Texts with an equal band are compared with one of them, the same for all, so
    a large group costs a comparison a text and band.  Texts without near copies
    are left out.
    """
    spark = texts.sparkSession
    path = work_dir(spark, "near-copies")
    texts.where("signature IS NOT NULL").select("text_key", "signature").dropDuplicates(["text_key"]).write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    bands = signed.select("text_key", F.posexplode("signature").alias("at", "band"))
    centres = bands.groupBy("at", "band").agg(F.min("text_key").alias("b"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
    pairs = bands.join(centres, ["at", "band"]).where("text_key <> b").select(F.col("text_key").alias("a"), "b").distinct()
    apart = F.zip_with("x", "y", lambda x, y: x.bitwiseXOR(y))
    equal = F.aggregate(apart, F.lit(0), lambda n, bits: n + sum(
        (F.shiftrightunsigned(bits, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8)))
    links = (pairs.join(signed.select(F.col("text_key").alias("a"), F.col("signature").alias("x")), "a")
             .join(signed.select(F.col("text_key").alias("b"), F.col("signature").alias("y")), "b")
             .where(equal >= COPY_SHARE * BANDS * 8).select("a", "b"))
    return connected_components(links).withColumnRenamed("node", "text_key")


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column(3)
        for chunk, lower in zip(text_chunks(text), text_chunks(text, lower=True), strict=True):
            figures = text_figures(chunk)
            held = [batch.column(i).slice(chunk.first_row, len(chunk)) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [*held, *(pa.array(v.astype(np.int64)) for v in figures.values()), _line_lists(lower),
                 signatures(lower)], ["id", "host", "text_key", *figures, "lines", "signature"])


def _text_key(text: str):
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def judge_documents(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text",
                    line_documents: int = LINE_DOCUMENTS, line_share: float = LINE_SHARE) -> DataFrame:
    """Counts and verdict for every document.

    Returns the id column, ``host``, ``text_key``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``removed_words``, ``removed_lines`` (hashes; null if none) and ``kept``.
    A null text counts as empty and fails the base rules; documents without a
    host form one host; repeated rows get one verdict each, the same one.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    path = work_dir(spark, "quality-rules")
    rows = docs.select(F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"),
                       _text_key(text_column).alias("text_key"), F.col(text_column).alias("text"))
    rows.mapInArrow(_profiles, _PROFILE.format(kind=kind)).write.parquet(f"{path}/profiles")
    profiles = spark.read.parquet(f"{path}/profiles")

    texts = (profiles.where("n_words > 0").withColumn("host", F.coalesce("host", F.lit("")))
             .select("host", "text_key", "lines").dropDuplicates(["host", "text_key"]))
    lines = texts.select("host", "text_key", F.inline("lines"))
    limits = texts.groupBy("host").agg(F.greatest(F.lit(line_documents), F.count("*") * line_share).alias("most"))
    frequent = lines.groupBy("host", "line").count().join(limits, "host").where("count > most").select("host", "line")
    lines.join(frequent, ["host", "line"]).write.parquet(f"{path}/frequent-lines")
    held = spark.read.parquet(f"{path}/frequent-lines")

    # Only lines that are frequent with every copy counted can be so without, so only their texts are compared.
    groups = near_copies(profiles.join(held.select("text_key").distinct(), "text_key", "left_semi"))
    furniture = (held.join(groups, "text_key", "left").groupBy("host", "line")
                 .agg(F.count_distinct(F.coalesce("component", "text_key")).alias("count"))
                 .join(limits, "host").where("count > most").select("host", "line"))
    removed = (held.join(furniture, ["host", "line"]).groupBy("host", "text_key")
               .agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines")))

    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    removed_words = F.coalesce("removed_words", F.lit(0))
    remaining = F.col("n_words") - removed_words
    return (profiles.drop("lines", "signature").withColumn("host", F.coalesce("host", F.lit("")))
            .join(removed, ["host", "text_key"], "left")
            .select(F.col("id").alias(id_column), "host", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", base_failed.alias("base_failed"), removed_words.alias("removed_words"),
                    "removed_lines",
                    (~base_failed & (remaining >= REMAINING_SHARE * F.col("n_words"))).alias("kept")))


def _without_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without the lines whose normalised hash is listed."""
    out = []
    for value, lines in zip(text, removed, strict=True):
        chunk = next(text_chunks(pa.array([value]), lower=True))
        _, starts, ends, hashes, _ = normalised_lines(chunk)
        gone = np.isin(hashes.view(np.int64), np.asarray(lines, np.int64))
        raw, at, kept = value.encode(), 0, []
        for start, end in zip(starts[gone].tolist(), ends[gone].tolist(), strict=True):
            kept.append(raw[at:start])
            at = end + 1
        out.append(b"".join([*kept, raw[at:]]).decode())
    return pd.Series(out)


def apply_rules(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source",
                text_column: str = "text") -> DataFrame:
    """The documents that the rules keep, without their furniture lines; columns unchanged."""
    verdicts = (judge_documents(docs, id_column, host_column, text_column).where("kept")
                .select("host", "text_key", "removed_lines").dropDuplicates(["host", "text_key"]))
    marked = docs.select(F.struct(*docs.columns).alias("row"), _text_key(text_column).alias("text_key"),
                         F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"))
    joined = marked.join(verdicts, ["host", "text_key"])
    without_lines = F.pandas_udf(_without_lines, "string")
    whole = joined.where("removed_lines IS NULL").select("row.*")
    cut = joined.where("removed_lines IS NOT NULL").select(
        *[without_lines(F.col("row").getField(c), "removed_lines").alias(c) if c == text_column
          else F.col("row").getField(c).alias(c) for c in docs.columns])
    return whole.unionByName(cut)


def run_judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for all documents."""
    judged = judge_documents(read_table(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "removed_words")
