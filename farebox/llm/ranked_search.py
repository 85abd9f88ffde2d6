"""Ranked lexical search: the best-scoring documents for each query, exactly.

A document's score adds up, over the query's terms, the rarity of the term
times a saturating measure of its share in the document.  Documents are sparse
vectors of these measures, held in shards.  Within a shard every term has a
posting list, cut into blocks of documents that resemble each other.  A block
keeps the greatest value of each coordinate, so that query times summary is an
upper bound for all of its documents.  A block is skipped only if this bound
lies below the last place found so far; results are therefore exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.text_scan import PUNCTUATION_BREAKS, text_chunks
from farebox.session import read_table, work_dir

#: Queries go in blocks of about this many terms; each block takes one pass over the documents.
QUERY_TERMS = 16_384
#: Documents of a shard, and the usual size of a block of its posting lists.
SHARD_ROWS, BLOCK_ROWS = 2048, 64
#: Dimensions in which documents are compared for clustering.
SKETCH = 16
#: Blocks scored before the bounds of the others are looked at again; doubles each time.
FIRST_BLOCKS = 4


def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of (item, text) rows, as 64-bit hashes."""
    for batch in batches:
        for chunk in text_chunks(batch.column(1), lower=True, breaks=PUNCTUATION_BREAKS):
            bounds = chunk.word_bounds
            terms = [np.unique(chunk.word_hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first_row, len(chunk)),
                                              pa.array(terms, pa.list_(pa.int64()))], ["item", "terms"])


def _count_terms(vocabulary: np.ndarray):
    """A function from (id, text) rows to the number of all terms and the counts of those in the sorted vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1), lower=True, breaks=PUNCTUATION_BREAKS):
                sizes = np.diff(chunk.word_bounds)
                term = np.minimum(np.searchsorted(vocabulary, chunk.word_hashes), len(vocabulary) - 1)
                known = vocabulary[term] == chunk.word_hashes
                row = np.repeat(np.arange(len(chunk)), sizes)
                held, counts = np.unique(row[known] * len(vocabulary) + term[known], return_counts=True)
                offsets = pa.array(np.searchsorted(held, np.arange(len(chunk) + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, len(chunk)), pa.array(sizes),
                     pa.ListArray.from_arrays(offsets, pa.array(held % len(vocabulary), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["id", "size", "terms", "counts"])

    return count


class Queries:
    """A block of queries over one vocabulary: the terms of each, and their weights."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray):
        self.terms, self.weights = terms, weights

    @cached_property
    def partners(self) -> dict[int, np.ndarray]:
        """For each term, all terms that stand in some query with it (itself included)."""
        together: dict[int, list[np.ndarray]] = {}
        for terms in self.terms:
            for term in terms.tolist():
                together.setdefault(term, []).append(terms)
        return {term: np.unique(np.concatenate(lists)) for term, lists in together.items()}


class Shard:
    """Documents as rows of a matrix, with blocked posting lists that are made when first asked for."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, queries: Queries):
        self.ids, self.values, self.queries = ids, values, queries
        self._lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    @cached_property
    def _sketches(self) -> np.ndarray:
        weighted = self.values * self.queries.weights.astype(np.float32)
        short = weighted @ np.random.default_rng(7).standard_normal((weighted.shape[1], SKETCH), np.float32)
        return short / np.maximum(np.linalg.norm(short, axis=1, keepdims=True), 1e-9)

    def posting_list(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows with the term in block order, the start of each block, and each block's greatest values.

        The columns of the summaries are the term's partners: no query reads others here.
        """
        if term not in self._lists:
            rows = np.flatnonzero(self.values[:, term])
            centres = self._sketches[rows[::BLOCK_ROWS]]
            nearest = np.argmax(self._sketches[rows] @ centres.T, axis=1) if len(rows) else rows
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            rows = rows[order]
            held = self.values[np.ix_(rows, self.queries.partners[term])]
            self._lists[term] = rows, starts, np.maximum.reduceat(held, starts) if len(rows) else held
        return self._lists[term]

    def search(self, query: int, count: int, best: np.ndarray) -> np.ndarray:
        """Merge the shard's documents into ``best``: (score, id) rows, best first, at most ``count``."""
        terms = self.queries.terms[query]
        weights = self.queries.weights[terms]
        rows, bounds = [], []
        for term in terms.tolist():
            held, starts, summaries = self.posting_list(term)
            if len(held):
                rows += np.split(held, starts[1:])
                bounds.append(summaries[:, np.searchsorted(self.queries.partners[term], terms)] @ weights)
        if not rows:
            return best
        bounds = np.concatenate(bounds)
        order = np.argsort(-bounds, kind="stable")
        seen = np.zeros(len(self.ids), bool)
        first, step = 0, FIRST_BLOCKS
        while first < len(order):
            last_place = best[-1, 0] if len(best) == count else 1
            blocks = order[first:first + step]
            blocks = blocks[bounds[blocks] >= last_place]
            if not len(blocks):
                break
            here = np.unique(np.concatenate([rows[b] for b in blocks]))
            here = here[~seen[here]]
            seen[here] = True
            scores = self.values[np.ix_(here, terms)] @ weights
            good = scores >= last_place
            best = np.concatenate([best, np.stack([scores[good], self.ids[here[good]]], axis=1)])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:count]
            first, step = first + step, 2 * step
        return best


def _shards(batch: pa.RecordBatch, queries: Queries, documents: int, all_terms: int) -> Iterator[Shard]:
    """The rows of a batch as shards; a value is the measure of a term in a document."""
    for first in range(0, len(batch), SHARD_ROWS):
        part = batch.slice(first, SHARD_ROWS)
        ids, sizes = (part.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
        terms, counts = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        row = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy(zero_copy_only=False))
        length = 10 + 90 * sizes * documents // all_terms
        values = np.zeros((len(part), len(queries.weights)), np.int32)
        values[row, terms] = 1_000_000_000 * counts // (1000 * counts + 8 * length[row])
        yield Shard(ids, values, queries)


def _search_shards(queries: Queries, places: np.ndarray, count: int, documents: int, all_terms: int):
    """A function from document vectors to the best documents of the partition for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 2), np.int64) for _ in queries.terms]
        for batch in batches:
            for shard in _shards(batch, queries, documents, all_terms):
                best = [shard.search(query, count, found) for query, found in enumerate(best)]
        found = np.concatenate(best)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(places, [len(b) for b in best])), pa.array(found[:, 1]),
                                          pa.array(found[:, 0])], ["place", "id", "score"])

    return search


def _best_of_partitions(docs: DataFrame, asked: list, count: int, path: str) -> DataFrame:
    """The best documents of every partition for one block of queries (rows of ``place`` and ``terms``)."""
    vocabulary = np.unique(np.concatenate([np.array(r["terms"], np.int64).view(np.uint64) for r in asked]))
    docs.mapInArrow(_count_terms(vocabulary), "id long, size long, terms array<int>, counts array<int>").write.parquet(path)
    vectors = docs.sparkSession.read.parquet(path)
    documents, all_terms = vectors.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    terms = [np.searchsorted(vocabulary, np.sort(np.array(r["terms"], np.int64).view(np.uint64))) for r in asked]
    places = np.array([r["place"] for r in asked], np.int64)
    return vectors.where("id IS NOT NULL").mapInArrow(
        _search_shards(Queries(terms, weights), places, count, documents, all_terms), "place long, id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, count: int = 10, id_column: str = "doc_id", text_column: str = "text",
                     item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``count`` best documents for each item: the item column, ``rank``, the id column and ``score``.

    Only scores above 0 count; equal ones go by ascending id.  Ids are whole
    numbers.  Documents without an id take part in the statistics but are not
    returned; repeated documents are separate results.  Rows with the same item
    form one query with the terms of all.  Null and empty texts hold no terms:
    such items have no results.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "ranked-search")
    kind = items.schema[item_column].dataType.simpleString()
    (items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
     .mapInArrow(query_terms, f"item {kind}, terms array<long>").groupBy("item")
     .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{path}/queries"))
    queries = spark.read.parquet(f"{path}/queries")
    blocks = -(-(queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = spark.createDataFrame([], "place long, id long, score long")
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("place"), F.lit(blocks)) == block).select("place", "terms").collect()
        if asked:
            _best_of_partitions(rows, asked, count, f"{path}/vectors-{block}").write.parquet(f"{path}/best-{block}")
            found = found.unionByName(spark.read.parquet(f"{path}/best-{block}"))
    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return best.join(queries.drop("terms"), "place").select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def run_search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
