"""Nearest neighbours by inner product, with a vantage-point tree for every shard of vectors.

Inner products become distances by giving each stored vector one more component
that lifts it to the shard's greatest length.  A tree splits its vectors at the
median distance from a vantage point; a search skips the far side when the
triangle inequality says that nothing there can be near enough.  ``factor``
scales the distance that counts as near enough: 1 gives exact results, less
skips more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import read_table, work_dir

LEAF_ROWS, SHARD_ROWS, QUERY_ROWS = 512, 8_192, 2_048
FACTOR = 0.25
#: Scores that differ by less than this share of the greatest squared length count as ties.
SAME_SCORE = 1e-12


class VantageTree:
    """Tree over the rows of ``vectors``; ``ids`` name them.

    Nodes are rows of ``nodes``: first and last position, position of the
    vantage point, radius, and the children within and beyond it (-1 in leaves).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray | None = None):
        self.ids, self.vectors = ids, vectors
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = float(lengths.max()) if len(ids) else 0.0
        self.nodes = self._build(np.sqrt(np.maximum(self.reach - lengths, 0))) if nodes is None else nodes

    def _build(self, lift: np.ndarray) -> np.ndarray:
        order, rng = np.arange(len(self.ids)), np.random.default_rng(3)
        nodes, waiting = [[0, len(order), -1, 0.0, -1, -1]], [0]
        while waiting:
            at = waiting.pop()
            first, last = nodes[at][:2]
            rows = order[first:last]
            if len(rows) <= LEAF_ROWS:
                order[first:last] = rows[np.argsort(self.ids[rows])]
                continue
            point, half = rows[rng.integers(len(rows))], len(rows) // 2
            near = self.vectors[rows] @ self.vectors[point] + lift[rows] * lift[point]
            distance = np.sqrt(np.maximum(2 * (self.reach - near), 0))
            split = np.argpartition(distance, half)
            order[first:last] = rows[split]
            nodes[at][2:] = [point, float(distance[split[half]]), len(nodes), len(nodes) + 1]
            waiting += [len(nodes), len(nodes) + 1]
            nodes += [[first, first + half, -1, 0.0, -1, -1], [first + half, last, -1, 0.0, -1, -1]]
        place = np.empty(len(order) + 1, np.int64)
        place[order], place[-1] = np.arange(len(order)), -1
        self.ids, self.vectors = self.ids[order], self.vectors[order]
        table = np.array(nodes, np.float64)
        table[:, 2] = place[table[:, 2].astype(np.int64)]
        return table

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int, factor: float = 1.0) -> np.ndarray:
        """Positions of the ``count`` best vectors for each query, its own id left out; -1 where there are fewer.

        Ties go to the smaller id.
        """
        best = np.full((len(queries), count), -np.inf)
        found = np.full((len(queries), count), -1)
        lengths = np.einsum("ij,ij->i", queries, queries)
        tie = SAME_SCORE * max(self.reach, 1e-300)

        def offer(rows: np.ndarray, first: int, last: int) -> None:
            scores = queries[rows] @ self.vectors[first:last].T
            scores[self.ids[None, first:last] == query_ids[rows, None]] = -np.inf
            better = scores.max(axis=1) >= best[rows, -1] - tie
            rows, scores = rows[better], scores[better]
            if not len(rows):
                return
            if last - first > count:  # rows of a leaf are in order of their ids
                ranked = scores - np.arange(last - first) * (tie / LEAF_ROWS)
                places = np.argpartition(-ranked, count - 1, axis=1)[:, :count]
                scores = np.take_along_axis(scores, places, axis=1)
            else:
                places = np.broadcast_to(np.arange(last - first), scores.shape)
            held = np.concatenate([best[rows], scores], axis=1)
            places = np.where(held == -np.inf, -1, np.concatenate([found[rows], places + first], axis=1))
            named = np.where(places < 0, np.iinfo(np.int64).max, self.ids[places])
            chosen = np.lexsort((named, -np.where(places < 0, -np.inf, np.round(held / tie))), axis=-1)[:, :count]
            best[rows] = np.take_along_axis(held, chosen, axis=1)
            found[rows] = np.take_along_axis(places, chosen, axis=1)

        def visit(node: int, rows: np.ndarray) -> None:
            if not len(rows):
                return
            first, last, point, radius, within, beyond = self.nodes[node]
            if point < 0:
                offer(rows, int(first), int(last))
                return
            score = queries[rows] @ self.vectors[int(point)]
            distance = np.sqrt(np.maximum(lengths[rows] + self.reach - 2 * score, 0))
            inside = distance <= radius
            for side, own, other in ((inside, within, beyond), (~inside, beyond, within)):
                here = rows[side]
                visit(int(own), here)
                near_enough = factor * np.sqrt(np.maximum(lengths[here] + self.reach - 2 * best[here, -1], 0))
                visit(int(other), here[np.abs(distance[side] - radius) <= near_enough + 1e-9])

        if len(self.ids):
            visit(0, np.arange(len(queries)))
        return found


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one other than zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def build_index(vectors: DataFrame, path: str) -> int:
    """Write one tree per shard of ``id``, ``vector`` and ``width`` under ``path``; returns the number of shards."""
    shards = max(1, -(-vectors.count() // SHARD_ROWS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(rows["id"].to_numpy(np.int64), _stacked(rows["vector"]))
        return pd.DataFrame({"width": [int(rows["width"].iloc[0])], "shard": [int(rows["shard"].iloc[0])],
                             "ids": [tree.ids.tobytes()], "vectors": [tree.vectors.tobytes()], "nodes": [tree.nodes.tobytes()]})

    (vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).groupBy("width", "shard")
     .applyInPandas(build, "width int, shard long, ids binary, vectors binary, nodes binary").write.parquet(path))
    return shards


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int, factor: float = FACTOR,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the greatest inner product for each query.

    ``is_query`` selects the queries among the rows; all other rows, and the
    other queries, are candidates.  Returns ``query_id``, ``rank`` (from 1), the
    id column and ``score``.  Vectors that are null, zero or not finite take no
    part, nor do rows without an id; of several vectors with one id the smallest
    counts; vectors are compared with those of the same width.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "vector-search")
    (vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector_column)))
     .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
             F.coalesce(is_query, F.lit(False)).alias("query"))
     .groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
     .withColumn("width", F.size("vector")).write.parquet(f"{path}/vectors"))
    rows = spark.read.parquet(f"{path}/vectors")
    shards = build_index(rows.drop("query"), f"{path}/index")
    queries = rows.where("query")
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"width": [int(group["width"].iloc[0])], "block": [int(group["block"].iloc[0])],
                             "query_ids": [group["id"].to_numpy(np.int64).tobytes()],
                             "queries": [_stacked(group["vector"]).tobytes()]})

    asked = (queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit("query")), F.lit(blocks))).drop("query")
             .groupBy("width", "block").applyInPandas(gather, "width int, block long, query_ids binary, queries binary")
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width, ids = row["width"], np.frombuffer(row["ids"], np.int64)
                tree = VantageTree(ids, np.frombuffer(row["vectors"]).reshape(-1, width), np.frombuffer(row["nodes"]).reshape(-1, 6))
                query_ids, asked = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"]).reshape(-1, width)
                found = tree.search(query_ids, asked, count, factor)
                query, place = np.nonzero(found >= 0)
                at = found[query, place]
                scores = np.einsum("ij,ij->i", asked[query], tree.vectors[at])
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(ids[at]), pa.array(scores)],
                                                 ["query_id", "vec_id", "score"])

    pairs = spark.read.parquet(f"{path}/index").join(asked, ["width", "shard"])
    # Each group is one shard with one block of queries, so a task holds one at a time.
    near = pairs.groupBy("width", "shard", "block").applyInArrow(
        lambda table: pa.Table.from_batches(search(table.to_batches())), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("vec_id").alias(id_column), "score"))


def run_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20)
