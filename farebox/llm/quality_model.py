"""Quality classifier: a Gaussian kernel over document statistics, learnt from labels.

Random Fourier features approximate the kernel, so the model is linear in a few
hundred features.  Each partition adds up its share of the normal equations;
their sum gives the ridge weights.  An isotonic curve then turns raw scores
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.partition_sums import sum_over_partitions
from farebox.llm.quality_rules import text_figures
from farebox.llm.text_scan import TextChunk, text_chunks
from farebox.session import read_table, work_dir

FEATURES, KERNEL_WIDTH, RIDGE, SEED = 256, 3.0, 1e-4, 7
#: Raw scores are counted in this many steps between the two bounds for calibration.
SCORE_STEPS, SCORE_LOW, SCORE_HIGH = 400, -0.5, 1.5
#: Bytes whose share of a text is a statistic of its own, each group together.
BYTE_GROUPS = (b"#*$%&<>{}[]=_~^\\", b"|", b"!?", b".,;:", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n", b" \t")


def _byte_table() -> np.ndarray:
    table = np.full(256, len(BYTE_GROUPS))
    for i, group in enumerate(BYTE_GROUPS):
        table[list(group)] = i
    return table


_GROUP_OF = _byte_table()


def text_statistics(chunk: TextChunk) -> np.ndarray:
    """A row of statistics for each text: size, shape of words, kinds of characters, repetition."""
    figures = text_figures(chunk)
    size = np.diff(chunk.offsets)
    words = figures["n_words"]
    text_of = np.repeat(np.arange(len(chunk)), size)
    width = len(BYTE_GROUPS) + 1
    groups = np.bincount(text_of * width + _GROUP_OF[chunk.data], minlength=width * len(chunk)).reshape(-1, width)[:, :-1]
    hashes, word_of = chunk.word_hashes, np.repeat(np.arange(len(chunk)), words)
    same = (hashes[1:] == hashes[:-1]) & (word_of[1:] == word_of[:-1])
    echoes = np.bincount(word_of[1:][same], minlength=len(chunk))
    per_word = lambda counts: np.sqrt(counts / np.maximum(words, 1))
    return np.column_stack([np.log1p(words), np.log1p(figures["word_chars"] / np.maximum(words, 1)),
                            *np.sqrt(groups.T / np.maximum(size, 1)), per_word(echoes),
                            per_word(figures["n_repeat_words"]), per_word(figures["n_dup_lines"])])


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``statistics`` (array) of every text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                rows = text_statistics(chunk)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, len(chunk)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))], ["id", "statistics"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, statistics array<double>").withColumnRenamed("id", id_column))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


@dataclass
class KernelModel:
    """Scores statistics between 0 and 1; higher means label 1 is likelier."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        near = np.clip((rows - self.mean) / self.scale, -5, 5)
        waves = np.cos(near @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(rows))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.chances)


def fit_quality(labelled: DataFrame) -> KernelModel:
    """Fit a model to rows of ``statistics`` (array) and ``label`` (0 or 1).

    All rows count; what reaches the driver has a fixed size.  Without rows of
    both labels, every text gets the share of label 1 (a half without any rows).
    """
    rows = labelled.select("statistics", F.col("label").cast("double"))
    size = len(text_statistics(next(text_chunks(pa.array([""]))))[0])

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((3, size))
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                total += [np.full(size, len(x)), x.sum(axis=0), (x * x).sum(axis=0)]
        return total

    count, first, second = sum_over_partitions(rows, moments).reshape(3, size) if rows.take(1) else np.zeros((3, size))
    count = np.maximum(count, 1)
    mean = first / count
    scale = np.sqrt(np.maximum(second / count - mean**2, 0)) + 1e-3
    rng = np.random.default_rng(SEED)
    model = KernelModel(mean, scale, rng.normal(size=(size, FEATURES)) / KERNEL_WIDTH, rng.uniform(0, 2 * np.pi, FEATURES),
                        np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    if not first.any():
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(_matrix(batch.column(0)))
                total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        return total

    total = sum_over_partitions(rows, equations).reshape(FEATURES + 1, FEATURES + 2)
    ridge = np.eye(FEATURES + 1) * RIDGE * count[0]
    ridge[-1, -1] = 0
    model.weights = np.linalg.lstsq(total[:, :-1] + ridge, total[:, -1], rcond=None)[0]
    edges = np.linspace(SCORE_LOW, SCORE_HIGH, SCORE_STEPS + 1)

    def outcomes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros((2, SCORE_STEPS))
        for batch in batches:
            if len(batch):
                at = np.clip(np.searchsorted(edges, model.raw(_matrix(batch.column(0)))) - 1, 0, SCORE_STEPS - 1)
                label = batch.column(1).to_numpy()
                found += [np.bincount(at, minlength=SCORE_STEPS), np.bincount(at, weights=label, minlength=SCORE_STEPS)]
        return found

    seen, good = sum_over_partitions(rows, outcomes).reshape(2, SCORE_STEPS)
    held = seen > 0
    model.steps = ((edges[1:] + edges[:-1]) / 2)[held]
    model.chances = isotonic(good[held] / seen[held], seen[held])
    return model


def score_quality(statistics: DataFrame, model: KernelModel, id_column: str = "doc_id") -> DataFrame:
    """The id column and ``score`` of every row of :func:`document_statistics`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column(1))) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    kind = statistics.schema[id_column].dataType.simpleString()
    return (statistics.select(F.col(id_column).alias("id"), "statistics")
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column))


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, from the checksum of its number."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> tuple[DataFrame, KernelModel]:
    """Statistics of ``docs``, stored in the shared work folder, and a model learnt from ``labels``.

    Null labels are ignored, and a document labelled more than once counts as
    good only if all its labels say so.
    """
    path = f"{work_dir(docs.sparkSession, 'quality-model')}/statistics"
    document_statistics(docs, id_column, text_column).write.parquet(path)
    statistics = docs.sparkSession.read.parquet(path)
    known = labels.where(F.col(label_column).isNotNull()).groupBy(id_column).agg(F.min(label_column).alias("label"))
    return statistics, fit_quality(statistics.join(known, id_column))


def classify_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     label_column: str = "quality") -> DataFrame:
    """Score every text of ``docs``; returns the id column, ``score`` and ``predicted``.

    A null text counts as empty; repeated rows and null ids are scored like others.
    """
    statistics, model = learn_quality(docs, labels, id_column, text_column, label_column)
    return score_quality(statistics, model, id_column).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              label_column: str = "quality") -> DataFrame:
    """The documents that score at least a half; columns unchanged."""
    _, model = learn_quality(docs, labels, id_column, text_column, label_column)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(at)):
                good = model.score(text_statistics(chunk)) >= 0.5
                yield batch.slice(chunk.first_row, len(chunk)).filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)


def run_classify_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels that are not held out."""
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id", 3, 1))
    scored = classify_quality(read_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")
