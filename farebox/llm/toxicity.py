"""Toxicity: sentence scores learnt from labels of whole documents.

A document is toxic if at least one of its sentences is, so its chance is the
noisy-or of its sentences' scores.  Training pushes document labels through
that formula down to the words and word beginnings of single sentences, and the
fitted scores then point out the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.quality_model import held_out
from farebox.llm.text_scan import PUNCTUATION_BREAKS, TextChunk, mix, text_chunks
from farebox.session import read_table, work_dir

#: Most documents of each label that training reads; they are chosen by a hash of their number.
TRAINING_DOCUMENTS = 4_000
#: Lengths in bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Features with the clearest lean towards toxic documents are kept: how many at most, and from which z-score.
LEXICON, LEAST_LEAN = 2_000, 4.5
STEPS, RATE, DECAY = 400, 0.05, 1e-3

_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?\n")] = True


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def word_features(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Word position and hash of every feature: whole words, and beginnings of longer ones."""
    starts, ends = chunk.words
    at, found = [np.arange(len(starts))], [chunk.word_hashes]
    for size in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > size)
        at.append(longer)
        found.append(mix(chunk.span_hashes(starts[longer], starts[longer] + size) + np.uint64(size)))
    return np.concatenate(at), np.concatenate(found)


def sentence_of_words(chunk: TextChunk) -> np.ndarray:
    """A number for each word's sentence; numbers are never shared between texts."""
    breaks = _ENDS_SENTENCE[chunk.data].astype(np.int64)
    inner = chunk.offsets[1:-1]
    np.add.at(breaks, inner[inner < len(breaks)] - (inner[inner < len(breaks)] > 0), 1)
    return np.cumsum(breaks)[chunk.words[0]] if len(breaks) else np.empty(0, np.int64)


@dataclass
class SentenceModel:
    """Weights of the lexicon's features; a sentence without any of them scores 0."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def matches(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Word position and lexicon index of every feature that the lexicon holds."""
        at, hashes = word_features(chunk)
        if not len(self.features):
            return at[:0], at[:0]
        found = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        held = self.features[found] == hashes
        return at[held], found[held]

    def sentences(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text index, first matching word and score of each sentence with a feature."""
        at, found = self.matches(chunk)
        sentence = sentence_of_words(chunk)[at]
        _, first, which = np.unique(sentence, return_index=True, return_inverse=True)
        total = self.bias + np.bincount(which, weights=self.weights[found], minlength=len(first))
        text = np.searchsorted(chunk.word_bounds, at[first], side="right") - 1
        return text, at[first], logistic(total)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts with each feature, added up within a chunk."""
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for chunk in text_chunks(batch.column(1), lower=True, breaks=PUNCTUATION_BREAKS):
            at, hashes = word_features(chunk)
            text = np.searchsorted(chunk.word_bounds, at, side="right") - 1
            _, once = np.unique(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
            features, which = np.unique(hashes[once], return_inverse=True)
            toxic = np.bincount(which, weights=labels[chunk.first_row + text[once]], minlength=len(features))
            texts = np.bincount(which, minlength=len(features))
            yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(toxic.astype(np.int64)),
                                              pa.array(texts - toxic.astype(np.int64))], ["feature", "toxic", "other"])


def fit_sentences(labels: np.ndarray, text: np.ndarray, sentence: np.ndarray, feature: np.ndarray,
                  features: np.ndarray) -> SentenceModel:
    """Fit sentence weights to document labels by gradient descent through the noisy-or.

    ``text``, ``sentence`` and ``feature`` run over the features found:
    ``sentence`` numbers all sentences, ``feature`` is an index into ``features``.
    """
    n = int(sentence.max()) + 1 if len(sentence) else 0
    text_of = np.zeros(n, np.int64)
    text_of[sentence] = text
    values = np.zeros(len(features) + 1)
    values[-1] = -2.0
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        z = values[-1] + np.bincount(sentence, weights=values[feature], minlength=n)
        doubt = np.bincount(text_of, weights=np.logaddexp(0, z), minlength=len(labels))
        toxic = np.exp(-doubt) / np.maximum(1 - np.exp(-doubt), 1e-9)
        pull = np.where(labels == 1, -toxic, 1.0)[text_of] * logistic(z)
        gradient = np.append(np.bincount(feature, weights=pull[sentence], minlength=len(features)), pull.sum())
        gradient = gradient / max(len(labels), 1) + DECAY * np.append(values[:-1], 0) / max(len(features), 1)
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values -= RATE * slope / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(features, values[:-1], float(values[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Learn a model from at most ``most`` documents of each label.

    Null labels are ignored; a document with any toxic label counts as toxic.
    Without toxic documents the model finds no sentence toxic.
    """
    spark = docs.sparkSession
    known = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
             .groupBy(id_column).agg(F.max(label_column).cast("int").alias("label")))
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64(id_column), id_column).limit(most) for v in (0, 1)]
    path = f"{work_dir(spark, 'toxicity')}/training"
    # At most 2 * most small rows are broadcast.
    (docs.select(id_column, F.col(text_column).alias("text"))
     .join(F.broadcast(chosen[0].union(chosen[1])), id_column).select("label", "text").write.parquet(path))
    training = spark.read.parquet(path)
    size = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(size) < 2:
        return SentenceModel(np.empty(0, np.uint64), np.empty(0), -30.0)

    overall = (F.col("toxic") + F.col("other")) / (size[0] + size[1])
    spread = F.sqrt(overall * (1 - overall) * (1 / size[1] + 1 / size[0]) + 1e-12)
    lean = ((F.col("toxic") / size[1] - F.col("other") / size[0]) / spread).alias("lean")
    counts = training.mapInArrow(_feature_counts, "feature long, toxic long, other long")
    leaning = (counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .select("feature", lean).where(F.col("lean") >= LEAST_LEAN).orderBy(F.desc("lean"), "feature").limit(LEXICON))
    features = np.sort(np.array([r["feature"] for r in leaning.collect()], np.int64).view(np.uint64))
    lexicon = SentenceModel(features, np.zeros(len(features)), 0.0)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1), lower=True, breaks=PUNCTUATION_BREAKS):
                at, feature = lexicon.matches(chunk)
                order = np.argsort(at, kind="stable")
                at, feature = at[order], feature[order]
                sentence = sentence_of_words(chunk)[at]
                ends = pa.array(np.searchsorted(at, chunk.word_bounds).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, len(chunk)), pa.ListArray.from_arrays(ends, pa.array(sentence)),
                     pa.ListArray.from_arrays(ends, pa.array(feature))], ["label", "sentence", "feature"])

    rows = training.mapInArrow(found, "label int, sentence array<long>, feature array<long>").toArrow()
    sizes = np.array([len(x) for x in rows["sentence"].to_pylist()], np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    flat = lambda name: np.array([v for x in rows[name].to_pylist() for v in x], np.int64)
    _, sentence = np.unique(np.column_stack([text, flat("sentence")]), axis=0, return_inverse=True)
    return fit_sentences(rows["label"].to_numpy(), text, sentence.reshape(-1), flat("feature"), features)


def score_toxicity(docs: DataFrame, model: SentenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text and quote its offending sentences.

    Returns the id column, ``score`` and ``sentences``, an array of the
    sentences that score at least a half, in lower case, with their scores.
    A null or empty text scores 0; null ids and repeated rows are kept.
    """
    schema = "score double, sentences array<struct<sentence:string,score:double>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1), lower=True, breaks=PUNCTUATION_BREAKS):
                text, word, scores = model.sentences(chunk)
                clean = np.bincount(text, weights=np.log1p(-np.minimum(scores, 1 - 1e-12)), minlength=len(chunk))
                quoted: list[list[dict]] = [[] for _ in range(len(chunk))]
                marks = np.flatnonzero(_ENDS_SENTENCE[chunk.data])
                for i, w, s in zip(text.tolist(), word.tolist(), scores.tolist(), strict=True):
                    if s >= 0.5:
                        at = int(chunk.words[0][w])
                        k = int(np.searchsorted(marks, at))
                        start = max(int(marks[k - 1]) + 1 if k else 0, int(chunk.offsets[i]))
                        end = min(int(marks[k]) + 1 if k < len(marks) else len(chunk.data), int(chunk.offsets[i + 1]))
                        quoted[i].append({"sentence": chunk.data[start:end].tobytes().decode().strip(), "score": s})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, len(chunk)), pa.array(1 - np.exp(clean)),
                     pa.array(quoted, pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())])))],
                    ["id", "score", "sentences"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, {schema}").withColumnRenamed("id", id_column))


def run_score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels that are not held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = learn_toxicity(docs, labels.where(~held_out("doc_id", 5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("sentences").alias("n_toxic_sentences"))
