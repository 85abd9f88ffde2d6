"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes the documents that the one before it kept.  ``run`` writes
each stage's result to the shared work folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, mixing, quality_model, quality_rules, similarity_join
from farebox.session import read_table, work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labels table, does not reject."""
    return quality_model.keep_good(docs, read_table(spark, sf_dir, "labels"))


def well_formed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without lines that many documents of their source share."""
    kept = quality_rules.apply_rules(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, which share at least 80% of their 5-word n-grams."""
    return similarity_join.one_of_each_group(docs, words=5, percent=80)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.repeat_to_targets(docs, mixing.one_two_three)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", well_formed_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("mixing sources", mixed_documents),
    ("BPE encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    path = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/stage-{i}")
        docs = spark.read.parquet(f"{path}/stage-{i}")
    return docs
