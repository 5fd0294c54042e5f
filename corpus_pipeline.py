"""Prepares a text corpus for training: from raw documents to packed token sequences.

``run(spark, data_dir)`` reads ``documents`` and applies ``STAGES`` in order.
Each stage gets what the one before it kept, as a written table, and all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm import packing, pii, quality_model, simhash, suffix_dedup
from rill.session import fresh_dir
from rill.sources.tables import read_table

REJECT_BELOW = 0.5  # a document goes when low quality is likelier than high quality


def _with_length(docs: DataFrame) -> DataFrame:
    """Brings the number of characters up to date after a text has changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that a classifier, learned from the labelled ones, rejects."""
    weights = quality_model.train(docs, read_table(spark, data_dir, "labels"))
    score = "score" + "_" * max(map(len, docs.columns))  # no column has this name
    return quality_model.add_scores(docs, weights, name=score).where(F.col(score) >= REJECT_BELOW).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints differ in at most two bits."""
    return simhash.keep_first(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 bytes or more that an earlier document has."""
    return _with_length(suffix_dedup.remove_repeats(docs, length=50))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _with_length(pii.redact_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of at most 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of a folder's ``documents``; every stage's table is kept in the shared folder."""
    folder, docs = fresh_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
