"""Prepare a document corpus for training: drop toxic documents and near-duplicates, redact credentials, pack tokens.

Each stage takes (spark, documents, folder of the tables) and returns documents with the same columns; the last returns
the packed sequences. Null and empty texts pass all stages; they are near-duplicates of nothing and pack to one id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasekit.llm.common import read, small_batches, written
from phrasekit.llm.near_duplicates import near_duplicates
from phrasekit.llm.packing import pack
from phrasekit.llm.secret_scan import redacted
from phrasekit.llm.toxicity import THRESHOLD, toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a scorer trained on the labelled ones.

    All documents stay, with a warning, if the labels that match documents are not of both kinds.
    """
    scorer = train(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), scorer, spark) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80% of its five-word shingles."""
    small_batches(spark)
    groups = near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"), size=5, percent=80)
    dropped = written(groups.where("id <> component_id").select(F.col("id").alias("doc_id")), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by the name of their kind; ``n_chars``, if there, follows."""
    small_batches(spark)
    clean = docs.withColumn("text", redacted(F.col("text")))
    if "n_chars" not in docs.columns:
        return clean
    length = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return clean.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, a row for each piece of a document."""
    small_batches(spark)
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
