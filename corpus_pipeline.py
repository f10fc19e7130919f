"""Cleans a corpus and encodes it for training.

Each stage takes all documents that the one before kept, is written as Parquet
to the shared checkpoint folder, and is read again by the next.  All stages
but the last return the columns of `documents`.

Documents with null or empty texts pass all stages and have no pieces.  Of
equal or nearly equal documents the one with the smallest doc_id stays, and
rows that repeat a doc_id stay or go together.  Without labels nothing counts
as toxic, without a benchmark nothing leaks, and no documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm import decontamination, jobs, ngram_join, piece_tokens, secret_scan, toxicity
from eventide.llm.components import without_ids, written

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the toxicity model rejects."""
    labels = jobs.table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.join(labels, "doc_id"))
    return model.score(docs).where(F.col("score") < TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    groups = ngram_join.similar_texts(docs.select("doc_id", "text"), size=5, percent=80)
    return without_ids(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece ids."""
    return piece_tokens.encode_texts(docs.select("doc_id", "lang", "source", "text"), jobs.piece_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
