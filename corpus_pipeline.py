"""Turns raw documents into training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with their columns; the last one
returns packed token sequences. Stages are written as Parquet and read again, so each works on all that the one before
it kept and a failed run can go on from its last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import exact_dedup, language_id, minhash_dedup, sequence_packing, source_mixing
from riskloom.session import new_run_dir
from riskloom.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in none of the languages that the labelled ones are written in, and those without letters."""
    return language_id.accepted_documents(docs, language_id.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.distinct_documents(docs, exact_dedup.DigestIndex(spark))


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 percent of its five-word shingles."""
    return minhash_dedup.without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or thins out documents until sources have their target weights."""
    return source_mixing.mixed_documents(docs)


def token_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of fixed length."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("source mixing", weighted_sources),
    ("sequence packing", token_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder; returns the last stage's result."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
