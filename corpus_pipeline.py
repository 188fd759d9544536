"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchlens.llm import exact_dedup, mixing, near_duplicates, packing, quality
from matchlens.sources.tables import read_table, run_folder


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return quality.drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(docs, run_folder(spark, "distinct-documents"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, run_folder(spark, "dissimilar-documents"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    return mixing.sample_mixture(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into sequences of token ids, written in buckets of equal length."""
    sequences = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.write_buckets(sequences, run_folder(spark, "sequences"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mixture", mixed_documents),
    ("sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result stays in the run's folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        found = stage(spark, docs, tables_dir)
        found.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(found.schema).parquet(f"{folder}/{number}")
    return docs
