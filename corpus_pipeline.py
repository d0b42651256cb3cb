"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and its result is written
as Parquet before the next one reads it.  All but the last return documents with
their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from equistat.llm import mixing, near_duplicates, packing, personal_data, quality
from equistat.session import job_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the trees fitted on the labelled ones."""
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents so that every stretch holds the sources in their target shares."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences, which keep the mixed order."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_order=True)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
