"""Prepare the document table for training: filter, deduplicate, decontaminate, mix and encode it.

Each stage takes the documents that the one before it kept, as written and read back, and the folder with the other
tables. The last one writes token files and returns their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemend.llm import decontamination, jaccard_join, language_id, mixture, token_files
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters; fill missing languages."""
    return language_id.with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 percent or more."""
    return jaccard_join.without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.without_leaks(docs, read_named(spark, data_dir, "benchmark", ["item_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixture.mixed_documents(docs, read_named(spark, data_dir, "labels", ["doc_id", "quality"]))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files and return the index of those."""
    return token_files.index_of_encoded(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("mixture", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, writing each one's result to the shared folder."""
    docs = read_named(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
