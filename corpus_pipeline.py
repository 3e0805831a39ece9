"""Prepares a text corpus for training: quality, copies, repeated passages, benchmark passages, tokens.

Each stage is a function of (spark, docs, tables_dir) that returns a table; it is
written as Parquet, and the next stage reads it again. All stages but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestkit.llm import queries
from ingestkit.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the frequent lines of their host."""
    return queries.good_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return queries.without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds."""
    return queries.without_repeated_passages(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't contaminated by the folder's table ``benchmark``."""
    return queries.without_benchmark_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, which decode to their texts."""
    return queries.encoded(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", remove_benchmark_documents),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
