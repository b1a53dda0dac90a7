"""A training corpus from raw documents, in five steps.

1. quality: documents that the quality classifier rejects go.
2. near_duplicates: one document of each group of near copies stays.
3. decontamination: documents that hold a benchmark item go.
4. mix: documents are taken by the weights of their sources, some twice.
5. shards: the mix is divided into shards of near-equal bytes.

Each step takes (spark, docs, data_dir) and returns the documents for the next
one, in the columns of ``documents``; the last adds the column shard. ``run``
writes every step's result to the working folder and goes on from there, so a
lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertally.llm.decontamination import without_leaks
from ordertally.llm.mixing import mixed_documents
from ordertally.llm.near_duplicates import keep_one_of_each
from ordertally.llm.quality import keep_good, train_quality
from ordertally.llm.sharding import shard_documents
from ordertally.session import materialize
from ordertally.sources.tables import table_path

SHARDS = 16


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return keep_good(docs, train_quality(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each(docs, shingle=5, percent=80)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mix", weighted_mix),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over ``documents`` of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, step in STAGES[:-1]:
        docs = materialize(step(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
