"""A training corpus from raw documents: quality, near duplicates, benchmark leaks, mixture, shards.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and works on all that the step before
it kept; the folder holds the ``labels`` and ``benchmark`` tables. ``run`` writes each step's result as
Parquet under the shared work folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arari.llm import boosted, leakage, mixing, near, sharding
from arari.llm.common import read_named
from arari.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return boosted.keep_good(docs, read_named(spark, folder, "labels"))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near.keep_distinct(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return leakage.drop_leaks(docs, read_named(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents so that length, language and source follow the target weights."""
    return mixing.keep_mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document; shards have near-equal bytes."""
    return sharding.with_shards(docs)


STAGES = [("quality classifier", good_quality), ("near duplicates", distinct), ("benchmark leaks", without_leaks),
          ("source mixture", mixed), ("shards", sharded)]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the ``documents`` of the folder ``path``."""
    docs, out = read_named(spark, path, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, path).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
