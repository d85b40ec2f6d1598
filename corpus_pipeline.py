"""From raw documents to sharded training text, in five stages.

Each stage takes the session, what its predecessor kept and the folder of tables, and its result
is stored before the next one reads it.  Tables that a stage writes on the way are deleted then.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from ordermart.llm.tables import read_table, stored_alone

SHARDS = 8


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes failing lines, and documents that are too short, repetitive or mostly failing."""
    return quality_rules.clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold text of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard of each document."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_alone(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
