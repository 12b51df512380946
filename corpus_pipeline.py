"""From raw documents to training shards: five stages over the table of documents.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with their columns; the last returns each document's shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, mixing, quality, sharding, simhash
from shelfwise.llm.common import saved


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that fail the rules themselves or come from a failing host."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that hold passages of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Nine tenths of the words, three times as many in English as in any other language.

    Within a language sources share evenly; what one lacks goes to the others.
    """
    mixed = mixing.mix(docs, {"language": "lang", "host": "source"}, mixing.word_count(F.col("text")),
                       total_share=0.9, weights={"language": {"en": 3}})
    return mixed.select("doc.*")


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's shard and its slot there."""
    return sharding.assign_shards(docs, shards=40)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
