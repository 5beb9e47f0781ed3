"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes the documents that the stage before it kept and the folder of
tables. Its result is written as Parquet and read again by the next stage, so a
lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import read, staged
from tidemark.llm.decontaminate import drop_contaminated
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import keep_good
from tidemark.llm.sharding import shard_documents
from tidemark.llm.simhash import drop_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of each source as often as its weight asks for."""
    return mix_sources(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return shard_documents(docs)


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; returns the sharded corpus."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
