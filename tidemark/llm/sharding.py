"""Contiguous shards of nearly equal size.

Documents are put in order of their ids. Running totals of their sizes run
over all tasks, and the global total is cut at equal steps: a document belongs
to the shard in which its middle byte lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read, staged
from tidemark.llm.prefix import running_totals

SHARDS = 40
#: Bytes that a document takes in a shard beside its text.
OVERHEAD = 16


def _size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long")


def _checksum() -> Column:
    return F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def place(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, 2 ... in each shard) to rows of ``doc_id``, ``size`` and ``text_crc32``."""
    ordered = staged(running_totals(rows.withColumn("_one", F.lit(1).cast("long")), {"_before": "size", "_rank": "_one"},
                                    ["doc_id", "text_crc32", "size"], []), "shard-order")
    total = ordered.agg(F.sum("size")).first()[0] or 1
    shard = F.least(F.floor((F.col("_before") + F.col("size") / 2) * shards / total), F.lit(shards - 1)).cast("int")
    placed = ordered.withColumn("shard", shard)
    first = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    # one row for each shard
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("_rank") - F.col("_first")).select(
        *rows.columns, "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with all their columns and ``shard``, which replaces a column of that name.

    Where the shards begin is found on ids and sizes alone; each document then
    finds its shard by comparing itself with these few places, so texts are
    neither sorted nor shuffled. Null ids come first; a null text takes its
    overhead; repeated rows lie in one shard.
    """
    rows = staged(docs.select("doc_id", _size().alias("size"), _checksum().alias("text_crc32")), "document-sizes")
    key = ("doc_id", "text_crc32", "size")
    starts = place(rows, shards).groupBy("shard").agg(F.min(F.struct(*key)).alias("start")).orderBy("shard").collect()
    own = F.struct(F.col("doc_id"), _checksum().alias("text_crc32"), _size().alias("size"))
    kind = rows.select(F.struct(*key).alias("k")).schema["k"].dataType.simpleString()
    shard = F.lit(starts[0]["shard"] if starts else 0)
    for s in starts[1:]:
        shard = F.when(own >= F.struct(*map(F.lit, s["start"])).cast(kind), F.lit(s["shard"])).otherwise(shard)
    return docs.withColumn("shard", shard)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    rows = read(spark, folder, "documents").select("doc_id", _size().alias("size"), _checksum().alias("text_crc32"))
    return place(staged(rows, "document-sizes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
