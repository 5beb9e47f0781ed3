"""Mixing sources to target weights.

Each source gets a budget of words. Its documents are sorted by a random key
made from their content, and a running total finds the key where the budget
ends: documents up to there are taken. A budget above the source's size
repeats the whole source first. The cut is one key for each source, so taking
documents needs no sorting of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import count_words, read, staged
from tidemark.llm.prefix import running_totals

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: The most times that a source is repeated.
EPOCHS = 3


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``, one for each source.

    Sources share the sum of all sizes by weight. A target stops at ``epochs``
    times its source's size, and the excess is shared by the others in the
    same way. So targets follow the weights up to a common level: with sources
    sorted by how early they reach their limit, the level of the first one
    that doesn't is right for all. Sources are ordered by code point, null last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1))
    limit = epochs * F.col("source_size")
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", F.when(limit >= level * F.col("weight"), level))
    common = F.coalesce(F.first("level", ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0.0))
    return levels.select("source", "source_size", F.least(
        limit.cast("double"), common * F.col("weight")).alias("target"))


def _random_key() -> Column:
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def plan_mix(rows: DataFrame) -> DataFrame:
    """For each source its ``source_size``, ``target``, ``whole`` copies and last ``cut`` key of one more copy.

    ``rows`` has ``source``, ``size`` and ``key``. The document at the end of
    a budget is taken if more than half of it fits, so a source is off its
    target by half a document at most.
    """
    sizes = staged(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sizes = sizes.withColumn("whole", whole)
    before = running_totals(rows, {"before": "size"}, ["key"], ["source"])
    rest = sizes.select(F.col("source").alias("name"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    cuts = before.join(rest, F.col("source").eqNullSafe(F.col("name"))).where(
        F.col("before") + F.col("size") / 2 < F.col("rest")).groupBy("name").agg(F.max("key").alias("cut"))
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")


def _copies() -> Column:
    return F.col("whole") + F.coalesce((F.col("key") <= F.col("cut")).cast("int"), F.lit(0))


def _sized(docs: DataFrame) -> DataFrame:
    return staged(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), _random_key().alias("key")), "mix-sizes")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed documents with all their columns, each as often as the mix takes it.

    A null text has no words; it is taken when its key lies before the cut. A
    null source is a source of its own. An empty table stays empty.
    """
    plan = staged(plan_mix(_sized(docs)), "mix-plan").select(
        F.col("source").alias("_source"), F.col("whole").alias("_whole"), F.col("cut").alias("_cut"))
    copies = F.col("_whole") + F.coalesce((_random_key() <= F.col("_cut")).cast("int"), F.lit(0))
    taken = docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", copies)
    return taken.where("_copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    rows = _sized(read(spark, folder, "documents"))
    plan = staged(plan_mix(rows), "mix-plan").withColumnRenamed("source", "name")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))
