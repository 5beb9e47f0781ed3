"""Helpers that the text operators share.

A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import job_dir

def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table stored as ``<folder>/<table>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    The result has no lineage beyond its files, so a lost executor never
    repeats the work behind it, and every later use sees the same rows.
    """
    path = f"{job_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null.

    Splitting on one plain character is several times faster than matching
    words with a pattern.
    """
    spaced = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    return F.coalesce(F.array_remove(F.split(spaced, " ", -1), ""), F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")
