"""Headed CSV sink and schema-declared CSV source.

Fields are quoted where needed with quotes doubled inside them, white space
is written as it is, and reading uses multi-line records so that quoted
bodies keep their CR-LF line breaks byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.publish import latest_run, publish

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, location: str) -> str:
    """Publish ``df`` as a headed CSV folder under ``location``; return its run folder."""
    return publish(df, location, fmt="csv", **CSV_OPTIONS, quoteAll="false")


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema and multi-line records."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def read_latest_csv(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    return read_csv(spark, latest_run(spark, location), schema)
