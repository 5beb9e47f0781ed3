"""Jobs over a collection of text documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import text as tx
from tidemark.sources.tables import table_path


def normalize_punctuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with punctuation set apart, ready for splitting into words."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return docs.select("doc_id", tx.normalize_punctuation("text").alias("normalized_text"))


NORMALIZE_PUNCTUATION_SQL = r"""SELECT doc_id, regexp_replace(regexp_replace(regexp_replace(text,
    '\.+', '. ', 'g'), '([.,!#?()=<>*/&}~^@|{])', ' \1 ', 'g'), '[\s\v\x{85}\p{Z}]{2,}', ' ', 'g') AS normalized_text
FROM documents"""
