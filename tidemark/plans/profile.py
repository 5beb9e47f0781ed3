"""Shape and missing-value profiles of every domain table, and drift between training and scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import profile
from tidemark.sources.tables import DOMAIN_TABLES, SCHEMAS, read_distinct, table_path


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The tables with the columns and types that their files hold, declared or not."""
    return {name: spark.read.parquet(table_path(base_dir, name)) for name in DOMAIN_TABLES}


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, column types and non-missing counts for each domain table."""
    return profile.table_profile(_tables(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column for each domain table."""
    return profile.null_counts(_tables(spark, base_dir))


def _present(table: str, col: str, dtype) -> str:
    if dtype.simpleString() in ("double", "float"):
        return f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT isnan({col}))"
    return f"count({col})"


def _profile_sql(table: str) -> str:
    fields = SCHEMAS[table].fields
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {i + 1}::INTEGER AS position, "
        f"'{f.dataType.simpleString()}' AS data_type, (SELECT count(*) FROM {table})::BIGINT AS row_count, "
        f"(SELECT {_present(table, f.name, f.dataType)} FROM {table})::BIGINT AS non_missing, "
        f"{len(fields)}::INTEGER AS column_count"
        for i, f in enumerate(fields)
    )


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in DOMAIN_TABLES)

NULL_COUNTS_SQL = f"""SELECT table_name, column_name, (row_count - non_missing)::BIGINT AS missing,
       100.0 * (row_count - non_missing) / nullif(row_count, 0) AS missing_pct
FROM ({TABLE_PROFILE_SQL})"""


#: Training tables with the tables that their models score, and the column that identifies a row.
SCORED_PAIRS = (("sends", "email_sends", "email_sends_test", "id"), ("employees", "employees", "employees_test", "employee_id"))


def train_test_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column, how far the rows to be scored differ from the training rows."""
    found = []
    for pair, train, test, key in SCORED_PAIRS:
        common = [f.name for f in SCHEMAS[train] if f.name in SCHEMAS[test].names and f.name != key]
        rows = [read_distinct(spark, base_dir, t, common) for t in (train, test)]
        found.append(profile.value_drift(*rows, common).select(F.lit(pair).alias("pair"), "*"))
    return found[0].unionByName(found[1])


def _drift_sql(pair: str, train: str, test: str, column: str) -> str:
    return f"""SELECT '{pair}' AS pair, '{column}' AS column_name,
       coalesce(sum(a) FILTER (WHERE v IS NULL) / sum(a), 0)::DOUBLE AS train_null_share,
       coalesce(sum(b) FILTER (WHERE v IS NULL) / sum(b), 0)::DOUBLE AS test_null_share,
       coalesce(sum(b) FILTER (WHERE v IS NOT NULL AND a = 0) / sum(b), 0)::DOUBLE AS unseen_share, sum(abs(p - q)) / 2 AS distance
FROM (SELECT v, sum(a) AS a, sum(b) AS b, sum(a) / sum(sum(a)) OVER () AS p, sum(b) / sum(sum(b)) OVER () AS q
      FROM (SELECT {column} AS v, 1 AS a, 0 AS b FROM (SELECT DISTINCT * FROM {train})
            UNION ALL SELECT {column}, 0, 1 FROM (SELECT DISTINCT * FROM {test})) GROUP BY v)"""


TRAIN_TEST_DRIFT_SQL = "\nUNION ALL\n".join(
    _drift_sql(pair, train, test, f.name)
    for pair, train, test, key in SCORED_PAIRS for f in SCHEMAS[train] if f.name in SCHEMAS[test].names and f.name != key)
