"""Streaming jobs run over a table folder until the stream is drained.

Each job streams one table of the folder, keeps its progress in the
shared work folder and returns the table its sink has written. Run again
with the same progress folder, a job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import job_dir
from tidemark.streaming import jobs


def sends_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled sends streamed in, each id appended once."""
    work = job_dir(spark, "sends_stream_dedup")
    stream = jobs.stream_table(spark, base_dir, "email_sends", jobs.SEND_STREAM_SCHEMA)
    jobs.run_to_end(jobs.start_sends_dedup(stream, f"{work}/table", f"{work}/progress"))
    return spark.read.schema(jobs.SEND_STREAM_SCHEMA).parquet(f"{work}/table")


def user_funnel_rates_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user rates maintained over the labelled send stream."""
    work = job_dir(spark, "user_funnel_rates_stream")
    stream = jobs.stream_table(spark, base_dir, "email_sends", jobs.SEND_STREAM_SCHEMA)
    jobs.run_to_end(jobs.start_user_rates(spark, stream, f"{work}/table", f"{work}/progress"))
    return jobs.read_user_rates(spark, f"{work}/table")


def weekly_sales_stream_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-week sales totals maintained over the weekly sales stream."""
    work = job_dir(spark, "weekly_sales_stream_totals")
    stream = jobs.stream_table(spark, base_dir, "weekly_sales", jobs.SALES_STREAM_SCHEMA)
    jobs.run_to_end(jobs.start_weekly_totals(spark, stream, f"{work}/table", f"{work}/progress"))
    return jobs.read_weekly_totals(spark, f"{work}/table")


SENDS_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM email_sends"

WEEKLY_SALES_STREAM_TOTALS_SQL = """SELECT Date, count(DISTINCT Product_Key)::BIGINT AS products, sum(Sales) AS total_sales,
       count(*) FILTER (WHERE Sales = 0)::BIGINT AS zero_rows, count(*) FILTER (WHERE Sales IS NULL)::BIGINT AS null_rows
FROM (SELECT DISTINCT * FROM weekly_sales) GROUP BY Date"""
