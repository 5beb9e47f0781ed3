"""Publishing result tables so that a rerun replaces an earlier run.

A table location holds one folder per run, named so that names sort by time.
A run becomes visible only when its writer commits (Spark's file committer
then leaves a ``_SUCCESS`` marker), and readers take the latest committed
run. A job stopped half way leaves an uncommitted folder that no reader ever
sees, so a rerun gives a complete table with no duplicate rows, and nothing
has to be deleted to replace an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import job_dir, run_id


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return path.getFileSystem(conf), path, jvm


def publish(df: DataFrame, location: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new run under ``location``; return the run's folder."""
    target = f"{location.rstrip('/')}/run={run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(target)
    return target


def latest_run(spark: SparkSession, location: str) -> str:
    """The folder of the latest committed run under ``location``."""
    fs, path, jvm = _fs(spark, location)
    runs = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("run="):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    runs.append(status.getPath().toString())
    if not runs:
        raise FileNotFoundError(f"no committed run under {location}")
    return sorted(runs)[-1]


def read_published(spark: SparkSession, location: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read the latest committed run of a published table."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(latest_run(spark, location))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a table was written to ``folder`` as a whole."""
    fs, path, jvm = _fs(spark, folder)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder once and read from there.

    Like a checkpoint, but in columns: a later job reads only those it uses.
    """
    folder = job_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
