"""Structured Streaming jobs over send and sales feeds.

Each job reads a Parquet table as a stream, keeps its progress in a
checkpoint folder and writes through an exactly-once sink, so a restart from
the saved progress neither loses nor repeats rows. Repeated deliveries are
dropped by a keyed streaming de-duplication whose seen-key state lives in
the checkpoint's state store. New queries keep it in RocksDB, on disk, unless
the session names another provider: seen keys are never forgotten, and a large
send log has more of them than an executor's heap holds.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.sends import funnel_aggregates, funnel_rates
from tidemark.sources.tables import EMAIL_SENDS, WEEKLY_SALES


def stream_table(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType, bytes_per_batch: int = 2**30
) -> DataFrame:
    """A table as a stream, with a declared schema, up to ``bytes_per_batch`` of files per batch.

    Every batch commits all state partitions, whatever its size, so batches are
    measured in bytes: a table of many small files takes no more of them. The
    table is one Parquet file or a folder of part files. The braces make the
    path a pattern, which the stream reader needs to accept a single file.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.{{parquet}}")


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Memory is bounded for each state partition by itself: under one bound for all
    # of a process, partitions wait for each other's writes once many are open.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.maxWriteBufferNumber": "2",
    # counting the keys would read each one again before it is written
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # a batch then commits its changes, not a copy of the whole state
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; settings of the session's own stand."""
    ours = {k: v for k, v in STATE_STORE.items() if spark.conf.get(k, None) is None}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)


def start(writer, spark: SparkSession, *location: str):
    """Start a streaming write with its state on disk."""
    with state_on_disk(spark):
        return writer.start(*location)


def run_to_end(query) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# ---------------------------------------------------------------- de-duplicated ingest

def dedup_sends_stream(sends: DataFrame) -> DataFrame:
    """Each send id once; later deliveries of a seen id are dropped."""
    return sends.dropDuplicates(["id"])


def start_sends_dedup(sends: DataFrame, output: str, checkpoint: str):
    """Append each distinct send to a Parquet table; the file sink commits per batch."""
    writer = (
        dedup_sends_stream(sends)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, sends.sparkSession, output)


# ---------------------------------------------------------------- per-user rates

BATCH = "batch_id"


def _append_changes(location: str, columns: list[str]) -> Callable:
    """A foreachBatch writer that appends a batch's changed rows, tagged with the batch id.

    The table is a change log: each micro-batch adds the current values of
    the keys it changed, so a batch costs in proportion to its changes, not
    to the table. Replaying a batch after a failure appends the same rows
    with the same batch id, which readers resolve to the same values.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).withColumn(BATCH, F.lit(batch_id)).write.mode("append").parquet(location)

    return append


def read_latest(spark: SparkSession, location: str, key: list[str], columns: list[str]) -> DataFrame:
    """The latest value of every key in a change log written by ``_append_changes``.

    One grouped aggregate picks, per key, the row of the highest batch id.
    """
    values = [c for c in columns if c not in key]
    log = spark.read.parquet(location)
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return latest.select(*key, *[F.col(f"__v.{c}").alias(c) for c in values])


COUNT_COLUMNS = ["user_id", "sends", "opens", "clicks"]


def start_user_rates(spark: SparkSession, sends: DataFrame, output: str, checkpoint: str):
    """Maintain per-user send, open and click counts over distinct sends.

    Only the seen send ids are kept as state. Each batch appends what its new
    sends add to the counts of their users, tagged with the batch id.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("user_id").agg(*funnel_aggregates()).select(*COUNT_COLUMNS)
        added.withColumn(BATCH, F.lit(batch_id)).write.mode("append").parquet(output)

    new = dedup_sends_stream(sends.select("id", "user_id", "is_open", "is_click"))
    return start(new.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(append), spark)


def read_user_rates(spark: SparkSession, output: str) -> DataFrame:
    """The maintained counts with their open, click and click-among-opens rates.

    A batch that was replayed after a failure has appended the same rows again; they count once.
    """
    added = spark.read.parquet(output).distinct()
    return funnel_rates(added.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS if c != "user_id"]))


def read_weekly_totals(spark: SparkSession, output: str) -> DataFrame:
    """The maintained per-week totals."""
    return read_latest(spark, output, ["Date"], TOTAL_COLUMNS)


# ---------------------------------------------------------------- weekly sales totals

TOTAL_COLUMNS = ["Date", "products", "total_sales", "zero_rows", "null_rows"]


def start_weekly_totals(spark: SparkSession, sales: DataFrame, output: str, checkpoint: str):
    """Maintain per-week totals over distinct (product, week) rows.

    Rows with the same product and week are copies, so keeping one per key
    counts each delivered row once.
    """
    totals = sales.dropDuplicates(["Product_Key", "Date"]).groupBy("Date").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("Sales").alias("total_sales"),
        F.count_if(F.col("Sales") == 0).alias("zero_rows"),
        F.count_if(F.col("Sales").isNull()).alias("null_rows"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_changes(output, TOTAL_COLUMNS))
    )
    return start(writer, spark)


SEND_STREAM_SCHEMA = EMAIL_SENDS
SALES_STREAM_SCHEMA = WEEKLY_SALES
