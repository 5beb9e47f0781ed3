"""Streaming jobs: drained results equal batch results; restarts neither lose nor repeat."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import assert_same, duck
from tidemark.plans import sends as send_plans
from tidemark.plans import streams as plans
from tidemark.streaming import jobs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dedup_stream_equals_distinct(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(plans.sends_stream_dedup(spark, base), duck(base), plans.SENDS_STREAM_DEDUP_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_user_rates_stream_equals_batch(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(plans.user_funnel_rates_stream(spark, base), duck(base), send_plans.USER_FUNNEL_RATES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weekly_totals_stream(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(plans.weekly_sales_stream_totals(spark, base), duck(base), plans.WEEKLY_SALES_STREAM_TOTALS_SQL)


def _write_parts(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_streams_read_tables_of_several_files(spark, sf001):
    base = tempfile.mkdtemp(prefix="folders-")
    for name in ("email_sends", "weekly_sales"):
        _write_parts(spark.read.parquet(f"{sf001}/{name}.parquet"), f"{base}/{name}.parquet", 3)
    assert_same(plans.sends_stream_dedup(spark, base), duck(sf001), plans.SENDS_STREAM_DEDUP_SQL)
    assert_same(plans.user_funnel_rates_stream(spark, base), duck(sf001), send_plans.USER_FUNNEL_RATES_SQL)
    assert_same(plans.weekly_sales_stream_totals(spark, base), duck(sf001), plans.WEEKLY_SALES_STREAM_TOTALS_SQL)


def test_restart_neither_loses_nor_repeats(spark, sf001):
    sends = spark.read.parquet(f"{sf001}/email_sends.parquet")
    base = tempfile.mkdtemp(prefix="feed-")
    feed = f"{base}/email_sends.parquet"
    work = tempfile.mkdtemp(prefix="work-")
    _write_parts(sends, feed, 3)
    stream = jobs.stream_table(spark, base, "email_sends", jobs.SEND_STREAM_SCHEMA)
    jobs.run_to_end(jobs.start_sends_dedup(stream, f"{work}/table", f"{work}/progress"))
    first = spark.read.parquet(f"{work}/table").count()
    # Redeliver every row again in new files, then restart from the saved progress.
    _write_parts(sends, feed, 2)
    stream = jobs.stream_table(spark, base, "email_sends", jobs.SEND_STREAM_SCHEMA)
    jobs.run_to_end(jobs.start_sends_dedup(stream, f"{work}/table", f"{work}/progress"))
    out = spark.read.parquet(f"{work}/table")
    distinct_ids = sends.select("id").distinct().count()
    assert first == distinct_ids
    assert out.count() == distinct_ids and out.select("id").distinct().count() == distinct_ids


def test_user_rates_restart(spark, sf001):
    sends = spark.read.parquet(f"{sf001}/email_sends.parquet")
    base = tempfile.mkdtemp(prefix="feed-")
    feed = f"{base}/email_sends.parquet"
    work = tempfile.mkdtemp(prefix="work-")
    _write_parts(sends, feed, 2)
    stream = jobs.stream_table(spark, base, "email_sends", jobs.SEND_STREAM_SCHEMA)
    jobs.run_to_end(jobs.start_user_rates(spark, stream, f"{work}/table", f"{work}/progress"))
    _write_parts(sends, feed, 2)
    stream = jobs.stream_table(spark, base, "email_sends", jobs.SEND_STREAM_SCHEMA)
    jobs.run_to_end(jobs.start_user_rates(spark, stream, f"{work}/table", f"{work}/progress"))
    assert_same(jobs.read_user_rates(spark, f"{work}/table"), duck(sf001), send_plans.USER_FUNNEL_RATES_SQL)


def _batches(work):
    return len([n for n in os.listdir(f"{work}/progress/commits") if n.isdigit()])


def test_many_small_files_share_a_batch_and_small_batches_give_the_same_rows(spark, sf001):
    base = tempfile.mkdtemp(prefix="small-files-")
    _write_parts(spark.read.parquet(f"{sf001}/weekly_sales.parquet"), f"{base}/weekly_sales.parquet", 4)
    for size, batches in ((2**30, 1), (1, 4)):
        work = tempfile.mkdtemp(prefix="work-")
        stream = jobs.stream_table(spark, base, "weekly_sales", jobs.SALES_STREAM_SCHEMA, size)
        jobs.run_to_end(jobs.start_weekly_totals(spark, stream, f"{work}/table", f"{work}/progress"))
        assert _batches(work) == batches
        assert_same(jobs.read_weekly_totals(spark, f"{work}/table"), duck(sf001), plans.WEEKLY_SALES_STREAM_TOTALS_SQL)


def test_seen_ids_are_kept_on_disk_over_batches_and_restarts(spark, sf001):
    base, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    sends = spark.read.parquet(f"{sf001}/email_sends.parquet")
    for _ in range(2):  # the second time, every row is delivered again
        _write_parts(sends, f"{base}/email_sends.parquet", 2)
        stream = jobs.stream_table(spark, base, "email_sends", jobs.SEND_STREAM_SCHEMA, 1)
        jobs.run_to_end(jobs.start_sends_dedup(stream, f"{work}/table", f"{work}/progress"))
    assert "RocksDBStateStoreProvider" in open(f"{work}/progress/offsets/0").read()
    assert_same(spark.read.parquet(f"{work}/table"), duck(sf001), plans.SENDS_STREAM_DEDUP_SQL)


def test_state_memory_is_bounded_for_each_partition_by_itself(spark):
    store = "spark.sql.streaming.stateStore.rocksdb."
    before = spark.conf.get(store + "writeBufferSizeMB", None)
    with jobs.state_on_disk(spark):
        assert spark.conf.get(store + "boundedMemoryUsage", "false") == "false"
        assert int(spark.conf.get(store + "writeBufferSizeMB")) * int(spark.conf.get(store + "maxWriteBufferNumber")) <= 16
    assert spark.conf.get(store + "writeBufferSizeMB", None) == before


def test_user_rates_keep_only_seen_ids_and_count_a_replayed_batch_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="work-")
    stream = jobs.stream_table(spark, sf0001, "email_sends", jobs.SEND_STREAM_SCHEMA)
    jobs.run_to_end(jobs.start_user_rates(spark, stream, f"{work}/table", f"{work}/progress"))
    assert os.listdir(f"{work}/progress/state") == ["0"]
    spark.read.parquet(f"{work}/table").write.parquet(f"{work}/again")  # what a replay would append
    spark.read.parquet(f"{work}/again").write.mode("append").parquet(f"{work}/table")
    assert_same(jobs.read_user_rates(spark, f"{work}/table"), duck(sf0001), send_plans.USER_FUNNEL_RATES_SQL)
