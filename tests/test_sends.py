"""Send features and funnel rates against DuckDB and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from tidemark.functions.hashing import h_py
from tidemark.operators import sends as ops
from tidemark.plans import sends as plans

CASES = [
    (plans.sends_ingest, plans.SENDS_INGEST_SQL),
    (plans.send_time_features, plans.SEND_TIME_FEATURES_SQL),
    (plans.user_funnel_rates, plans.USER_FUNNEL_RATES_SQL),
    (plans.channel_funnel_rates, plans.CHANNEL_FUNNEL_RATES_SQL),
    (plans.weekday_click_rate, plans.WEEKDAY_CLICK_RATE_SQL),
    (plans.cold_start_rates, plans.COLD_START_RATES_SQL),
    (plans.user_rates_oof, plans.USER_RATES_OOF_SQL),
    (plans.campaign_performance, plans.CAMPAIGN_PERFORMANCE_SQL),
    (plans.month_holdout_split, plans.MONTH_HOLDOUT_SPLIT_SQL),
    (plans.sends_month_profile, plans.SENDS_MONTH_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base), sql)


SEND_SCHEMA = "id string, user_id bigint, campaign_id int, send_date string, is_open int, is_click int"


def test_office_hours_edges(spark):
    rows = [(f"x{i}", 1, 30, f"01-01-2024 {t}", 0, 0) for i, t in enumerate(["09:59", "10:00", "18:59", "19:00"])]
    df = ops.time_features(ops.with_send_ts(spark.createDataFrame(rows, SEND_SCHEMA))).orderBy("id")
    assert [r.office_hours for r in df.collect()] == [0, 1, 1, 0]
    assert {r.day_of_week for r in df.collect()} == {"monday_week"}


def test_funnel_and_cold_start_hand_case(spark):
    rows = [("a", 1, 30, None, 1, 1), ("b", 1, 30, None, 1, 0), ("c", 1, 30, None, 0, 0), ("d", 1, 30, None, 0, 0),
            ("e", 2, 30, None, 0, 0)]
    rates = ops.user_funnel_rates(spark.createDataFrame(rows, SEND_SCHEMA))
    got = {r.user_id: (r.open_rate, r.click_rate, r.click_if_open) for r in rates.collect()}
    assert got == {1: (0.5, 0.25, 0.5), 2: (0.0, 0.0, 0.0)}
    test = spark.createDataFrame([("t1", 9), ("t2", 1)], "id string, user_id bigint")
    cold = {r.id: r for r in ops.cold_start_rates(test, rates).collect()}
    assert (cold["t1"].new_user, cold["t1"].open_rate, cold["t1"].click_rate, cold["t1"].click_if_open) == (1, 0.25, 0.125, 0.25)
    assert (cold["t2"].new_user, cold["t2"].open_rate) == (0, 0.5)


def test_out_of_fold_rates_ignore_own_label(spark, sf001):
    sends = plans.train_sends(spark, sf001).where(F.col("user_id") == 500)
    base = {r.id: r for r in ops.other_fold_rates(sends).collect()}
    victim = sorted(base)[0]
    flipped = sends.withColumn(
        "is_open", F.when(F.col("id") == victim, 1 - F.coalesce("is_open", F.lit(0))).otherwise(F.col("is_open"))
    ).withColumn("is_click", F.when(F.col("id") == victim, 1 - F.col("is_click")).otherwise(F.col("is_click")))
    again = {r.id: r for r in ops.other_fold_rates(flipped).collect()}
    assert base[victim] == again[victim]
    assert base[victim].fold == h_py("fold", victim) % 5


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.campaign_id: r for r in plans.approx_distinct_users_per_campaign(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.sql(
        "SELECT campaign_id, count(*), count(DISTINCT user_id) FROM (SELECT campaign_id, user_id FROM email_sends "
        "UNION ALL SELECT campaign_id, user_id FROM email_sends_test) GROUP BY campaign_id"
    ).fetchall()
    assert len(exact) == len(got)
    for cid, n, users in exact:
        assert got[cid].sends == n
        assert abs(got[cid].approx_users - users) <= 0.05 * users


def test_column_check(spark, sf001):
    rows = {(r.pair, r.column_name): r for r in plans.train_test_column_check(spark, sf001).collect()}
    assert rows[("sends", "is_open")].in_test is False and rows[("sends", "is_open")].same_type is False
    assert rows[("sends", "id")].same_type is True
    assert rows[("employees", "is_promoted")].in_train is True
