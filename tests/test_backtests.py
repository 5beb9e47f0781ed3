"""Backtests and drift: small cases by hand and the rule that later rows never change a forecast."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from tidemark.operators import forecast as fops
from tidemark.operators import profile
from tidemark.plans import forecast
from tidemark.plans import profile as profile_plans


def test_drift_by_hand(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    test = spark.createDataFrame([("a",), ("c",)], "x string")
    assert [tuple(r) for r in profile.value_drift(train, test, ["x"]).collect()] == [("x", 0.25, 0.0, 0.5, 0.5)]
    same, empty = profile.value_drift(train, train, ["x"]).first(), profile.value_drift(train, test.limit(0), ["x"]).first()
    assert same.distance == 0 and same.unseen_share == 0
    assert empty.test_null_share == 0 and empty.distance == 0.5


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_drift_matches_sql(spark, folder, request):
    base_dir = request.getfixturevalue(folder)
    assert_same(profile_plans.train_test_drift(spark, base_dir), duck(base_dir), profile_plans.TRAIN_TEST_DRIFT_SQL)


def _weeks(spark, later: float | None):
    """120 weeks of two products; sales from week 100 on are ``later``, and product b starts there."""
    rows = [("a", i, 20.0 + 5 * math.sin(i / 8) if i < 100 else later) for i in range(120)]
    rows += [("b", i, later) for i in range(100, 120)]
    return spark.createDataFrame(rows, "Product_Key string, Date int, Sales double").withColumn(
        "ds", F.expr("date_add(date '2014-01-05', 7 * Date)"))


def test_later_sales_never_change_a_forecast(spark):
    def forecasts(later):
        rows = fops.backtest(_weeks(spark, later), (100, 105), 5).collect()
        return {(r.Product_Key, r.Date): r for r in rows}

    one, other = forecasts(3.0), forecasts(900.0)
    assert {k for k in one if k[0] == "a"} == {("a", d) for d in range(100, 110)}
    assert {k for k in one if k[0] == "b"} == {("b", d) for d in range(105, 110)}
    assert all(r.lead == r.Date - r.cutoff + 1 and 1 <= r.lead <= 5 and r.yhat_final >= 0 for r in one.values())
    for d in range(100, 105):
        assert one["a", d].yhat_final == other["a", d].yhat_final
    assert one["a", 105].yhat_final != other["a", 105].yhat_final
    assert {k[0] for k in forecasts(None)} == {"a"}  # b never has a known sale


def test_forecast_backtest_reports_each_cutoff(spark, sf0001, tmp_path):
    folder, scores = forecast.forecast_backtest_job(spark, sf0001, str(tmp_path))
    rows = spark.read.parquet(folder)
    assert sorted(scores) == list(forecast.BACKTEST_CUTOFFS)
    assert rows.count() == rows.select("Product_Key", "Date").distinct().count()


def test_cross_validated_search_has_one_best_rate(spark, sf0001):
    rows = forecast.forecast_cv_search(spark, sf0001).collect()
    for product in {r.Product_Key for r in rows}:
        own = [r for r in rows if r.Product_Key == product]
        assert [r.mae for r in own if r.best] == [min(r.mae for r in own)] and len(own) == 2
