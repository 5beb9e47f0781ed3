"""Alternative click learners, rankings and searches: the laws of their results on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tidemark.plans import forecast, promotion


def _ids(spark, folder, table):
    return {r.id for r in spark.read.parquet(f"{folder}/{table}.parquet").select("id").distinct().collect()}


@pytest.mark.slow
def test_promotion_feature_ranking(spark, sf0001):
    rows = promotion.promotion_feature_ranking(spark, sf0001).collect()
    assert 0 < len(rows) <= 20 and all(r.importance > 0 for r in rows)
    total = 0.0
    for r in rows:
        total += r.importance
        assert abs(r.cumulative - total) < 1e-9


def test_grid_search_marks_the_least_error(spark, sf0001):
    rates, rounds = (0.01, 0.1, 0.3), (5, 20)
    rows = forecast.forecast_grid_search(spark, sf0001, rates, rounds).collect()
    for product in {r.Product_Key for r in rows}:
        own = sorted((r for r in rows if r.Product_Key == product), key=lambda r: (r.abs_error, r.eta, r.rounds))
        assert {(r.eta, r.rounds) for r in own} == {(e, n) for e in rates for n in rounds} and len(own) == 6
        assert [r.best for r in own] == [True] + [False] * 5
