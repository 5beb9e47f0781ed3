"""Planning jobs: sales ranges, promotion uplift and the audit of the promotion model."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.forecaster import ForecastSettings, total_range
from tidemark.operators import forecast as fops
from tidemark.plans import forecast, promotion
from tidemark.session import job_dir, shared_dir
from tidemark.sources.publish import read_published

WEEKS = [date(2013, 1, 6) + timedelta(7 * i) for i in range(200)]


def season(i):
    return 100 + 20 * math.sin(2 * math.pi * i / 52.18)


def test_uplift_is_found_and_never_learned_from(spark):
    def run(factor):
        rows = [("p", d, season(i) * (factor if i % 5 == 0 else 1), i % 5 == 0) for i, d in enumerate(WEEKS)]
        rows += [("never", WEEKS[0], 3.0, False), ("always", WEEKS[0], 4.0, True)]
        got = fops.promotion_uplift(spark.createDataFrame(rows, "Product_Key string, ds date, Sales double, promoted boolean"))
        return {r.Product_Key: r for r in got.collect()}

    double, triple = run(2), run(3)
    assert double["p"].promo_weeks == 40 and double["p"].uplift == pytest.approx(1, abs=0.05)
    assert triple["p"].uplift == pytest.approx(2, abs=0.05) and triple["p"].expected_sales == double["p"].expected_sales
    assert tuple(double["never"])[1:] == (0, 0.0, None, None, None) and tuple(double["always"])[1:] == (1, 4.0, None, None, None)


def test_uplift_over_all_products(spark, sf001):
    total = forecast.promo_sales_uplift(spark, sf001).agg(F.sum("extra_sales") / F.sum("expected_sales")).first()[0]
    assert 0.4 < total < 1.2


def test_range_widens_with_noise():
    days, ahead = np.arange(150) * 7, np.arange(150, 155) * 7
    noise = np.random.default_rng(5).normal(size=150)
    every = [ForecastSettings(noise_scale=n, seasonality_scale=0.1) for n in (0.01, 0.03, 0.1, 0.3)]
    widths = []
    for size in (1, 20):
        mean, (low, middle, high) = total_range(days, 100 + size * noise, ahead, every, (0.1, 0.5, 0.9))
        assert low < middle < high and low < 500 < high and mean == pytest.approx(middle, rel=0.05)
        widths.append(high - low)
    assert widths[1] > 5 * widths[0]
    assert total_range(days[:1], np.array([4.0]), ahead, every, (0.1, 0.9)) == (20.0, [pytest.approx(20), pytest.approx(20)])


def test_ranges_hold_most_totals(spark, sf001):
    rows = forecast.demand_range(spark, sf001).collect()
    known = [r for r in rows if r.actual_total is not None]
    assert len({r.Product_Key for r in rows}) == len(rows) and all(0 <= r.q10 <= r.q50 <= r.q90 for r in rows)
    assert len(known) >= 50 and 0.65 <= sum(r.q10 <= r.actual_total <= r.q90 for r in known) / len(known) <= 0.95


def test_group_audit_by_hand(spark):
    rows = [("a", 1, 0.9), ("a", 1, 0.1), ("a", 0, 0.5), ("a", 0, 0.296), ("b", 1, 0.3), (None, 0, 0.0)]
    got = promotion.group_audit(spark.createDataFrame(rows, "team string, is_promoted int, prob double"), ["team"]).collect()
    assert {tuple(r) for r in got} == {
        ("team", "a", 4, 2, 2, 1, 0.5, 0.5), ("team", "b", 1, 1, 1, 1, 1.0, None), ("team", None, 1, 0, 0, 0, None, 0.0)}


def test_audit_of_whole_table(spark, sf0001, monkeypatch):
    monkeypatch.setitem(promotion.GBT_PARAMS, "maxIter", 5)
    shared_dir(spark)
    output = job_dir(spark, "audit-test")
    _, auc = promotion.promotion_group_audit_job(spark, sf0001, output)
    sums = read_published(spark, output).groupBy("column_name").agg(*[F.sum(c).alias(c) for c in ("employees", "promoted", "labelled", "hits")]).collect()
    assert len(sums) == len(promotion.AUDITED) and len({tuple(r)[1:] for r in sums}) == 1
    _, employees, promoted, labelled, hits = sums[0]
    assert hits / promoted >= (labelled - hits) / (employees - promoted) and auc > 0.5
