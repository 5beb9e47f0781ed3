"""Model jobs: metrics by hand, out-of-fold laws, and the laws of the whole jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators import forecast as fops
from tidemark.plans import forecast as fplans
from tidemark.plans import promotion
from tidemark.session import shared_dir


def test_accuracy_hand_case(spark):
    df = spark.createDataFrame([(10.0, 12.0), (30.0, 24.0), (None, 5.0)], "Sales double, final_forecast double")
    assert abs(fplans.accuracy(df) - 0.8) < 1e-12


def test_blend_and_clip(spark):
    fits = spark.createDataFrame(
        [("a", 100.0, 200.0, 1.0, 2.0), ("b", -10.0, 0.0, -5.0, -1.0)],
        "Product_Key string, yhat1 double, yhat2 double, yhat_lower double, yhat_upper double",
    ).withColumns({"ds": F.current_date(), "trend": F.lit(0.0), "yearly": F.lit(0.0)})
    got = {r.Product_Key: r for r in fops.blend(fits).collect()}
    assert abs(got["a"].yhat_final - 85.8) < 1e-9
    assert got["b"].yhat_final == 0.0 and got["b"].yhat_lower == 0.0 and got["b"].yhat_upper >= 0.0


def _synthetic(spark, flip=None):
    rows = []
    for i in range(300):
        x1, x2 = (i * 37 % 101) / 101.0, (i * 53 % 97) / 97.0
        y = 1 if x1 + 0.3 * x2 > 0.7 else 0
        if flip == i:
            y = 1 - y
        rows.append((f"r{i}", i % 3, float(y), x1, x2))
    return spark.createDataFrame(rows, "id string, fold int, label double, x1 double, x2 double")


def test_promotion_laws(spark, sf001):
    folder, metrics = promotion.promotion_labels_job(spark, sf001, f"{shared_dir(spark)}/promotion-test")
    labels = spark.read.schema(promotion.LABELS_SCHEMA).option("header", "true").csv(folder)
    test_ids = spark.read.parquet(f"{sf001}/employees_test.parquet").select("employee_id")
    assert labels.count() == test_ids.count() == labels.select("employee_id").distinct().count()
    assert labels.join(test_ids, "employee_id", "left_anti").count() == 0
    share = labels.agg(F.avg("is_promoted")).first()[0]
    assert 0.01 <= share <= 0.30
    assert set(r[0] for r in labels.select("is_promoted").distinct().collect()) <= {0, 1}
    for r in metrics.collect():
        assert r.auc >= 0.7 and 0 <= r.f1 <= 1


def test_demand_forecast_laws(spark, sf001):
    out = fplans.demand_forecast(spark, sf001)
    assert out.where((F.col("dormant") == 1) & (F.col("final_forecast") != 0)).count() == 0
    assert out.where((F.col("used_model") == 0) & (F.col("dormant") == 0) & ~F.col("final_forecast").eqNullSafe(F.col("yhat_final"))).count() == 0
    assert out.count() == out.select("Product_Key", "Date").distinct().count()
    assert out.where(F.col("Date") < 201649).count() == 0
