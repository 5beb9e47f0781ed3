"""Whole feature and forecast jobs against the smaller jobs and plain formulas that they are made of."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.forecaster import fit_average, fit_predict
from tidemark.functions.hashing import h_py
from tidemark.operators import forecast as fops
from tidemark.operators import text as tops
from tidemark.plans import campaigns, forecast, promotion, sends
from tidemark.session import job_dir
from tidemark.sources.publish import read_published
from tidemark.sources.tables import read_distinct


def by(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_campaign_ratios_follow_their_formulas(spark, sf0001):
    cleaned, raw = by(campaigns.clean_text(spark, sf0001), "campaign_id"), by(campaigns.campaigns(spark, sf0001), "campaign_id")
    got = by(campaigns.campaign_ratio_features(spark, sf0001), "campaign_id")
    assert got.keys() == raw.keys()
    for key, row in got.items():
        values = raw[key] | {f"len_{k}": None if (t := cleaned[key][f"clean_{k}"]) is None else len(t) for k in ("email", "subject")}
        for name, (a, b) in tops.RATIO_FEATURES.items():
            assert close(row[name], values[a] / values[b] if values[a] is not None and values[b] else None), (key, name)


def test_campaign_features_join_all_parts(spark, sf0001):
    got, raw = by(campaigns.campaign_features(spark, sf0001), "campaign_id"), by(campaigns.campaigns(spark, sf0001), "campaign_id")
    parts = [by(f(spark, sf0001), "campaign_id") for f in (campaigns.subject_features, campaigns.body_features, campaigns.campaign_ratio_features)]
    terms = by(campaigns.campaign_tfidf(spark, sf0001), "campaign_id", "field", "term")
    assert {k for k in raw if k[0] <= campaigns.TEST_LAST} == got.keys()
    for (key,), row in got.items():
        assert row["split"] == ("train" if key <= campaigns.TRAIN_LAST else "test")
        types = [c for c, v in row.items() if c.startswith("type_") and v == 1]
        assert types in ([f"type_{row['communication_type']}"], [])
        for part in parts:
            assert all(close(row[c], v) for c, v in part[key,].items() if c in row)
        for field in ("subject", "body"):
            want = {t: v["weight"] for (c, f, t), v in terms.items() if (c, f) == (key, field)}
            found = row[f"{field}_tfidf"] or {}
            assert found.keys() == want.keys() and all(close(found[t], want[t]) for t in want)


def test_baseline_forecast_reaches_every_destination(spark, sf0001):
    places = [job_dir(spark, "baseline-test") for _ in range(2)]
    forecast.baseline_forecast_job(spark, sf0001, places)
    first, second = (by(read_published(spark, p), "Product_Key", "ds") for p in places)
    assert first and first == second
    sales = read_distinct(spark, sf0001, "weekly_sales").join(spark.read.parquet(f"{sf0001}/week_calendar.parquet"), "Date").toPandas()
    for product in sorted({k for k, _ in first})[:3]:
        past = sales[(sales.Product_Key == product) & (sales.Date < 201648) & sales.Sales.notna()].sort_values("ds")
        rows = sorted((r for (k, _), r in first.items() if k == product), key=lambda r: r["ds"])
        days, known, ahead = fops._days(past.ds), past.Sales.to_numpy(float), fops._days([r["ds"] for r in rows])
        blend = 0.9 * fit_predict(days, known, ahead, fops.FIRST_FIT)["yhat"] + 0.1 * fit_average(days, known, ahead, fops.SECOND_FIT)["yhat"]
        assert np.allclose([r["yhat_final"] for r in rows], np.maximum(0.78 * blend, 0))
        assert all(r["yhat_lower"] <= r["yhat_upper"] and r["Date"] != 201648 for r in rows)


@pytest.fixture
def many_regions(spark, sf0001, tmp_path):
    """The employee tables with 90 regions, some of them rare."""
    for name in ("employees", "employees_test"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        region = F.concat(F.lit("region_"), F.least(F.pmod(F.xxhash64("employee_id"), F.lit(120)), F.lit(89)).cast("string"))
        rows.withColumn("region", region).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_promotion_model_takes_categories_of_many_values(spark, many_regions, monkeypatch):
    monkeypatch.setitem(promotion.GBT_PARAMS, "maxIter", 5)
    fitted = promotion.fit(spark, many_regions)
    assert fitted.unlabelled.where(F.col("prob").between(0, 1)).count() == spark.read.parquet(f"{many_regions}/employees_test.parquet").count()
    assert "region_idx" in fitted.labelled.columns and fitted.labelled.count() == fitted.cached.count()
    fitted.release()


def test_a_promotion_rate_never_holds_the_rows_own_label(spark):
    def rates(flip=None):
        # the region tells the label, and three employees of the last region are alone in their folds
        data = [(i, "train" if i % 4 else "evaluation", f"r{i % 3}", int((i % 3 == 0) != (i == flip))) for i in range(60)]
        rows = spark.createDataFrame(data, "employee_id long, split string, region_cat string, is_promoted int")
        found = promotion.with_rates(rows, rows.where("split = 'train'"), ["region"]).collect()
        return {r.employee_id: r.region_idx for r in found}

    base, flipped = rates(), rates(flip=9)
    same_fold = [i for i in base if i % 4 and i % 3 == 0 and h_py("rates", i) % 5 == h_py("rates", 9) % 5]
    assert 9 in same_fold and all(close(base[i], flipped[i] + (base[9] - flipped[9])) for i in same_fold)
    # only the overall rate, which pulls every value a little, has changed
    assert abs(base[9] - flipped[9]) < 0.02 < abs(base[0] - flipped[0])


def test_forecast_weights_follow_the_series():
    days = np.arange(150) * 7
    noise = np.random.default_rng(1).normal(0, 0.4, 150)
    straight, bent = 20 + 0.05 * days + noise, 20 + np.abs((days % 500) - 250) * 0.4 + noise
    stiff, free = (fit_average(days, y, days, fops.SECOND_FIT)["weights"] for y in (straight, bent))
    scales = np.array([fops.SECOND_FIT.changepoint_scale, *fops.SECOND_FIT.other_scales])
    assert len(scales) >= 3 and np.isclose(stiff.sum(), 1)
    assert stiff @ np.log(scales) < free @ np.log(scales) - 1
