"""Weekly demand panel against DuckDB and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same, duck
from tidemark.operators import timeseries as ts
from tidemark.plans import demand as plans
from tidemark.sources.publish import publish, read_published

CASES = [
    (plans.weather_fill, plans.WEATHER_FILL_SQL),
    (plans.dormant_products, plans.DORMANT_PRODUCTS_SQL),
    (plans.future_frame, plans.FUTURE_FRAME_SQL),
    (plans.demand_features, plans.DEMAND_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base), sql)


def test_lags_and_backward_fill(spark):
    rows = [("P", 201601 + i, float(10 * (i + 1)), None) for i in range(6)]
    rows += [("Q", 201601 + i, float(i), 1) for i in range(3)]
    df = spark.createDataFrame(rows, "Product_Key string, Date int, Sales double, Promo_Count int")
    out = ts.add_lags(df).orderBy("Product_Key", "Date").collect()
    assert [r.Sales_shift_4 for r in out if r.Product_Key == "P"] == [10.0, 10.0, 10.0, 10.0, 10.0, 20.0]
    assert [r.Sales_shift_4 for r in out if r.Product_Key == "Q"] == [None, None, None]
    assert [r.Promo_shift_1 for r in out if r.Product_Key == "Q"] == [1.0, 1.0, 1.0]


def test_future_frame_sundays(spark):
    sales = spark.createDataFrame([("P", 202401, 1.0)], "Product_Key string, Date int, Sales double")
    cal = spark.createDataFrame([(202401, dt.date(2024, 1, 7))], "Date int, ds date")
    got = sorted(r.ds for r in ts.future_frame(sales, cal, before=202402).where("is_future").collect())
    assert got == [dt.date(2024, 1, 14) + dt.timedelta(days=7 * i) for i in range(5)]


def test_weather_fill_nan_and_year_back(spark):
    cal = spark.createDataFrame([(201501, dt.date(2015, 1, 4)), (201601, dt.date(2016, 1, 3)), (201602, dt.date(2016, 1, 10))], "Date int, ds date")
    weather = spark.createDataFrame(
        [(201501, 1.0, *[0.0] * 6), (201601, float("nan"), *[0.0] * 6)],
        "Date int, " + ", ".join(f"W{i} double" for i in range(1, 8)),
    )
    got = {r.Date: r.W1 for r in ts.weather_fill(weather, cal).collect()}
    assert got == {201501: 1.0, 201601: 1.0, 201602: None}


def test_dormant_window(spark):
    rows = [("A", 201640, 0.0), ("A", 201647, None), ("A", 201630, 3.0), ("B", 201645, -1.0), ("C", 201601, 2.0)]
    df = spark.createDataFrame(rows, "Product_Key string, Date int, Sales double")
    got = {r.Product_Key: (r.window_rows, r.last_sale_week) for r in ts.dormant_products(df).collect()}
    assert got == {"A": (2, 201630), "C": (0, 201601)}


def test_a_promotion_may_arrive_before_its_sales(spark, tmp_path):
    def sales(*rows):
        return spark.createDataFrame(rows, "Product_Key string, Date int, Sales double")

    def promotions(*rows):
        return spark.createDataFrame(rows, "Product_Key string, Date int, Promo_Count int")

    place = str(tmp_path / "panel")
    first = ts.panel_base(sales(("P", 201601, 5.0)), promotions(), None)
    publish(ts.add_lags(first).select(*plans.UPSERT_COLUMNS), place)
    plans.upsert_job(spark, place, sales(), promotions(("P", 201602, 3), ("P", 201603, 1), ("P", 201603, 1)))
    assert [r.Date for r in read_published(spark, place).collect()] == [201601]
    plans.upsert_job(spark, place, sales(("P", 201603, 7.0)), promotions(("P", 201603, 2)))
    for _ in range(2):
        plans.upsert_job(spark, place, sales(("P", 201602, 6.0)), promotions())
        rows = sorted(read_published(spark, place).select("Date", "Sales", "Promo_Count", "Promo_shift_1").collect())
        assert [tuple(r) for r in rows] == [(201601, 5.0, None, 3.0), (201602, 6.0, 3, 3.0), (201603, 7.0, 2, 3.0)]
    assert read_published(spark, f"{place}/waiting").isEmpty()
