"""Order analytics against DuckDB and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from tidemark.operators import orders as ops
from tidemark.operators import profile
from tidemark.plans import orders as plans
from tidemark.plans import profile as profile_plans

CASES = [
    (plans.net_commission, plans.NET_COMMISSION_SQL),
    (plans.order_share_thresholds, plans.ORDER_SHARE_THRESHOLDS_SQL),
    (plans.delivery_time_by_day_type, plans.DELIVERY_TIME_BY_DAY_TYPE_SQL),
    (plans.promo_offer_restaurants, plans.PROMO_OFFER_RESTAURANTS_SQL),
    (plans.top_restaurants_by_orders, plans.TOP_RESTAURANTS_BY_ORDERS_SQL),
    (plans.top_customers_by_orders, plans.TOP_CUSTOMERS_BY_ORDERS_SQL),
    (plans.weekend_top_cuisine, plans.WEEKEND_TOP_CUISINE_SQL),
    (plans.top_restaurants_by_cost, plans.TOP_RESTAURANTS_BY_COST_SQL),
    (plans.cuisine_day_summary, plans.CUISINE_DAY_SUMMARY_SQL),
    (plans.describe_numeric, plans.DESCRIBE_NUMERIC_SQL),
    (plans.distinct_counts, plans.DISTINCT_COUNTS_SQL),
    (plans.value_counts, plans.VALUE_COUNTS_SQL),
    (plans.cuisine_cost_quantiles, plans.CUISINE_COST_QUANTILES_SQL),
    (plans.order_correlations, plans.ORDER_CORRELATIONS_SQL),
    (plans.order_histograms, plans.ORDER_HISTOGRAMS_SQL),
    (plans.order_box_stats, plans.ORDER_BOX_STATS_SQL),
    (plans.rating_mean_interval, plans.RATING_MEAN_INTERVAL_SQL),
    (plans.restaurant_day_ratings, plans.RESTAURANT_DAY_RATINGS_SQL),
    (plans.restaurant_suggestions, plans.RESTAURANT_SUGGESTIONS_SQL),
    (plans.order_report, plans.ORDER_REPORT_SQL),
    (plans.orders_ingest, plans.ORDERS_INGEST_SQL),
    (profile_plans.table_profile, profile_plans.TABLE_PROFILE_SQL),
    (profile_plans.null_counts, profile_plans.NULL_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base), sql)


def _orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id bigint, customer_id bigint, restaurant_name string, cuisine_type string, "
        "cost_of_the_order double, day_of_the_week string, rating string, "
        "food_preparation_time int, delivery_time int",
    )


def test_commission_boundaries(spark):
    rows = [(i, 1, "a", "x", c, "Weekday", "5", 20, 20) for i, c in enumerate([5.0, 5.01, 20.0, 20.01])]
    out = ops.commission(_orders(spark, rows)).orderBy("order_id").select("commission").collect()
    assert [round(r[0], 6) for r in out] == [0.0, 0.7515, 3.0, 5.0025]


def test_promo_offer_strict(spark):
    rows = []
    oid = 0
    for name, n, r in [("fifty fives", 50, "5"), ("fifty-one fours", 51, "4"), ("fifty-one fives", 51, " 5 ")]:
        for _ in range(n):
            oid += 1
            rows.append((oid, 1, name, "x", 10.0, "Weekday", r, 20, 20))
    rows.append((oid + 1, 1, "fifty-one fives", "x", 10.0, "Weekday", "Not given", 20, 20))
    got = ops.promo_offer_restaurants(_orders(spark, rows)).collect()
    assert [r.restaurant_name for r in got] == ["fifty-one fives"]
    assert got[0].rating_count == 51


def test_late_share_and_null_time(spark):
    rows = [(1, 1, "a", "x", 1.0, "Weekday", "5", 30, 30), (2, 1, "a", "x", 1.0, "Weekday", "5", 30, 31),
            (3, 1, "a", "x", 1.0, "Weekday", "5", None, 90)]
    r = ops.share_thresholds(_orders(spark, rows)).collect()[0]
    assert (r.orders, r.over_60_min) == (3, 1)


def test_box_stats_hand_case(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 10)], "k string, v double")
    rows = {r.k: r for r in profile.box_stats(df, "k", "v").collect()}
    for key in ("a", None):
        r = rows[key]
        assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)
        assert (r.lower_whisker, r.upper_whisker, r.outliers, r.n) == (1.0, 3.0, 1, 4)


def test_correlation_hand_case(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (100.0, None, 5.0)], "a double, b double, c double")
    rows = {(r.column_a, r.column_b): r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert rows[("a", "b")].n == 3 and abs(rows[("a", "b")].r - 1) < 1e-12
    assert rows[("a", "c")].r is None
    assert rows[("a", "a")].n == 4


def test_correlations_of_counted_rows_equal_those_of_single_rows(spark):
    schema = "a double, b double, c double, n long"
    counted = spark.createDataFrame([(1e6 + 1, 2.0, 5.0, 3), (1e6 + 2, 1.0, 5.0, 1), (1e6 + 4, None, 5.0, 2), (1e6 + 3, 0.5, 5.0, 4)], schema)
    single = counted.selectExpr("a", "b", "c", "explode(sequence(1, n)) AS i")
    columns = ["a", "b", "c"]
    want = {(r.column_a, r.column_b): r for r in profile.correlation_matrix(single, columns).collect()}
    for r in profile.correlation_matrix(counted, columns, count="n").collect():
        n, value = want[r.column_a, r.column_b].n, want[r.column_a, r.column_b].r
        assert r.n == n and (r.r is None if value is None else abs(r.r - value) < 1e-9)



def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    rows = profile.histograms(df, ["a", "b"], bins=2).orderBy("column_name", "bin").collect()
    assert [(r.column_name, r.bin, r["count"]) for r in rows] == [("a", 1, 1), ("a", 2, 2), ("b", 1, 3)]
    assert rows[2].lower == rows[2].upper == 7.0


def test_quartiles_hand_case(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 10)], "cuisine_type string, cost double")
    r = profile.grouped_quartiles(df, "cuisine_type", "cost").collect()[0]
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)


def test_approx_quantiles_rank_bound(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/food_orders.parquet")
    approx = plans.approx_cost_quantiles(spark, sf001).collect()
    import math

    for row in approx:
        vals = sorted(
            r[0] for r in raw.where(F.col("cuisine_type") == row.cuisine_type).select("cost_of_the_order").collect()
        )
        n = len(vals)
        assert n == row.orders
        for p, got in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, got
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_repartition_does_not_change_report(spark, sf001):
    base = ops.restaurant_report(plans.orders(spark, sf001)).orderBy("restaurant_name").collect()
    again = ops.restaurant_report(plans.orders(spark, sf001).repartition(3)).orderBy("restaurant_name").collect()
    assert len(base) == len(again)
    for a, b in zip(base, again):
        assert a.restaurant_name == b.restaurant_name and a.orders == b.orders
        assert abs(a.total_cost - b.total_cost) < 1e-6


def test_ingest_quarantines_bad_rows(spark, odd):
    import tempfile

    work = tempfile.mkdtemp(prefix="ingest-")
    plans.orders_ingest_job(spark, odd, f"{work}/clean", f"{work}/quarantine")
    from tidemark.sources.publish import read_published

    bad = read_published(spark, f"{work}/quarantine")
    clean = read_published(spark, f"{work}/clean")
    want_bad = duck(odd).sql(
        "SELECT count(*) FROM food_orders WHERE restaurant_name IS NULL OR trim(restaurant_name) = '' "
        "OR cost_of_the_order IS NULL OR NOT cost_of_the_order > 0 "
        "OR day_of_the_week IS NULL OR day_of_the_week NOT IN ('Weekday', 'Weekend') "
        "OR rating IS NULL OR NOT regexp_matches(rating, '^\\s*(Not given|[1-5])\\s*$')"
    ).fetchall()[0][0]
    assert bad.count() == want_bad
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert clean.count() == clean.select("order_id").distinct().count()


def test_restaurants_are_similar_by_shared_customers(spark):
    visits = [(c, "a") for c in (1, 2, 3, 3)] + [(c, "b") for c in (2, 3, 4)] + [(9, "alone"), (None, "a"), (None, "alone")]
    got = ops.similar_restaurants(spark.createDataFrame(visits, "customer_id bigint, restaurant_name string")).collect()
    assert sorted(map(tuple, got)) == [("a", 1, "b", 3, 3, 2, 0.5), ("b", 1, "a", 3, 3, 2, 0.5)]
