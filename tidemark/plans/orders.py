"""Order-analysis jobs over the ``food_orders`` table.

Each job takes a Spark session and the folder holding the tables, reads
``food_orders`` with its declared schema, keeps each exactly repeated row
once and answers one question of the order analysis. The ``*_SQL``
constants state the same results in DuckDB SQL over a view named
``food_orders``; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import whole_number
from tidemark.operators import orders as ops
from tidemark.operators import profile
from tidemark.session import job_dir
from tidemark.sources.publish import publish, read_published
from tidemark.sources.tables import FOOD_ORDERS, read_distinct, read_table

_DEDUP = "WITH o AS (SELECT DISTINCT * FROM food_orders)"
_COMMISSION = (
    "CASE WHEN cost_of_the_order > 20 THEN 0.25 * cost_of_the_order "
    "WHEN cost_of_the_order > 5 THEN 0.15 * cost_of_the_order ELSE 0 END"
)
_RATING = r"try_cast(regexp_extract(rating, '^\s*([0-9]+)\s*$', 1) AS INTEGER)"


def orders(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct orders; with ``columns``, only those (and the order id) are read."""
    return read_distinct(spark, base_dir, "food_orders", list(columns) if columns else None)


# ---------------------------------------------------------------- company totals

def net_commission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company-wide order count, total cost and net commission."""
    return ops.net_commission(orders(spark, base_dir, "cost_of_the_order"))


NET_COMMISSION_SQL = f"""{_DEDUP}
SELECT count(*)::BIGINT AS orders, sum(cost_of_the_order) AS total_cost,
       sum({_COMMISSION}) AS net_commission
FROM o"""


def order_share_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of orders over 20 in cost and over 60 minutes in total time."""
    return ops.share_thresholds(orders(spark, base_dir, "cost_of_the_order", "food_preparation_time", "delivery_time"))


ORDER_SHARE_THRESHOLDS_SQL = f"""{_DEDUP}
SELECT count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE cost_of_the_order > 20)::BIGINT AS over_20,
       100.0 * count(*) FILTER (WHERE cost_of_the_order > 20) / nullif(count(*), 0) AS over_20_pct,
       count(*) FILTER (WHERE food_preparation_time + delivery_time > 60)::BIGINT AS over_60_min,
       100.0 * count(*) FILTER (WHERE food_preparation_time + delivery_time > 60) / nullif(count(*), 0) AS over_60_min_pct
FROM o"""


def delivery_time_by_day_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delivery time on weekdays and at weekends."""
    return ops.delivery_time_by_day_type(orders(spark, base_dir, "day_of_the_week", "delivery_time"))


DELIVERY_TIME_BY_DAY_TYPE_SQL = f"""{_DEDUP}
SELECT day_of_the_week, count(*)::BIGINT AS orders, count(delivery_time)::BIGINT AS timed_orders,
       round_even(avg(delivery_time), 0)::BIGINT AS mean_delivery_time,
       avg(delivery_time) AS mean_delivery_exact
FROM o GROUP BY day_of_the_week"""


# ---------------------------------------------------------------- rankings

def promo_offer_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurants with more than 50 ratings and a mean rating above 4."""
    return ops.promo_offer_restaurants(orders(spark, base_dir, "restaurant_name", "rating"))


PROMO_OFFER_RESTAURANTS_SQL = f"""{_DEDUP}
SELECT restaurant_name, count({_RATING})::BIGINT AS rating_count, avg({_RATING}) AS mean_rating
FROM o GROUP BY restaurant_name
HAVING count({_RATING}) > 50 AND avg({_RATING}) > 4"""


def top_restaurants_by_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five restaurants with the most orders."""
    return ops.top_restaurants_by_orders(orders(spark, base_dir, "restaurant_name"))


TOP_RESTAURANTS_BY_ORDERS_SQL = f"""{_DEDUP}
SELECT (row_number() OVER (ORDER BY count(*) DESC, restaurant_name))::INTEGER AS rank,
       restaurant_name, count(*)::BIGINT AS orders
FROM o GROUP BY restaurant_name
ORDER BY rank LIMIT 5"""


def top_customers_by_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent customers."""
    return ops.top_customers_by_orders(orders(spark, base_dir, "customer_id"))


TOP_CUSTOMERS_BY_ORDERS_SQL = f"""{_DEDUP}
SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_id))::INTEGER AS rank,
       customer_id, count(*)::BIGINT AS orders
FROM o GROUP BY customer_id
ORDER BY rank LIMIT 3"""


def weekend_top_cuisine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most ordered cuisine at weekends."""
    return ops.segment_mode(orders(spark, base_dir, "day_of_the_week", "cuisine_type"))


WEEKEND_TOP_CUISINE_SQL = f"""{_DEDUP}
SELECT cuisine_type, count(*)::BIGINT AS orders
FROM o WHERE day_of_the_week = 'Weekend' AND cuisine_type IS NOT NULL
GROUP BY cuisine_type ORDER BY orders DESC, cuisine_type LIMIT 1"""


def top_restaurants_by_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourteen restaurants with the highest total order cost."""
    return ops.top_restaurants_by_cost(orders(spark, base_dir, "restaurant_name", "cost_of_the_order"))


TOP_RESTAURANTS_BY_COST_SQL = f"""{_DEDUP}
SELECT (row_number() OVER (ORDER BY sum(cost_of_the_order) DESC, restaurant_name))::INTEGER AS rank,
       restaurant_name, sum(cost_of_the_order) AS total_cost, count(*)::BIGINT AS orders
FROM o GROUP BY restaurant_name
ORDER BY rank LIMIT 14"""


def cuisine_day_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, money, commission, speed and unrated share per cuisine and day type."""
    return ops.cuisine_day_summary(orders(
        spark, base_dir, "cuisine_type", "day_of_the_week", "cost_of_the_order", "delivery_time", "rating", "restaurant_name"))


CUISINE_DAY_SUMMARY_SQL = f"""{_DEDUP}
SELECT cuisine_type, day_of_the_week, count(*)::BIGINT AS orders,
       sum(cost_of_the_order) AS total_cost, sum({_COMMISSION}) AS commission,
       avg(delivery_time) AS mean_delivery_time,
       100.0 * count(*) FILTER (WHERE rating = 'Not given') / count(*) AS unrated_pct,
       count(DISTINCT restaurant_name)::BIGINT AS restaurants
FROM o GROUP BY cuisine_type, day_of_the_week"""


# ---------------------------------------------------------------- profiles

def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of cost, preparation time and delivery time."""
    return profile.describe_numeric(orders(spark, base_dir, *ops.NUMERIC_ORDER_COLUMNS), ops.NUMERIC_ORDER_COLUMNS)


def _describe_one(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, "
        f"stddev_samp({c}) AS stddev, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q1, "
        f"quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, max({c})::DOUBLE AS max FROM o"
    )


DESCRIBE_NUMERIC_SQL = _DEDUP + "\n" + "\nUNION ALL\n".join(_describe_one(c) for c in ops.NUMERIC_ORDER_COLUMNS)


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null values of each order column."""
    return profile.distinct_counts(read_table(spark, base_dir, "food_orders"))


DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(DISTINCT {f.name})::BIGINT AS distinct_count FROM food_orders"
    for f in FOOD_ORDERS.fields
)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency table of the categorical order columns."""
    return profile.value_counts(orders(spark, base_dir, *ops.CATEGORICAL_ORDER_COLUMNS), ops.CATEGORICAL_ORDER_COLUMNS)


VALUE_COUNTS_SQL = _DEDUP + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS count, "
    f"100.0 * count(*) / sum(count(*)) OVER () AS pct FROM o WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ops.CATEGORICAL_ORDER_COLUMNS
)


def cuisine_cost_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and quartiles of order cost per cuisine."""
    return profile.grouped_quartiles(orders(spark, base_dir, "cuisine_type", "cost_of_the_order"), "cuisine_type", "cost_of_the_order")


CUISINE_COST_QUANTILES_SQL = f"""{_DEDUP}
SELECT cuisine_type, count(*)::BIGINT AS orders,
       quantile_cont(cost_of_the_order, 0.25) AS q1, quantile_cont(cost_of_the_order, 0.5) AS median,
       quantile_cont(cost_of_the_order, 0.75) AS q3
FROM o WHERE cuisine_type IS NOT NULL GROUP BY cuisine_type"""


def approx_cost_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of order cost per cuisine within 1% rank error."""
    raw = read_table(spark, base_dir, "food_orders")
    return profile.approx_grouped_quartiles(raw, "cuisine_type", "cost_of_the_order", rank_error=0.01)


def order_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of cost, times and numeric rating."""
    df = orders(spark, base_dir, *ops.NUMERIC_ORDER_COLUMNS, "rating").withColumn("rating", whole_number("rating"))
    return profile.correlation_matrix(df, [*ops.NUMERIC_ORDER_COLUMNS, "rating"])


def _corr_pair(a: str, b: str) -> str:
    return (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL ELSE "
        f"regr_sxy({b}, {a}) / nullif(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0) END AS r FROM v"
    )


_CORR_COLS = [*ops.NUMERIC_ORDER_COLUMNS, "rating"]
ORDER_CORRELATIONS_SQL = (
    f"{_DEDUP}, v AS (SELECT cost_of_the_order::DOUBLE AS cost_of_the_order, "
    f"food_preparation_time::DOUBLE AS food_preparation_time, delivery_time::DOUBLE AS delivery_time, "
    f"{_RATING}::DOUBLE AS rating FROM o)\n"
    + "\nUNION ALL\n".join(_corr_pair(a, b) for a in _CORR_COLS for b in _CORR_COLS)
)


def order_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty equal-width bins per numeric order column."""
    return profile.histograms(orders(spark, base_dir, *ops.NUMERIC_ORDER_COLUMNS), ops.NUMERIC_ORDER_COLUMNS, bins=20)


ORDER_HISTOGRAMS_SQL = (
    f"{_DEDUP}, l AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM o WHERE {c} IS NOT NULL"
        for c in ops.NUMERIC_ORDER_COLUMNS
    )
    + """),
b AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM l GROUP BY column_name),
g AS (SELECT column_name, lo, hi, unnest(range(1, CASE WHEN hi > lo THEN 21 ELSE 2 END)) AS bin FROM b),
c AS (SELECT l.column_name,
             CASE WHEN hi > lo THEN least(floor((value - lo) / ((hi - lo) / 20)) + 1, 20) ELSE 1 END::INTEGER AS bin,
             count(*) AS cnt
      FROM l JOIN b USING (column_name) GROUP BY ALL)
SELECT g.column_name, g.bin::INTEGER AS bin,
       CASE WHEN hi > lo THEN lo + (g.bin - 1) * ((hi - lo) / 20) ELSE lo END AS lower,
       CASE WHEN hi > lo THEN lo + g.bin * ((hi - lo) / 20) ELSE hi END AS upper,
       coalesce(cnt, 0)::BIGINT AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin"""
)


def order_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of order cost per cuisine and overall."""
    return profile.box_stats(orders(spark, base_dir, "cuisine_type", "cost_of_the_order"), "cuisine_type", "cost_of_the_order")


ORDER_BOX_STATS_SQL = f"""{_DEDUP},
v AS (SELECT cuisine_type AS g, FALSE AS overall, cost_of_the_order AS x FROM o
      WHERE cuisine_type IS NOT NULL AND cost_of_the_order IS NOT NULL
      UNION ALL SELECT NULL, TRUE, cost_of_the_order FROM o WHERE cost_of_the_order IS NOT NULL),
q AS (SELECT g, overall, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g, overall)
SELECT q.g AS cuisine_type, n::BIGINT AS n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN v ON q.overall = v.overall AND q.g IS NOT DISTINCT FROM v.g
GROUP BY q.g, q.overall, n, q1, median, q3"""


def rating_mean_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean times and cost per rating value with a 95% normal interval."""
    return profile.group_mean_interval(orders(spark, base_dir, "rating", *ops.NUMERIC_ORDER_COLUMNS), "rating", ops.NUMERIC_ORDER_COLUMNS)


RATING_MEAN_INTERVAL_SQL = _DEDUP + "\n" + "\nUNION ALL\n".join(
    f"SELECT rating, '{c}' AS measure, count({c})::BIGINT AS n, avg({c}) AS mean, "
    f"avg({c}) - CASE WHEN count({c}) >= 2 THEN 1.96 * stddev_samp({c}) / sqrt(count({c})) END AS lower, "
    f"avg({c}) + CASE WHEN count({c}) >= 2 THEN 1.96 * stddev_samp({c}) / sqrt(count({c})) END AS upper "
    f"FROM o WHERE rating IS NOT NULL GROUP BY rating"
    for c in ops.NUMERIC_ORDER_COLUMNS
)


# ---------------------------------------------------------------- whole jobs

ORDER_REPORT_COLUMNS = [
    "restaurant_name", "orders", "total_cost", "commission", "rated_orders",
    "mean_rating", "late_pct", "promo_eligible",
]


def order_report_job(spark: SparkSession, base_dir: str, output: str) -> str:
    """Build the per-restaurant report and publish it under ``output``.

    The report becomes visible only when its write commits, so a rerun after a
    stop replaces the earlier run completely. Returns the committed folder.
    """
    report = ops.restaurant_report(orders(
        spark, base_dir, "restaurant_name", "cost_of_the_order", "rating", "food_preparation_time", "delivery_time"))
    return publish(report.select(*ORDER_REPORT_COLUMNS), output)


def order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One report row per restaurant, written as a table and read back."""
    out = job_dir(spark, "order_report")
    order_report_job(spark, base_dir, out)
    return read_published(spark, out)


ORDER_REPORT_SQL = f"""{_DEDUP}
SELECT restaurant_name, count(*)::BIGINT AS orders, sum(cost_of_the_order) AS total_cost,
       sum({_COMMISSION}) AS commission, count({_RATING})::BIGINT AS rated_orders,
       avg({_RATING}) AS mean_rating,
       100.0 * count(*) FILTER (WHERE food_preparation_time + delivery_time > 60) / count(*) AS late_pct,
       coalesce(count({_RATING}) > 50 AND avg({_RATING}) > 4, FALSE) AS promo_eligible
FROM o GROUP BY restaurant_name"""


# Reasons a raw order row is rejected, checked in this order.
ORDER_CHECKS = (
    ("missing restaurant_name", "restaurant_name IS NULL OR trim(restaurant_name) = ''"),
    ("cost_of_the_order not above 0", "cost_of_the_order IS NULL OR NOT (cost_of_the_order > 0)"),
    ("day_of_the_week not Weekday or Weekend", "day_of_the_week IS NULL OR day_of_the_week NOT IN ('Weekday', 'Weekend')"),
    (
        "rating neither Not given nor 1 to 5",
        r"rating IS NULL OR NOT (rating RLIKE '^\\s*(Not given|[1-5])\\s*$')",
    ),
)


def _reason() -> F.Column:
    out = None
    for reason, cond in ORDER_CHECKS:
        out = F.when(F.expr(cond), F.lit(reason)) if out is None else out.when(F.expr(cond), F.lit(reason))
    return out


def orders_ingest_job(spark: SparkSession, base_dir: str, output: str, quarantine: str) -> str:
    """Validate raw orders, quarantine bad rows with a reason, publish clean rows.

    Clean rows are de-duplicated, keep their nine columns unchanged and gain
    ``rating_value`` and ``total_time``. The checks are deterministic, so the
    two outputs come from two filtered scans of the export, which costs less
    than materialising the checked rows in between.
    """
    raw = spark.read.schema(FOOD_ORDERS).parquet(f"{base_dir.rstrip('/')}/food_orders.parquet")
    checked = raw.withColumn("reason", _reason())
    publish(checked.where(F.col("reason").isNotNull()), quarantine)
    good = checked.where(F.col("reason").isNull()).drop("reason").distinct()
    clean = good.select(
        *FOOD_ORDERS.fieldNames(),
        F.regexp_extract("rating", r"^\s*([1-5])\s*$", 1).try_cast("int").alias("rating_value"),
        (F.col("food_preparation_time") + F.col("delivery_time")).alias("total_time"),
    )
    return publish(clean, output)


def orders_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean, typed order table after validation and de-duplication."""
    base = job_dir(spark, "orders_ingest")
    orders_ingest_job(spark, base_dir, f"{base}/clean", f"{base}/quarantine")
    return read_published(spark, f"{base}/clean")


ORDERS_INGEST_SQL = r"""WITH r AS (SELECT * FROM food_orders
  WHERE restaurant_name IS NOT NULL AND trim(restaurant_name) <> ''
    AND cost_of_the_order > 0 AND day_of_the_week IN ('Weekday', 'Weekend')
    AND regexp_matches(rating, '^\s*(Not given|[1-5])\s*$'))
SELECT DISTINCT *, try_cast(regexp_extract(rating, '^\s*([1-5])\s*$', 1) AS INTEGER) AS rating_value,
       food_preparation_time + delivery_time AS total_time
FROM r"""


def restaurant_day_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per restaurant and day type: volume, unrated share and mean rating."""
    return ops.restaurant_day_ratings(orders(spark, base_dir, "restaurant_name", "day_of_the_week", "rating"))


RESTAURANT_DAY_RATINGS_SQL = f"""{_DEDUP}
SELECT restaurant_name, day_of_the_week, count(*)::BIGINT AS orders, count({_RATING})::BIGINT AS rated_orders,
       avg({_RATING}) AS mean_rating,
       100.0 * count(*) FILTER (WHERE rating = 'Not given') / count(*) AS unrated_pct
FROM o GROUP BY restaurant_name, day_of_the_week"""


def restaurant_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each restaurant, the five others whose customers overlap most with its own."""
    return ops.similar_restaurants(read_table(spark, base_dir, "food_orders"))


RESTAURANT_SUGGESTIONS_SQL = """WITH v AS (SELECT DISTINCT restaurant_name, customer_id FROM food_orders
  WHERE restaurant_name IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT restaurant_name, count(*) AS customers FROM v GROUP BY ALL),
s AS (SELECT a.restaurant_name, b.restaurant_name AS other_restaurant, count(*) AS shared
  FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.restaurant_name <> b.restaurant_name GROUP BY ALL),
j AS (SELECT s.restaurant_name, s.other_restaurant, c.customers, o.customers AS other_customers, s.shared,
       s.shared / (c.customers + o.customers - s.shared) AS similarity
  FROM s JOIN c ON s.restaurant_name = c.restaurant_name JOIN c o ON s.other_restaurant = o.restaurant_name)
SELECT restaurant_name, (row_number() OVER (PARTITION BY restaurant_name ORDER BY similarity DESC, other_restaurant))::INTEGER AS rank,
       other_restaurant, customers, other_customers, shared, similarity
FROM j QUALIFY rank <= 5"""
