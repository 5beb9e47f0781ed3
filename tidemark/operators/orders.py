"""Food-delivery order analytics as DataFrame operators.

Every function takes an order DataFrame (one row per order, already free of
exact repeats) and returns a small result DataFrame. Aggregates run as a
partial aggregate per partition followed by one shuffle on the group key, so
a chain holding a large share of all orders never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div, tiered_rate, whole_number

NUMERIC_ORDER_COLUMNS = ("cost_of_the_order", "food_preparation_time", "delivery_time")
CATEGORICAL_ORDER_COLUMNS = ("restaurant_name", "cuisine_type", "day_of_the_week", "rating")
LATE_MINUTES = 60
COST_THRESHOLD = 20.0


def commission(df: DataFrame) -> DataFrame:
    return df.withColumn("commission", tiered_rate("cost_of_the_order"))


def total_time() -> F.Column:
    return F.col("food_preparation_time") + F.col("delivery_time")


def net_commission(orders: DataFrame) -> DataFrame:
    """One row: order count, total cost and commission from tiered rates."""
    return orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("cost_of_the_order").alias("total_cost"),
        F.sum(tiered_rate("cost_of_the_order")).alias("net_commission"),
    )


def share_thresholds(orders: DataFrame, cost_over: float = COST_THRESHOLD, minutes_over: int = LATE_MINUTES) -> DataFrame:
    """Counts and percentages of expensive orders and of slow orders."""
    counted = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("cost_of_the_order") > cost_over).alias("over_20"),
        F.count_if(F.coalesce(total_time() > minutes_over, F.lit(False))).alias("over_60_min"),
    )
    return counted.select(
        "orders",
        "over_20",
        (100 * safe_div("over_20", "orders")).alias("over_20_pct"),
        "over_60_min",
        (100 * safe_div("over_60_min", "orders")).alias("over_60_min_pct"),
    )


def delivery_time_by_day_type(orders: DataFrame) -> DataFrame:
    """Mean delivery time per day type, exact and rounded half to even."""
    return (
        orders.groupBy("day_of_the_week")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("delivery_time").alias("timed_orders"),
            F.avg("delivery_time").alias("mean_delivery_exact"),
        )
        .select(
            "day_of_the_week",
            "orders",
            "timed_orders",
            F.bround("mean_delivery_exact", 0).cast("bigint").alias("mean_delivery_time"),
            "mean_delivery_exact",
        )
    )


def restaurant_ratings(orders: DataFrame) -> DataFrame:
    """Per restaurant: number of whole-number ratings and their mean."""
    rated = orders.select("restaurant_name", whole_number("rating").alias("r"))
    return rated.groupBy("restaurant_name").agg(
        F.count("r").alias("rating_count"), F.avg("r").alias("mean_rating")
    )


def promo_offer_restaurants(orders: DataFrame, min_ratings: int = 50, min_mean: float | None = 4.0) -> DataFrame:
    """Restaurants with more than ``min_ratings`` ratings and a mean above ``min_mean``."""
    ratings = restaurant_ratings(orders)
    cond = F.col("rating_count") > min_ratings
    if min_mean is not None:
        cond = cond & (F.col("mean_rating") > min_mean)
    return ratings.where(cond)


def top_k(counts: DataFrame, k: int, order_cols: list) -> DataFrame:
    """The first ``k`` rows by ``order_cols`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best k, the driver merges k × partitions rows), so ranking needs no
    single-partition window over the whole table.
    """
    best = counts.orderBy(*order_cols).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)))


def top_restaurants_by_orders(orders: DataFrame, k: int = 5) -> DataFrame:
    counts = orders.groupBy("restaurant_name").agg(F.count(F.lit(1)).alias("orders"))
    ranked = top_k(counts, k, [F.desc("orders"), F.asc("restaurant_name")])
    return ranked.select("rank", "restaurant_name", "orders")


def top_customers_by_orders(orders: DataFrame, k: int = 3) -> DataFrame:
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    ranked = top_k(counts, k, [F.desc("orders"), F.asc("customer_id")])
    return ranked.select("rank", "customer_id", "orders")


def top_restaurants_by_cost(orders: DataFrame, k: int = 14) -> DataFrame:
    sums = orders.groupBy("restaurant_name").agg(
        F.sum("cost_of_the_order").alias("total_cost"), F.count(F.lit(1)).alias("orders")
    )
    ranked = top_k(sums, k, [F.desc("total_cost"), F.asc("restaurant_name")])
    return ranked.select("rank", "restaurant_name", "total_cost", "orders")


def segment_mode(orders: DataFrame, segment: str = "Weekend", column: str = "cuisine_type") -> DataFrame:
    """The most frequent ``column`` value among orders of one day type."""
    rows = orders.where((F.col("day_of_the_week") == segment) & F.col(column).isNotNull())
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("orders"))
    return counts.orderBy(F.desc("orders"), F.asc(column)).limit(1)


def cuisine_day_summary(orders: DataFrame) -> DataFrame:
    """Volume, money, commission, delivery speed and unrated share per cuisine and day type."""
    return orders.groupBy("cuisine_type", "day_of_the_week").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("cost_of_the_order").alias("total_cost"),
        F.sum(tiered_rate("cost_of_the_order")).alias("commission"),
        F.avg("delivery_time").alias("mean_delivery_time"),
        (100 * safe_div(F.count_if(F.col("rating") == "Not given"), F.count(F.lit(1)))).alias("unrated_pct"),
        F.count_distinct("restaurant_name").alias("restaurants"),
    )


def restaurant_report(orders: DataFrame, min_ratings: int = 50, min_mean: float = 4.0) -> DataFrame:
    """One row per restaurant: volume, money, commission, ratings, late share, eligibility."""
    late = F.coalesce(total_time() > LATE_MINUTES, F.lit(False))
    r = whole_number("rating")
    agg = orders.groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("cost_of_the_order").alias("total_cost"),
        F.sum(tiered_rate("cost_of_the_order")).alias("commission"),
        F.count(r).alias("rated_orders"),
        F.avg(r).alias("mean_rating"),
        F.count_if(late).alias("late_orders"),
    )
    return agg.select(
        "restaurant_name",
        "orders",
        "total_cost",
        "commission",
        "rated_orders",
        "mean_rating",
        (100 * safe_div("late_orders", "orders")).alias("late_pct"),
        ((F.col("rated_orders") > min_ratings) & F.coalesce(F.col("mean_rating") > min_mean, F.lit(False))).alias(
            "promo_eligible"
        ),
    )


def restaurant_day_ratings(orders: DataFrame) -> DataFrame:
    """Per restaurant and day type: orders, unrated share and mean whole-number rating.

    Shows restaurants whose ratings, or whose share of unrated orders,
    differ between weekdays and weekends.
    """
    r = whole_number("rating")
    agg = orders.groupBy("restaurant_name", "day_of_the_week").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(r).alias("rated_orders"),
        F.avg(r).alias("mean_rating"),
        F.count_if(F.col("rating") == "Not given").alias("__unrated"),
    )
    return agg.select(
        "restaurant_name", "day_of_the_week", "orders", "rated_orders", "mean_rating",
        (100 * safe_div("__unrated", "orders")).alias("unrated_pct"),
    )


def similar_restaurants(orders: DataFrame, top: int = 5) -> DataFrame:
    """For each restaurant the ``top`` others whose customers overlap most with its own.

    Similarity is the customers of both over the customers of either. Only
    restaurants with a customer in common are ever paired, each pair once, and
    its count serves both directions. Orders without a customer or a
    restaurant are left out.
    """
    visits = orders.select("restaurant_name", "customer_id").dropna().distinct()
    customers = visits.groupBy("restaurant_name").agg(F.count(F.lit(1)).alias("customers"))
    pairs = visits.alias("a").join(visits.alias("b"), "customer_id").where("a.restaurant_name < b.restaurant_name")
    shared = pairs.groupBy(F.col("a.restaurant_name").alias("one"), F.col("b.restaurant_name").alias("two")).agg(F.count(F.lit(1)).alias("shared"))
    both = F.explode(F.array(*[F.struct(F.col(x).alias("restaurant_name"), F.col(y).alias("other_restaurant")) for x, y in (("one", "two"), ("two", "one"))]))
    sized = shared.select(both.alias("pair"), "shared").select("pair.*", "shared").join(customers, "restaurant_name").join(
        customers.select(F.col("restaurant_name").alias("other_restaurant"), F.col("customers").alias("other_customers")), "other_restaurant")
    scored = sized.withColumn("similarity", F.col("shared") / (F.col("customers") + F.col("other_customers") - F.col("shared")))
    best_first = Window.partitionBy("restaurant_name").orderBy(F.desc("similarity"), "other_restaurant")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select(
        "restaurant_name", "rank", "other_restaurant", "customers", "other_customers", "shared", "similarity")
