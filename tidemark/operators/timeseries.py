"""Weekly product panel operators: weather fill, lags, backward fill, calendars.

Weeks are ``YYYYWW`` integers. Windows are always partitioned by product (or
by week number for the weather table), so each window task holds a product's
own series, at most a few hundred weeks, never the whole panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null

WEATHER_COLUMNS = tuple(f"W{i}" for i in range(1, 8))
SALES_LAGS = (4, 5, 6, 7)
PROMO_LAGS = (1, 2)
KEY, WEEK = "Product_Key", "Date"


def weather_fill(weather: DataFrame, calendar: DataFrame, columns: Sequence[str] = WEATHER_COLUMNS) -> DataFrame:
    """One row per calendar week; a missing value takes the latest earlier value
    of the same week number. NaN counts as missing and never survives."""
    cleaned = weather.select(WEEK, *[nan_to_null(c).alias(c) for c in columns])
    weeks = calendar.select(WEEK).distinct().join(cleaned, WEEK, "left")
    w = Window.partitionBy(F.col(WEEK) % 100).orderBy(WEEK).rowsBetween(Window.unboundedPreceding, 0)
    return weeks.select(WEEK, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns])


def backward_fill(df: DataFrame, columns: Sequence[str], key: str = KEY, order: str = WEEK) -> DataFrame:
    """Fill each null with the nearest later non-null value of the same key."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(0, Window.unboundedFollowing)
    return df.withColumns({c: F.first(c, ignorenulls=True).over(w) for c in columns})


def add_lags(df: DataFrame, sales_lags: Sequence[int] = SALES_LAGS, promo_lags: Sequence[int] = PROMO_LAGS, fill: bool = True) -> DataFrame:
    """Sales and promotion values k rows earlier in each product's series, back-filled."""
    w = Window.partitionBy(KEY).orderBy(WEEK)
    cols = {f"Sales_shift_{k}": F.lag("Sales", k).over(w).cast("double") for k in sales_lags}
    cols.update({f"Promo_shift_{k}": F.lag("Promo_Count", k).over(w).cast("double") for k in promo_lags})
    out = df.withColumns(cols)
    return backward_fill(out, list(cols)) if fill else out


def panel_base(sales: DataFrame, promotions: DataFrame, skip_week: int | None = 201648) -> DataFrame:
    """Distinct (product, week, sales) rows with their promotion count."""
    s = sales.distinct()
    if skip_week is not None:
        s = s.where(F.col(WEEK) != skip_week)
    p = promotions.distinct().select(KEY, WEEK, "Promo_Count")
    return s.join(p, [KEY, WEEK], "left")


def demand_features(
    sales: DataFrame, promotions: DataFrame, weather: DataFrame, calendar: DataFrame, skip_week: int | None = 201648
) -> DataFrame:
    """The regression panel: calendar parts, filled weather, promotions, lags.

    Weather is filled on its own small table before the join, and both the
    weather and calendar tables are one row per week, so they join by
    broadcast; the panel itself shuffles once, by product, for all windows.
    """
    base = panel_base(sales, promotions, skip_week)
    filled = weather_fill(weather, calendar)
    cal = calendar.select(WEEK, F.month("ds").cast("int").alias("Month"))
    joined = (
        base.join(F.broadcast(cal), WEEK, "left")
        .join(F.broadcast(filled), WEEK, "left")
        .withColumns({"Year": (F.col(WEEK) / 100).cast("int"), "Week": (F.col(WEEK) % 100).cast("int")})
    )
    lagged = add_lags(joined)
    return lagged.select(
        KEY, WEEK, "Sales", "Year", "Week", "Month", *WEATHER_COLUMNS, "Promo_Count",
        *[f"Sales_shift_{k}" for k in SALES_LAGS], *[f"Promo_shift_{k}" for k in PROMO_LAGS],
    )


def dormant_products(sales: DataFrame, first_week: int = 201640, last_week: int = 201647, before: int = 201648) -> DataFrame:
    """Products with no sale (non-null, non-zero) between ``first_week`` and ``last_week``."""
    s = sales.distinct()
    in_window = F.col(WEEK).between(first_week, last_week)
    sale = F.col("Sales").isNotNull() & (F.col("Sales") != 0)
    agg = s.groupBy(KEY).agg(
        F.count_if(in_window).alias("window_rows"),
        F.count_if(in_window & sale).alias("__sales"),
        F.max(F.when(sale & (F.col(WEEK) < before), F.col(WEEK))).alias("last_sale_week"),
    )
    return agg.where(F.col("__sales") == 0).select(KEY, "window_rows", F.col("last_sale_week").cast("int"))


def future_frame(sales: DataFrame, calendar: DataFrame, before: int = 201648, periods: int = 5, step_days: int = 7) -> DataFrame:
    """Per product: history dates before ``before`` and the next ``periods`` weekly dates."""
    hist = (
        sales.select(KEY, WEEK).distinct().where(F.col(WEEK) < before)
        .join(F.broadcast(calendar.select(WEEK, "ds")), WEEK)
        .select(KEY, "ds").distinct()
    )
    last = hist.groupBy(KEY).agg(F.max("ds").alias("__last"))
    fut = last.select(
        KEY, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("__i"), "__last"
    ).select(KEY, F.date_add("__last", F.col("__i") * step_days).alias("ds"))
    return hist.withColumn("is_future", F.lit(False)).unionByName(fut.withColumn("is_future", F.lit(True)))


def upsert_panel(
    panel: DataFrame,
    new_sales: DataFrame,
    new_promotions: DataFrame,
    skip_week: int | None = 201648,
) -> DataFrame:
    """Merge new sales and promotion rows into a panel by (product, week).

    New (product, week) rows are inserted and existing ones replaced. Lags
    and backward fills are recomputed only for products touched by the update;
    every other product's rows pass through unchanged. Applying the same
    update again gives the same panel.
    """
    value_cols = ["Sales", "Promo_Count"]
    ns = new_sales.distinct()
    if skip_week is not None:
        ns = ns.where(F.col(WEEK) != skip_week)
    npromo = new_promotions.distinct().select(KEY, WEEK, F.col("Promo_Count").alias("__new_promo"))
    touched = ns.select(KEY).unionByName(npromo.select(KEY)).distinct()

    old = panel.select(KEY, WEEK, *value_cols)
    old_touched = old.join(touched, KEY, "left_semi")
    kept_old = old_touched.join(ns.select(KEY, WEEK), [KEY, WEEK], "left_anti")
    merged = kept_old.unionByName(ns.withColumn("Promo_Count", F.lit(None).cast("int")).select(KEY, WEEK, *value_cols))
    merged = merged.join(npromo, [KEY, WEEK], "left").withColumn(
        "Promo_Count", F.coalesce("__new_promo", "Promo_Count")
    ).drop("__new_promo")
    # A replaced sales row keeps its earlier promotion unless the update brings one.
    prior_promo = old_touched.select(KEY, WEEK, F.col("Promo_Count").alias("__prior"))
    merged = merged.join(prior_promo, [KEY, WEEK], "left").withColumn(
        "Promo_Count", F.coalesce("Promo_Count", "__prior")
    ).drop("__prior")
    recomputed = add_lags(merged)
    untouched = panel.join(touched, KEY, "left_anti")
    cols = panel.columns
    return untouched.select(*cols).unionByName(recomputed.select(*cols))
