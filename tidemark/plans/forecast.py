"""Weekly demand forecasting: baseline forecast, per-product regression, searches.

Stage 1 fits two additive trend-plus-seasonality models per product on
weeks before 201648 and publishes the blended, scaled, clipped forecast.
Stage 2 builds the regression panel (see ``tidemark.plans.demand``) and
joins the baseline to it. Stage 3 trains one booster per listed product on
weeks before 201649, falls back to the baseline elsewhere, zeroes dormant
products and reports accuracy over the test weeks.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import forecast as fops
from tidemark.operators import timeseries as ts
from tidemark.plans import demand
from tidemark.session import job_dir
from tidemark.sources.publish import publish, read_published
from tidemark.sources.tables import read_distinct, read_table

LOG = logging.getLogger("tidemark")
KEY = "Product_Key"
BASELINE_COLUMNS = ["Product_Key", "Date", "ds", "Sales", "yhat_final", "yhat_lower", "yhat_upper", "trend", "yearly"]
PANEL_FEATURES = [
    "Year", "Week", "Month", *ts.WEATHER_COLUMNS, "Promo_Count",
    *[f"Sales_shift_{k}" for k in ts.SALES_LAGS], *[f"Promo_shift_{k}" for k in ts.PROMO_LAGS],
]

# Learning rates and round counts searched per product.
GRID_ETAS = (
    0.001, 0.003, 0.005, 0.008, 0.01, 0.02, 0.03, 0.04, 0.05, 0.055, 0.06, 0.07,
    0.08, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.6, 0.7,
)
GRID_ROUNDS = (
    10, 15, 20, 25, 30, 35, 40, 45, 50, 60, 100, 200, 250, 300, 350, 400, 450, 500,
    600, 700, 800, 900, 1000, 1500, 2000, 2500,
)
ETA_CHUNK = 6
GRID_SETTINGS = dict(max_depth=6, subsample=0.7, colsample_bytree=0.6)
CV_RATES = (0.1, 0.2)
# Weeks that a backtest forecasts from, and how many weeks ahead.
BACKTEST_CUTOFFS = tuple(range(201603, 201649, 5))
BACKTEST_WEEKS = 5
CV_SETTINGS = dict(rounds=2, max_depth=6, subsample=1.0, colsample_bytree=0.6)


# ---------------------------------------------------------------- stage 1: baseline

def baseline_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blended baseline forecast with actual sales, week 201648 dropped."""
    sales = read_table(spark, base_dir, "weekly_sales").distinct()
    calendar = read_table(spark, base_dir, "week_calendar")
    frame = ts.future_frame(sales, calendar, before=demand.TRAIN_END)
    hist = (
        sales.where((F.col("Date") < demand.TRAIN_END) & F.col("Sales").isNotNull())
        .join(F.broadcast(calendar), "Date")
        .select(KEY, "ds", "Sales")
    )
    fits = fops.baseline_fits(frame.join(hist, [KEY, "ds"], "left"))
    blended = fops.blend(fits)
    dated = blended.join(F.broadcast(calendar.select("Date", "ds")), "ds", "left")
    dated = dated.where(~F.col("Date").eqNullSafe(demand.TRAIN_END))
    actual = sales.select(KEY, "Date", "Sales")
    return dated.join(actual, [KEY, "Date"], "left").select(*BASELINE_COLUMNS)


def baseline_forecast_job(spark: SparkSession, base_dir: str, destinations: list[str]) -> list[str]:
    """Fit every product in one grouped pass and publish the stage table to each destination.

    The forecast is checkpointed once, then written to each destination; a
    destination's reader sees only a committed run, so a rerun after a stop
    replaces partial output.
    """
    table = baseline_table(spark, base_dir).checkpoint()
    return [publish(table, d) for d in destinations]


def baseline_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product blended baseline forecast, published and read back."""
    out = job_dir(spark, "baseline_forecast")
    baseline_forecast_job(spark, base_dir, [out])
    return read_published(spark, out)


def backtest_table(spark: SparkSession, base_dir: str, cutoffs: tuple[int, ...] = BACKTEST_CUTOFFS) -> DataFrame:
    """The baseline forecast of each week from the latest cutoff before it, with actual sales."""
    calendar = read_table(spark, base_dir, "week_calendar")
    sales = read_distinct(spark, base_dir, "weekly_sales").where(F.col("Date") < cutoffs[-1] + BACKTEST_WEEKS)
    return fops.backtest(sales.join(F.broadcast(calendar.select("Date", "ds")), "Date"), cutoffs, BACKTEST_WEEKS)


def forecast_backtest_job(spark: SparkSession, base_dir: str, output: str) -> tuple[str, dict[int, float | None]]:
    """Refit every product at each cutoff, publish forecasts beside actual sales.

    Returns the table's folder and the accuracy from each cutoff.
    """
    table = backtest_table(spark, base_dir).checkpoint()
    both = table.where(F.col("Sales").isNotNull())
    sums = both.groupBy("cutoff").agg(F.sum(F.abs(F.col("yhat_final") - F.col("Sales"))).alias("err"), F.sum("Sales").alias("tot"))
    scores = {r.cutoff: 1.0 - r.err / r.tot if r.tot else None for r in sums.orderBy("cutoff").collect()}
    return publish(table, output), scores


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the baseline forecast would have done at ten past cutoffs, published and read back."""
    out = job_dir(spark, "forecast_backtest")
    _, scores = forecast_backtest_job(spark, base_dir, out)
    LOG.info("baseline accuracy per cutoff: %s", scores)
    return read_published(spark, out)


# ---------------------------------------------------------------- stage 3: regression

def forecast_panel(spark: SparkSession, base_dir: str, baseline: DataFrame | None = None) -> DataFrame:
    """The regression panel with the baseline's ``yhat_final`` by product and week."""
    panel = demand.demand_panel(spark, base_dir)
    base = baseline if baseline is not None else baseline_table(spark, base_dir)
    return panel.join(base.select(KEY, "Date", "yhat_final"), [KEY, "Date"], "left")


def final_forecast(panel: DataFrame, params: DataFrame, dormant: DataFrame) -> DataFrame:
    """Booster for listed products, baseline elsewhere, zero for dormant products."""
    train = F.col("Date") < demand.TEST_START
    test = F.col("Date") >= demand.TEST_START
    preds = fops.per_key_boost(panel, params, PANEL_FEATURES, train, test).select(KEY, "Date", "prediction")
    rows = panel.where(test).select(KEY, "Date", "Sales", "yhat_final")
    flagged = rows.join(preds, [KEY, "Date"], "left").join(
        dormant.select(KEY, F.lit(1).alias("dormant")), KEY, "left"
    )
    used = F.col("prediction").isNotNull()
    is_dormant = F.coalesce(F.col("dormant"), F.lit(0))
    final = F.when(is_dormant == 1, F.lit(0.0)).otherwise(F.coalesce("prediction", "yhat_final"))
    return flagged.select(
        KEY, "Date", "Sales", "yhat_final", final.alias("final_forecast"),
        used.cast("int").alias("used_model"), is_dormant.cast("int").alias("dormant"),
    )


def accuracy(df: DataFrame, pred: str = "final_forecast", actual: str = "Sales") -> float | None:
    """1 − Σ|pred − actual| ÷ Σ actual over rows with both; can be negative."""
    both = df.where(F.col(pred).isNotNull() & F.col(actual).isNotNull())
    r = both.agg(F.sum(F.abs(F.col(pred) - F.col(actual))).alias("err"), F.sum(actual).alias("tot")).first()
    return None if not r.tot else 1.0 - r.err / r.tot


def demand_forecast_job(spark: SparkSession, base_dir: str, output: str) -> tuple[str, float | None]:
    """Whole forecast: baseline, panel, per-product regression, fallback, overrides.

    Publishes the final test-week table under ``output`` and returns its
    folder and the accuracy over test weeks.
    """
    baseline = baseline_table(spark, base_dir).checkpoint()
    panel = forecast_panel(spark, base_dir, baseline)
    params = read_table(spark, base_dir, "model_params")
    dormant = ts.dormant_products(read_table(spark, base_dir, "weekly_sales"))
    table = final_forecast(panel, params, dormant).checkpoint()
    return publish(table, output), accuracy(table)


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final forecast per product and test week, published and read back."""
    out = job_dir(spark, "demand_forecast")
    folder, acc = demand_forecast_job(spark, base_dir, out)
    LOG.info("forecast accuracy over test weeks: %s", acc)
    return read_published(spark, out)


# ---------------------------------------------------------------- searches

def forecast_grid_search(
    spark: SparkSession, base_dir: str, rates: Sequence[float] = GRID_ETAS, round_counts: Sequence[int] = GRID_ROUNDS,
) -> DataFrame:
    """Test-week absolute error per listed product over the grid of learning rates and round counts.

    Per product, each chunk of ``ETA_CHUNK`` learning rates is one vectorised
    boosting run (the rates share each round's row and column sample) that
    records test predictions after every round count of the grid; chunks
    spread one product's work over several tasks.
    """
    products = read_table(spark, base_dir, "model_params").select(KEY)
    panel = demand.demand_panel(spark, base_dir).join(products, KEY, "left_semi")
    chunks = [list(rates[i:i + ETA_CHUNK]) for i in range(0, len(rates), ETA_CHUNK)]
    grid = products.select(
        KEY,
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("chunk"), F.array(*[F.lit(e) for e in c]).alias("etas")) for i, c in enumerate(chunks)
        ])),
        F.lit(max(round_counts)).alias("rounds"),
        F.lit(GRID_SETTINGS["max_depth"]).alias("max_depth"),
        F.lit(GRID_SETTINGS["subsample"]).alias("subsample"),
        F.lit(GRID_SETTINGS["colsample_bytree"]).alias("colsample_bytree"),
        F.array(*[F.lit(r) for r in round_counts]).alias("stages"),
    )
    test = (F.col("Date") >= demand.TEST_START) & F.col("Sales").isNotNull()
    preds = fops.per_key_boost(
        panel, grid, PANEL_FEATURES, F.col("Date") < demand.TEST_START, test,
        group_cols=(KEY, "chunk"), stages_col="stages",
    )
    actual = panel.where(test).select(KEY, "Date", "Sales")
    err = preds.join(actual, [KEY, "Date"]).groupBy(KEY, "eta", "rounds").agg(
        F.sum(F.abs(F.col("prediction") - F.col("Sales"))).alias("abs_error")
    )
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy("abs_error", "eta", "rounds"))
    return err.withColumn("best", rank == 1).select(KEY, "eta", F.col("rounds").cast("int"), "abs_error", "best")


def forecast_cv_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-fold contiguous cross-validated MAE per listed product and learning rate.

    Each listed product's training weeks with known sales, in date order, are
    cut into two contiguous folds, the first holding ⌈n ÷ 2⌉ rows. Each fold
    is scored by a booster trained on the other fold.
    """
    panel = demand.demand_panel(spark, base_dir)
    listed = read_table(spark, base_dir, "model_params").select(KEY)
    rows = panel.join(listed, KEY, "left_semi").where(
        (F.col("Date") < demand.TEST_START) & F.col("Sales").isNotNull()
    )
    w = Window.partitionBy(KEY)
    rows = rows.withColumn("__rn", F.row_number().over(w.orderBy("Date"))).withColumn("__n", F.count(F.lit(1)).over(w))
    rows = rows.withColumn("cv_fold", (F.col("__rn") > F.ceil(F.col("__n") / 2)).cast("int"))
    held = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("tag"))
    boost_rows = held.select(
        KEY, "Date", "Sales", *PANEL_FEATURES, "tag",
        (F.col("cv_fold") != F.col("tag")).alias("__train"), (F.col("cv_fold") == F.col("tag")).alias("__score"),
    )
    params = listed.select(
        KEY, F.explode(F.array(*[F.lit(r) for r in CV_RATES])).alias("eta"),
        *[F.lit(v).alias(k) for k, v in CV_SETTINGS.items()],
    )
    preds = fops.boost_groups(boost_rows, params, PANEL_FEATURES, group_cols=(KEY, "eta", "tag"))
    err = preds.join(rows.select(KEY, "Date", "Sales"), [KEY, "Date"]).groupBy(KEY, "eta", "tag").agg(
        F.avg(F.abs(F.col("prediction") - F.col("Sales"))).alias("fold_mae")
    )
    mae = err.groupBy(KEY, "eta").agg(F.avg("fold_mae").alias("mae"))
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy("mae", "eta"))
    return mae.select(KEY, F.col("eta").alias("learning_rate"), "mae", (rank == 1).alias("best"))


# ---------------------------------------------------------------- planning

def _dated_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known sales of weeks in the calendar, with their day."""
    calendar = read_table(spark, base_dir, "week_calendar").select("Date", "ds")
    return read_distinct(spark, base_dir, "weekly_sales").where(F.col("Sales").isNotNull()).join(calendar, "Date")


def demand_range(spark: SparkSession, base_dir: str, start: int = demand.TRAIN_END, weeks: int = BACKTEST_WEEKS) -> DataFrame:
    """Per product, the range of its total sales in the ``weeks`` weeks from ``start`` on, beside the actual total.

    Only earlier weeks are learned from. The actual total is null unless every week has known sales.
    """
    days = [r.ds for r in read_table(spark, base_dir, "week_calendar").where(
        F.col("Date").between(start, start + weeks - 1)).select("ds").distinct().orderBy("ds").collect()]
    sales = _dated_sales(spark, base_dir)
    ranges = fops.total_ranges(sales.where(F.col("Date") < start), days)
    actual = sales.where(F.col("Date").between(start, start + weeks - 1)).groupBy(KEY).agg(
        F.when(F.count_distinct("Date") == weeks, F.sum("Sales").cast("double")).alias("actual_total"))
    return ranges.join(actual, KEY, "left")


def promo_sales_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, how much more was sold in promoted weeks than would have been without promotion."""
    promoted = read_distinct(spark, base_dir, "promotions").where(F.col("Promo_Count") > 0).select(KEY, "Date").distinct()
    sales = _dated_sales(spark, base_dir).join(promoted.withColumn("promoted", F.lit(True)), [KEY, "Date"], "left")
    return fops.promotion_uplift(sales.withColumn("promoted", F.coalesce("promoted", F.lit(False))))
