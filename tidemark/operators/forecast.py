"""Grouped forecasting jobs: per-product baseline forecasts and boosted regressors.

Both run as ``groupBy(product).applyInPandas``: Spark shuffles the panel by
product and hands each task whole products, which are a few hundred weekly
rows each, so no group grows with the number of products. The per-group
helpers are the forecaster and the booster in ``tidemark.functions``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.booster import BoostSettings, boost_many
from tidemark.functions.forecaster import ForecastSettings, fit_average, fit_pair, total_range
from tidemark.session import ship_package

KEY = "Product_Key"
EPOCH = np.datetime64("1970-01-01", "D")

# The two baseline fits: one with a stiff trend, and an average over trends that may bend more or less.
FIRST_FIT = ForecastSettings(changepoint_scale=0.05)
SECOND_FIT = ForecastSettings(changepoint_scale=0.5, other_scales=(0.005, 0.05, 0.15, 1.5))

BASELINE_SCHEMA = (
    "Product_Key string, ds date, yhat1 double, yhat2 double, yhat_lower double, "
    "yhat_upper double, trend double, yearly double"
)


def _days(s: pd.Series) -> np.ndarray:
    return (pd.to_datetime(s).values.astype("datetime64[D]") - EPOCH).astype(np.int64)


def _baseline_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    hist = pdf[(~pdf["is_future"]) & pdf["Sales"].notna()]
    hd, hy = _days(hist["ds"]), hist["Sales"].to_numpy(dtype=float)
    od = _days(pdf["ds"])
    first, second = fit_pair(hd, hy, od, FIRST_FIT, SECOND_FIT)
    return pd.DataFrame(
        {
            KEY: pdf[KEY].to_numpy(),
            "ds": pdf["ds"].to_numpy(),
            "yhat1": first["yhat"],
            "yhat2": second["yhat"],
            "yhat_lower": second["yhat_lower"],
            "yhat_upper": second["yhat_upper"],
            "trend": second["trend"],
            "yearly": second["yearly"],
        }
    )


def baseline_fits(frame: DataFrame) -> DataFrame:
    """Both baseline fits for every (product, ds) of the frame, one grouped pass.

    ``frame`` has Product_Key, ds, is_future and Sales (null where unknown);
    rows with is_future false and non-null Sales are the history.
    """
    ship_package(frame.sparkSession)
    parts = max(1, frame.sparkSession.sparkContext.defaultParallelism * 4)
    return frame.repartition(parts, KEY).groupBy(KEY).applyInPandas(_baseline_group, BASELINE_SCHEMA)


#: Weights of the two fits in the blended forecast, and its scale.
FIRST_WEIGHT, SECOND_WEIGHT, SCALE = 0.9, 0.1, 0.78

BACKTEST_SCHEMA = "Product_Key string, cutoff int, Date int, lead int, Sales double, yhat_final double"


def backtest(sales: DataFrame, cutoffs: Sequence[int], weeks: int) -> DataFrame:
    """Forecast the ``weeks`` weeks from each cutoff on, using only earlier sales.

    ``sales`` has Product_Key, Date, ds and Sales. A product's weeks come to one
    task once and are fitted there for every cutoff. Products without a known
    sale before a cutoff have no forecast from it.
    """
    ship_package(sales.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        days, dates, known = _days(pdf["ds"]), pdf["Date"].to_numpy(), pdf["Sales"].to_numpy(dtype=float)
        found = []
        for cutoff in cutoffs:
            past = (dates < cutoff) & ~np.isnan(known)
            ahead = (dates >= cutoff) & (dates < cutoff + weeks)
            if past.any() and ahead.any():
                first, second = (fit["yhat"] for fit in fit_pair(days[past], known[past], days[ahead], FIRST_FIT, SECOND_FIT))
                yhat = np.maximum((FIRST_WEIGHT * first + SECOND_WEIGHT * second) * SCALE, 0.0)
                found.append((np.flatnonzero(ahead), np.full(len(yhat), cutoff), yhat))
        # one table for all cutoffs: making one for each takes as long as the fits
        at, cutoff, yhat = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int), np.empty(0, int), np.empty(0))
        return pd.DataFrame({KEY: pdf[KEY].to_numpy()[at], "cutoff": cutoff, "Date": dates[at], "lead": dates[at] - cutoff + 1,
                             "Sales": pdf["Sales"].to_numpy()[at], "yhat_final": yhat})

    parts = max(1, sales.sparkSession.sparkContext.defaultParallelism * 4)
    return sales.select(KEY, "Date", "ds", "Sales").repartition(parts, KEY).groupBy(KEY).applyInPandas(run, BACKTEST_SCHEMA)


def blend(fits: DataFrame, w1: float = FIRST_WEIGHT, w2: float = SECOND_WEIGHT, scale: float = SCALE) -> DataFrame:
    """Weighted blend of the two fits, scaled; negative forecasts and their
    lower bounds become 0, and the upper bound never falls below the lower."""
    raw = (w1 * F.col("yhat1") + w2 * F.col("yhat2")) * scale
    neg = raw < 0
    lower = F.when(neg, F.lit(0.0)).otherwise(F.col("yhat_lower"))
    return fits.select(
        KEY,
        "ds",
        F.when(neg, F.lit(0.0)).otherwise(raw).alias("yhat_final"),
        lower.alias("yhat_lower"),
        F.greatest(F.col("yhat_upper"), lower).alias("yhat_upper"),
        "trend",
        "yearly",
    )


def _boost_group(features: Sequence[str], stages_col: str | None, seed: int):
    feats = list(features)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        p = pdf.iloc[0]
        etas = [float(e) for e in p["etas"]] if "etas" in pdf.columns else [float(p["eta"])]
        settings = BoostSettings(
            eta=etas[0], rounds=int(p["rounds"]), max_depth=int(p["max_depth"]),
            subsample=float(p["subsample"]), colsample=float(p["colsample_bytree"]), seed=seed,
        )
        train = pdf[pdf["__train"] & pdf["Sales"].notna()]
        score = pdf[pdf["__score"]]
        if len(train) == 0 or len(score) == 0:
            return pd.DataFrame({KEY: [], "Date": [], "eta": [], "rounds": [], "tag": [], "prediction": []})
        stages = sorted({int(v) for v in p[stages_col]}) if stages_col else [settings.rounds]
        preds = boost_many(
            train[feats].to_numpy(dtype=float), train["Sales"].to_numpy(dtype=float),
            score[feats].to_numpy(dtype=float), etas, settings, stages,
        )
        frames = [
            pd.DataFrame(
                {
                    KEY: score[KEY].to_numpy(), "Date": score["Date"].to_numpy(), "eta": eta,
                    "rounds": r, "tag": int(p["tag"]), "prediction": v[i],
                }
            )
            for r, v in preds.items()
            for i, eta in enumerate(etas)
        ]
        return pd.concat(frames, ignore_index=True)

    return run


BOOST_SCHEMA = "Product_Key string, Date int, eta double, rounds int, tag int, prediction double"


def boost_groups(
    rows: DataFrame,
    params: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (KEY,),
    stages_col: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """One squared-error booster per group, with the group's own settings.

    ``rows`` holds Product_Key, Date, Sales, the features, boolean
    ``__train`` and ``__score`` columns and an int ``tag`` (for instance a
    held-out fold). ``params`` holds Product_Key with eta (or an ``etas``
    array, boosted together with shared sampling), rounds, max_depth,
    subsample and colsample_bytree (one row per setting to try); joining it
    trains only keyed products. Each group trains on its ``__train`` rows with
    known Sales and predicts its ``__score`` rows after each round count in
    ``stages_col`` (or after its own rounds). A group is one product's weeks
    under one setting, so its size does not grow with the number of products.
    """
    ship_package(rows.sparkSession)
    joined = rows.join(params, KEY)
    # Training is compute-heavy per group: spread groups over explicit
    # partitions so that adaptive coalescing cannot pack them into one task.
    parts = max(1, joined.sparkSession.sparkContext.defaultParallelism * 4)
    spread = joined.repartition(parts, *group_cols)
    return spread.groupBy(*group_cols).applyInPandas(_boost_group(features, stages_col, seed), BOOST_SCHEMA)


def per_key_boost(
    panel: DataFrame,
    params: DataFrame,
    features: Sequence[str],
    train: F.Column,
    score: F.Column,
    group_cols: Sequence[str] = (KEY,),
    stages_col: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """``boost_groups`` over a panel, with train and score rows given as predicates."""
    keep = [KEY, "Date", "Sales", *features]
    rows = panel.select(*keep, train.alias("__train"), score.alias("__score"), F.lit(0).alias("tag"))
    rows = rows.where(F.col("__train") | F.col("__score"))
    return boost_groups(rows, params, features, group_cols, stages_col, seed)


#: How freely the trend may bend and how much single weeks may stray, tried in every pair for a range of totals.
RANGE_FITS = tuple(ForecastSettings(changepoint_scale=bend, seasonality_scale=season, noise_scale=noise)
                   for bend in (0.005, 0.05, 0.5) for season in (0.03, 0.3) for noise in (0.03, 0.06, 0.1, 0.15, 0.22, 0.3))
#: An ordinary year without promotions, averaged over the same ways for a trend to bend.
PLAIN_YEAR = ForecastSettings(changepoint_scale=0.05, other_scales=(0.005, 0.5), seasonality_scale=0.3, yearly_order=4)


def _by_product(rows: DataFrame, run, schema: str) -> DataFrame:
    ship_package(rows.sparkSession)
    parts = max(1, rows.sparkSession.sparkContext.defaultParallelism * 4)
    return rows.repartition(parts, KEY).groupBy(KEY).applyInPandas(run, schema)


def total_ranges(history: DataFrame, ahead: Sequence) -> DataFrame:
    """Per product, mean and 10%, 50% and 90% quantiles of its summed sales on the days ``ahead``.

    ``history`` has Product_Key, ds and Sales, none of them null.
    """
    days = _days(pd.Series(list(ahead)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ds", "Sales"])
        mean, quantiles = total_range(_days(pdf["ds"]), pdf["Sales"].to_numpy(dtype=float), days, RANGE_FITS, (0.1, 0.5, 0.9))
        return pd.DataFrame([[pdf[KEY].iloc[0], mean, *quantiles]], columns=[KEY, "expected_total", "q10", "q50", "q90"])

    return _by_product(history.select(KEY, "ds", "Sales"), run, f"{KEY} string, expected_total double, q10 double, q50 double, q90 double")


def promotion_uplift(sales: DataFrame) -> DataFrame:
    """Per product, sales of promoted weeks beside what they would have been without promotion.

    ``sales`` has Product_Key, ds, Sales and the boolean ``promoted``. The
    expectation is a trend with a yearly season learned from the other weeks
    alone; it is null where a product has no promoted weeks or no others.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ds", "Sales"])
        promoted = pdf["promoted"].to_numpy(dtype=bool)
        days, sold = _days(pdf["ds"]), pdf["Sales"].to_numpy(dtype=float)
        expected = None
        if promoted.any() and not promoted.all():
            expected = float(np.maximum(fit_average(days[~promoted], sold[~promoted], days[promoted], PLAIN_YEAR)["yhat"], 0.0).sum())
        return pd.DataFrame({KEY: [pdf[KEY].iloc[0]], "promo_weeks": [int(promoted.sum())], "actual_sales": [float(sold[promoted].sum())],
                             "expected_sales": pd.array([expected], dtype="Float64")})

    found = _by_product(sales.select(KEY, "ds", "Sales", "promoted"), run, f"{KEY} string, promo_weeks bigint, actual_sales double, expected_sales double")
    extra = F.col("actual_sales") - F.col("expected_sales")
    return found.withColumns({"extra_sales": extra, "uplift": F.when(F.col("expected_sales") > 0, extra / F.col("expected_sales"))})
