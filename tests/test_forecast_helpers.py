"""The per-group forecaster and booster against planted signals and brute force."""

from __future__ import annotations

import numpy as np

from tidemark.functions.booster import BoostSettings, boost
from tidemark.functions import forecaster
from tidemark.functions.forecaster import ForecastSettings, fit_average, fit_each, fit_pair, fit_predict, total_range


def test_booster_stump_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    for _ in range(10):
        x = rng.normal(size=(40, 3))
        x[rng.random((40, 3)) < 0.1] = np.nan
        y = rng.normal(size=40)
        got = boost(x, y, x, BoostSettings(eta=1.0, rounds=1, max_depth=1, base_score=0.0, reg_lambda=0.0), [1])[1]
        xs = np.where(np.isnan(x), -1e12, x)
        best = None
        for j in range(3):
            for t in np.unique(xs[:, j]):
                left = xs[:, j] <= t
                if left.all():
                    continue
                sse = ((y[left] - y[left].mean()) ** 2).sum() + ((y[~left] - y[~left].mean()) ** 2).sum()
                if best is None or sse < best[0] - 1e-12:
                    best = (sse, j, t)
        left = xs[:, best[1]] <= best[2]
        assert np.allclose(got, np.where(left, y[left].mean(), y[~left].mean()))


def test_booster_recovers_planted_signal():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 5))
    y = 3 * x[:, 0] + np.where(x[:, 1] > 0, 2.0, -2.0)
    preds = boost(x[:150], y[:150], x[150:], BoostSettings(eta=0.1, rounds=200, max_depth=4), [200])[200]
    base = np.mean(np.abs(y[150:] - y[:150].mean()))
    assert np.mean(np.abs(preds - y[150:])) < 0.3 * base


def test_forecaster_recovers_trend_and_season():
    days = np.arange(0, 7 * 156, 7) + 16000
    y = 100 + 0.05 * (days - days[0]) + 20 * np.sin(2 * np.pi * days / 365.25)
    hist, fut = days[:-5], days[-5:]
    out = fit_predict(hist, y[:-5], days, ForecastSettings())
    assert np.max(np.abs(out["yhat"][-5:] - y[-5:])) < 5.0
    assert np.all(out["yhat_lower"] <= out["yhat_upper"])
    assert np.allclose(out["yhat"], out["trend"] + out["yearly"])
    assert len(fut) == 5


def test_forecaster_short_series_gets_mean():
    out = fit_predict(np.array([16000]), np.array([7.0]), np.array([16000, 16007]), ForecastSettings())
    assert np.allclose(out["yhat"], 7.0) and np.allclose(out["yearly"], 0.0)


def test_batched_rates_equal_single_runs():
    from dataclasses import replace

    from tidemark.functions.booster import boost_many

    rng = np.random.default_rng(9)
    x = rng.normal(size=(80, 6))
    x[rng.random((80, 6)) < 0.05] = np.nan
    y = np.nan_to_num(x[:, 0]) * 2 + rng.normal(scale=0.1, size=80)
    s = BoostSettings(rounds=40, max_depth=4, subsample=0.7, colsample=0.5, seed=4)
    etas = [0.01, 0.1, 0.3]
    many = boost_many(x[:60], y[:60], x[60:], etas, s, [5, 40])
    for i, eta in enumerate(etas):
        single = boost(x[:60], y[:60], x[60:], replace(s, eta=eta), [5, 40])
        assert np.allclose(many[5][i], single[5]) and np.allclose(many[40][i], single[40])


def test_fits_of_one_series_share_their_columns(monkeypatch):
    rng = np.random.default_rng(2)
    days = np.arange(0, 7 * 90, 7) + 16000
    y, ahead = rng.gamma(2.0, 50.0, 90), days[-1] + np.arange(7, 42, 7)
    every = [ForecastSettings(changepoint_scale=c, noise_scale=n) for c in (0.05, 0.5) for n in (0.05, 0.1, 0.2)]
    every.append(ForecastSettings(yearly_order=4))
    for s, got in zip(every, fit_each(days, y, ahead, every), strict=True):
        alone = fit_predict(days, y, ahead, s)
        assert all(np.allclose(got[k], alone[k], rtol=1e-9, atol=1e-9) for k in alone)
    wide = ForecastSettings(changepoint_scale=0.5, other_scales=(0.005, 0.05))
    single, averaged = fit_pair(days, y, ahead, every[0], wide)
    assert np.allclose(single["yhat"], fit_predict(days, y, ahead, every[0])["yhat"])
    assert np.allclose(averaged["yhat"], fit_average(days, y, ahead, wide)["yhat"])

    made, fourier = [], forecaster._fourier
    monkeypatch.setattr(forecaster, "_fourier", lambda *a: made.append(1) or fourier(*a))
    fit_pair(days, y, ahead, every[0], wide)
    assert len(made) == 2  # the history's and the days ahead's
    total_range(days, y, ahead, every[:6], (0.1, 0.9))
    assert len(made) == 4
