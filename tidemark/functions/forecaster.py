"""Additive trend-plus-seasonality forecaster for one weekly series.

The model follows Taylor and Letham, *Forecasting at Scale* (2018):
y(t) = trend(t) + yearly(t), with a piecewise-linear trend whose slope may
change at changepoints spread over the first 80% of the history, and a
yearly Fourier series. It is fitted by penalised least squares (a Gaussian
prior on the slope changes and seasonal coefficients), which has a closed
form, so a fit is one small linear solve. Intervals widen with the horizon.

This is a helper of the grouped forecasting job, which calls it once per
product inside a Spark task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

YEAR_DAYS = 365.25


@dataclass(frozen=True)
class ForecastSettings:
    changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_scale: float = 0.05
    yearly_order: int = 10
    seasonality_scale: float = 10.0
    #: Further scales for the slope changes; the fits of all are averaged.
    other_scales: tuple[float, ...] = ()
    noise_scale: float = 0.1
    interval_z: float = 1.2816  # 80% normal interval


def _fourier(days: np.ndarray, order: int) -> np.ndarray:
    x = 2.0 * np.pi * days[:, None] * np.arange(1, order + 1)[None, :] / YEAR_DAYS
    return np.hstack([np.sin(x), np.cos(x)])


def fit_average(hist_days: np.ndarray, hist_y: np.ndarray, out_days: np.ndarray, s: ForecastSettings) -> dict[str, np.ndarray]:
    """The mean of the fits of all scales, each weighted by how probable it makes the history (``weights``).

    How freely the trend may bend is thus learned from each series. The
    interval holds both the noise and how far the fits lie apart.
    """
    return _average(fit_each(hist_days, hist_y, out_days, _each_scale(s)), s)


def fit_pair(hist_days: np.ndarray, hist_y: np.ndarray, out_days: np.ndarray, single: ForecastSettings,
             averaged: ForecastSettings) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """``fit_predict`` under the one settings and ``fit_average`` under the others, sharing what they have in common."""
    first, *others = fit_each(hist_days, hist_y, out_days, [single, *_each_scale(averaged)])
    return first, _average(others, averaged)


def _each_scale(s: ForecastSettings) -> list[ForecastSettings]:
    return [replace(s, changepoint_scale=c) for c in (s.changepoint_scale, *s.other_scales)]


def _average(fits: list[dict[str, np.ndarray]], s: ForecastSettings) -> dict[str, np.ndarray]:
    evidence = np.array([f["evidence"] for f in fits])
    weights = np.exp(evidence - evidence.max())
    weights /= weights.sum()
    out = {k: sum(w * f[k] for w, f in zip(weights, fits)) for k in ("yhat", "trend", "yearly")}
    spread = sum(w * (((f["yhat_upper"] - f["yhat"]) / s.interval_z) ** 2 + (f["yhat"] - out["yhat"]) ** 2) for w, f in zip(weights, fits))
    half = s.interval_z * np.sqrt(spread)
    return out | {"yhat_lower": out["yhat"] - half, "yhat_upper": out["yhat"] + half, "weights": weights}


def total_range(hist_days: np.ndarray, hist_y: np.ndarray, out_days: np.ndarray, every: Sequence[ForecastSettings],
                shares: Sequence[float]) -> tuple[float, list[float]]:
    """Mean and quantiles of the summed values at ``out_days``, none below zero.

    The fits under all settings are averaged, each weighted by how probable it
    makes the history. Quantiles come from the mixture of their distributions.
    """
    fits = fit_each(hist_days, hist_y, out_days, every)
    evidence = np.array([f["evidence"] for f in fits])
    weights = np.exp(evidence - evidence.max())
    weights /= weights.sum()
    parts = [(w, NormalDist(float(f["yhat"].sum()), max(f["total_variance"], 1e-12) ** 0.5)) for w, f in zip(weights, fits)]
    # a weight below the rounding of the sum of all cannot change a quantile
    heard = [(w, d) for w, d in parts if w > 1e-18]

    def quantile(share: float) -> float:
        low, high = (pick(d.inv_cdf(share) for _, d in heard) for pick in (min, max))
        while low < (middle := (low + high) / 2) < high:
            low, high = (middle, high) if sum(w * d.cdf(middle) for w, d in heard) < share else (low, middle)
        return max(high, 0.0)

    return max(sum(w * d.mean for w, d in parts), 0.0), [quantile(q) for q in shares]


def fit_predict(hist_days: np.ndarray, hist_y: np.ndarray, out_days: np.ndarray, s: ForecastSettings) -> dict[str, np.ndarray]:
    """Fit on (days, y) and return yhat, bounds, trend and yearly at ``out_days``, and the fit's log evidence.

    ``total_variance`` is that of the sum over ``out_days``, from both the
    noise and what the history leaves open about the parameters.
    Days are integer day numbers. A series with fewer than two points gets
    its mean (zero if empty) everywhere, with no seasonality.
    """
    return fit_each(hist_days, hist_y, out_days, [s])[0]


def fit_each(hist_days: np.ndarray, hist_y: np.ndarray, out_days: np.ndarray, every: Sequence[ForecastSettings]) -> list[dict[str, np.ndarray]]:
    """``fit_predict`` under each of the settings.

    Settings of the same shape differ only in their priors: they share the
    columns of the regression, and all their equations are solved in one call.
    """
    n, m = len(hist_y), len(out_days)
    if n < 2:
        flat = np.full(m, float(np.mean(hist_y)) if n else 0.0)
        return [{"yhat": flat.copy(), "yhat_lower": flat.copy(), "yhat_upper": flat.copy(), "trend": flat.copy(), "yearly": np.zeros(m),
                 "evidence": 0.0, "total_variance": 0.0} for _ in every]
    order = np.argsort(hist_days)
    hd, hy = hist_days[order].astype(float), hist_y[order].astype(float)
    shapes: dict[tuple, list[int]] = {}
    for i, s in enumerate(every):
        shapes.setdefault((s.changepoints, s.changepoint_range, s.yearly_order), []).append(i)
    found = {}
    for alike in shapes.values():
        found |= zip(alike, _fit_alike(hd, hy, out_days.astype(float), [every[i] for i in alike]))
    return [found[i] for i in range(len(every))]


def _fit_alike(hd: np.ndarray, hy: np.ndarray, od: np.ndarray, every: list[ForecastSettings]) -> list[dict[str, np.ndarray]]:
    """The fits of two or more points in order of time under settings that differ only in their scales."""
    n, m, shape = len(hy), len(od), every[0]
    t0, span = hd[0], max(hd[-1] - hd[0], 1.0)
    scale = max(float(np.max(np.abs(hy))), 1e-9)
    y = hy / scale
    th, to = (hd - t0) / span, (od - t0) / span
    early = int(np.floor(shape.changepoint_range * n))
    k = min(shape.changepoints, max(0, early - 1))
    # evenly spaced quantiles of the early times, which are in order
    cps = np.interp(np.linspace(0, early - 1, k + 2)[1:-1], np.arange(early), th[:early]) if k > 0 else np.empty(0)

    def design(t, days):
        return np.column_stack([np.ones_like(t), t, np.maximum(t[:, None] - cps, 0.0), _fourier(days, shape.yearly_order)])

    x, xo, nt = design(th, hd), design(to, od), 2 + len(cps)
    noise = np.array([s.noise_scale**2 for s in every])
    pen = np.empty((len(every), x.shape[1]))
    pen[:, 0], pen[:, 1] = 1e-8, noise / 25.0
    pen[:, 2:nt] = (noise / np.array([s.changepoint_scale**2 for s in every]))[:, None]
    pen[:, nt:] = (noise / np.array([s.seasonality_scale**2 for s in every]))[:, None]
    precision = x.T @ x + pen[:, :, None] * np.eye(x.shape[1])
    xy, summed = x.T @ y, xo.sum(axis=0)
    solved = np.linalg.solve(precision, np.column_stack([xy, summed]))
    beta = solved[:, :, 0]
    # log probability of y under the prior, but for a constant
    evidence = -0.5 * ((y @ y - beta @ xy) / noise + n * np.log(noise) + np.linalg.slogdet(precision)[1] - np.log(pen).sum(axis=1))
    sigma = np.sqrt(np.sum((y - beta @ x.T) ** 2, axis=1) / max(n - 1, 1))
    total_variance = noise * (m + solved[:, :, 1] @ summed)
    trend, yearly = beta[:, :nt] @ xo[:, :nt].T, beta[:, nt:] @ xo[:, nt:].T
    yhat = trend + yearly
    widening = np.sqrt(1.0 + np.maximum(to - 1.0, 0.0) * span / 7.0 / max(n, 1))
    half = np.array([s.interval_z for s in every])[:, None] * sigma[:, None] * widening
    return [{
        "yhat": yhat[i] * scale,
        "yhat_lower": (yhat[i] - half[i]) * scale,
        "yhat_upper": (yhat[i] + half[i]) * scale,
        "trend": trend[i] * scale,
        "yearly": yearly[i] * scale,
        "evidence": float(evidence[i]),
        "total_variance": float(total_variance[i]) * scale**2,
    } for i in range(len(every))]
