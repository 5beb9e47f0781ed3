"""Squared-error gradient boosting for one small keyed panel.

Regression trees are grown level by level with exact greedy splits, after
Friedman, *Greedy Function Approximation* (2001), using the second-order
gain G²/(H + λ) and leaf values G/(H + λ) of the penalised squared loss.
All features of a level are searched in one set of array operations, so a
tree costs a few dozen NumPy calls. Missing values take a sentinel below
every value and so fall to the left of every split.

This is a helper of the per-product regression job, which trains one
booster per product inside a Spark task; a product's rows are a few hundred
weeks at most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MISSING = -1e12


@dataclass(frozen=True)
class BoostSettings:
    eta: float = 0.1
    rounds: int = 100
    max_depth: int = 6
    subsample: float = 1.0
    colsample: float = 1.0
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    base_score: float = 0.5
    seed: int = 0


def _grow(sorted_idx: np.ndarray, xs: np.ndarray, g: np.ndarray, rows_mask: np.ndarray, cols: np.ndarray, s: BoostSettings):
    """Grow one tree for each of B problems that share rows, features and sampling.

    ``g`` is (B, n): the residuals of each problem. ``sorted_idx`` holds, per
    feature, the row order by value. At each level rows are regrouped by node
    (a stable sort keeps value order inside each node), so one cumulative sum
    per problem and feature gives every split's left sums. Node segments are
    the same for every feature of a problem, and laid end to end over the
    problems they stay in order, so one ``reduceat`` finds every node's best
    split. Returns (features, thresholds, leaf values), each (B, nodes).
    """
    b_n, n = g.shape
    depth = s.max_depth
    n_nodes = 2 ** (depth + 1) - 1
    feat = np.full((b_n, n_nodes), -1, dtype=np.int64)
    thr = np.zeros((b_n, n_nodes))
    value = np.zeros((b_n, n_nodes))
    node = np.repeat(np.where(rows_mask, 0, -1)[None, :], b_n, axis=0)
    lam = s.reg_lambda
    n_f = len(cols)
    order_all = np.ascontiguousarray(np.broadcast_to(sorted_idx[cols][None], (b_n, n_f, n)))
    x_t = np.ascontiguousarray(xs[:, cols].T)  # (F, n)
    ar_b = np.arange(b_n)[:, None]
    row_off = (np.arange(b_n) * n)[:, None, None]  # offset of problem b in a (B, n) array
    feat_off = (np.arange(n_f) * n)[None, :, None]  # offset of feature f in an (F, n) array
    plane_off = (np.arange(b_n * n_f) * n).reshape(b_n, n_f, 1)  # offset of (b, f) in a (B, F, n) array
    cum_off = (np.arange(b_n * n_f) * (n + 1)).reshape(b_n, n_f, 1)
    g_flat = g.ravel()
    ranks = np.arange(1, n + 1)[None, :]
    for level in range(depth + 1):
        first = 2**level - 1
        width = 2**level
        if not (node >= 0).any():
            break
        local = np.where(node >= 0, node - first, width)
        flat = (ar_b * (width + 1) + local).ravel()
        counts = np.bincount(flat, minlength=b_n * (width + 1)).reshape(b_n, width + 1)
        sums_g = np.bincount(flat, weights=g_flat, minlength=b_n * (width + 1)).reshape(b_n, width + 1)
        sums_h = counts.astype(float)
        value[:, first:first + width] = np.where(sums_h[:, :width] > 0, sums_g[:, :width] / (sums_h[:, :width] + lam), 0.0)
        if level == depth:
            break
        sums_g[:, width] = 0.0
        sums_h[:, width] = 0.0
        loc = local.astype(np.int16).ravel()[row_off + order_all]  # (B, F, n) node of each sorted row
        o2 = np.argsort(loc, axis=2, kind="stable")
        idx = order_all.ravel()[plane_off + o2]
        loc_s = loc[:, 0, :].ravel()[(np.arange(b_n) * n)[:, None] + o2[:, 0, :]].astype(np.int64)  # (B, n)
        gv = g_flat[row_off + idx]
        xv = x_t.ravel()[feat_off + idx]
        cg = np.cumsum(gv, axis=2)
        cg0 = np.concatenate([np.zeros((b_n, n_f, 1)), cg], axis=2)
        starts = np.concatenate([np.zeros((b_n, 1), dtype=np.int64), np.cumsum(counts, axis=1)], axis=1)
        sums_key = ar_b * (width + 1) + loc_s
        seg_start = starts.ravel()[ar_b * (width + 2) + loc_s]
        lg = cg - cg0.ravel()[cum_off + seg_start[:, None, :]]
        lh = (ranks - seg_start).astype(float)
        tg = sums_g.ravel()[sums_key]
        th = sums_h.ravel()[sums_key]
        rg = tg[:, None, :] - lg
        rh = th - lh
        real = loc_s < width
        last = np.ones((b_n, n), dtype=bool)
        last[:, :-1] = loc_s[:, 1:] != loc_s[:, :-1]
        same_next = np.zeros((b_n, n_f, n), dtype=bool)
        same_next[:, :, :-1] = xv[:, :, 1:] == xv[:, :, :-1]
        ok = real & ~last & (lh >= s.min_child_weight) & (rh >= s.min_child_weight)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = lg**2 / (lh + lam)[:, None, :] + rg**2 / (rh + lam)[:, None, :] - (tg**2 / (th + lam))[:, None, :]
        gain = np.where(ok[:, None, :] & ~same_next, gain, 0.0)
        nxt = np.concatenate([xv[:, :, 1:], xv[:, :, -1:]], axis=2)
        # lay problems end to end: (F, B*n), segment ids non-decreasing
        gain_f = gain.transpose(1, 0, 2).reshape(n_f, b_n * n)
        seg_key = sums_key.ravel()
        seg_first = np.ones(b_n * n, dtype=bool)
        seg_first[1:] = seg_key[1:] != seg_key[:-1]
        seg_lo = np.flatnonzero(seg_first)
        seg_max = np.maximum.reduceat(gain_f, seg_lo, axis=1)
        best_f = np.argmax(seg_max, axis=0)
        n_seg = len(seg_lo)
        best_gain = seg_max[best_f, np.arange(n_seg)]
        seg_id = np.cumsum(seg_first) - 1
        pos = np.where(gain_f == seg_max[:, seg_id], np.arange(b_n * n)[None, :], b_n * n)
        first_pos = np.minimum.reduceat(pos, seg_lo, axis=1)[best_f, np.arange(n_seg)]
        key = seg_key[seg_lo]
        seg_b, seg_w = key // (width + 1), key % (width + 1)
        take = (seg_w < width) & (best_gain > 1e-12) & (first_pos < b_n * n)
        if take.any():
            fb, pb = best_f[take], first_pos[take]
            xv_f = xv.transpose(1, 0, 2).reshape(n_f, b_n * n)
            nx_f = nxt.transpose(1, 0, 2).reshape(n_f, b_n * n)
            nid = first + seg_w[take]
            feat[seg_b[take], nid] = cols[fb]
            thr[seg_b[take], nid] = (xv_f[fb, pb] + nx_f[fb, pb]) / 2.0
        safe = node.clip(min=0)
        split_f = np.take_along_axis(feat, safe, axis=1)
        moving = (node >= 0) & (split_f >= 0)
        goes_left = xs[np.arange(n)[None, :], np.where(moving, split_f, 0)] < np.take_along_axis(thr, safe, axis=1)
        node = np.where(moving, 2 * node + np.where(goes_left, 1, 2), -1)
    return feat, thr, value


def _apply(feat: np.ndarray, thr: np.ndarray, value: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Leaf values of B trees for the rows of ``x``: (B, rows)."""
    b_n, m = feat.shape[0], x.shape[0]
    node = np.zeros((b_n, m), dtype=np.int64)
    rows = np.arange(m)[None, :]
    for _ in range(int(np.log2(feat.shape[1] + 1))):
        f = np.take_along_axis(feat, node, axis=1)
        leaf = f < 0
        go_left = x[rows, np.where(leaf, 0, f)] < np.take_along_axis(thr, node, axis=1)
        node = np.where(leaf, node, 2 * node + np.where(go_left, 1, 2))
    return np.take_along_axis(value, node, axis=1)


def boost_many(
    x: np.ndarray, y: np.ndarray, x_out: np.ndarray, etas, s: BoostSettings, stages: list[int] | None = None
) -> dict[int, np.ndarray]:
    """Boost one problem at several learning rates at once.

    All rates share the row and column samples of each round (drawn from
    ``s.seed``), so each member equals a single run at that rate with the
    same seed. Returns, per round count in ``stages``, the (rates, rows)
    predictions for ``x_out``.
    """
    etas = np.asarray(list(etas), dtype=float)
    stages = sorted(set(stages or [s.rounds]))
    rounds = max(stages)
    rng = np.random.default_rng(s.seed)
    xs = np.where(np.isnan(x), MISSING, x).astype(float)
    xo = np.where(np.isnan(x_out), MISSING, x_out).astype(float)
    n, p = xs.shape
    sorted_idx = np.argsort(xs, axis=0, kind="stable").T
    pred = np.full((len(etas), n), s.base_score)
    out = np.full((len(etas), xo.shape[0]), s.base_score)
    result = {}
    n_cols = max(1, int(round(s.colsample * p)))
    for r in range(1, rounds + 1):
        g = y[None, :] - pred
        rows = rng.random(n) < s.subsample if s.subsample < 1.0 else np.ones(n, dtype=bool)
        cols = np.sort(rng.choice(p, n_cols, replace=False)) if n_cols < p else np.arange(p)
        if rows.any():
            feat, thr, value = _grow(sorted_idx, xs, np.where(rows[None, :], g, 0.0), rows, cols, s)
            pred = pred + etas[:, None] * _apply(feat, thr, value, xs)
            out = out + etas[:, None] * _apply(feat, thr, value, xo)
        if r in stages:
            result[r] = out.copy()
    return result


def boost(x: np.ndarray, y: np.ndarray, x_out: np.ndarray, s: BoostSettings, stages: list[int] | None = None) -> dict[int, np.ndarray]:
    """Train on (x, y) and return predictions on ``x_out`` after each round in ``stages``."""
    return {r: v[0] for r, v in boost_many(x, y, x_out, [s.eta], s, stages).items()}
