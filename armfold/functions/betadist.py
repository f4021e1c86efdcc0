"""Beta distribution helpers in NumPy, for Arrow-batched UDFs.

Spark SQL has no Beta CDF or quantile function, so these run inside pandas UDFs
on batches of arms.  The regularized incomplete beta function uses the
continued fraction of Numerical Recipes (Press et al., 3rd ed., section 6.4)
evaluated with the modified Lentz method, vectorized over arrays; quantiles are
found by bisection on the CDF, which is monotone, so they converge for any
shape.
"""

from __future__ import annotations

import math

import numpy as np

_TINY = 1e-300
_EPS = 1e-15


def _lgamma(x: np.ndarray) -> np.ndarray:
    # Made anew for each call: once used, a vectorized function can't be sent to Python workers.
    return np.vectorize(math.lgamma, otypes=[float])(x)


def log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _lgamma(a) + _lgamma(b) - _lgamma(a + b)


def _continued_fraction(a, b, x, max_iter: int):
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones(x.shape, dtype=bool)
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = np.where(active, h * d * c, h)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(active, h * delta, h)
        active &= np.abs(delta - 1.0) > _EPS
        if not active.any():
            return h
    raise ArithmeticError("the incomplete beta function did not converge for the shapes "
                          f"{sorted(set(zip(a[active].tolist(), b[active].tolist())))[:5]}")


def beta_cdf(x, a, b, lbeta=None) -> np.ndarray:
    """Regularized incomplete beta I_x(a, b), elementwise (broadcasting)."""
    x, a, b = np.broadcast_arrays(np.asarray(x, float), np.asarray(a, float), np.asarray(b, float))
    lb = log_beta(a, b) if lbeta is None else np.broadcast_to(lbeta, x.shape)
    out = np.where(x >= 1.0, 1.0, 0.0)
    inside = (x > 0.0) & (x < 1.0)
    if not inside.any():
        return out
    xi, ai, bi, li = x[inside], a[inside], b[inside], lb[inside]
    front = np.exp(ai * np.log(xi) + bi * np.log1p(-xi) - li)
    direct = xi < (ai + 1.0) / (ai + bi + 2.0)
    # Evaluate each element on the side where the fraction converges fast.
    xs = np.where(direct, xi, 1.0 - xi)
    as_ = np.where(direct, ai, bi)
    bs = np.where(direct, bi, ai)
    max_iter = int(200 + 20 * math.sqrt(float(np.max(ai + bi))))
    cf = _continued_fraction(as_, bs, xs, max_iter)
    val = front * cf / as_
    out[inside] = np.clip(np.where(direct, val, 1.0 - val), 0.0, 1.0)
    return out


def beta_ppf(p, a, b, iterations: int = 100) -> np.ndarray:
    """Quantile of Beta(a, b) at probability p, by bisection on the CDF."""
    p, a, b = np.broadcast_arrays(np.asarray(p, float), np.asarray(a, float), np.asarray(b, float))
    lb = log_beta(a, b)
    lo = np.zeros(p.shape)
    hi = np.ones(p.shape)
    for _ in range(iterations):
        mid = 0.5 * (lo + hi)
        below = beta_cdf(mid, a, b, lb) < p
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
        if np.all(hi - lo <= 1e-12 * np.maximum(hi, 1e-300)):
            break
    return 0.5 * (lo + hi)


def _grid(a: np.ndarray, b: np.ndarray, per_arm: int = 600, shared: int = 600) -> np.ndarray:
    """Integration grid over [0, 1], dense around every arm's posterior mass."""
    mean = a / (a + b)
    sd = np.sqrt(a * b / ((a + b) ** 2 * (a + b + 1.0)))
    lo = np.clip(mean - 12.0 * sd, 0.0, 1.0)
    hi = np.clip(mean + 12.0 * sd, 0.0, 1.0)
    pieces = [np.array([0.0, 1.0]), np.linspace(lo.min(), hi.max(), shared)]
    pieces += [np.linspace(lo[i], hi[i], per_arm) for i in range(len(a))]
    return np.unique(np.concatenate(pieces))


def prob_best(a, b) -> np.ndarray:
    """P(X_i > X_j for all j != i) for independent X_k ~ Beta(a_k, b_k).

    Integrates f_i(x) * prod_{j != i} F_j(x) over a grid: the mass of arm i in
    each cell (a CDF difference, exact) times the mean of the other arms' CDF
    product at the cell ends.
    """
    a = np.asarray(a, float)
    b = np.asarray(b, float)
    if len(a) == 1:
        return np.ones(1)
    x = _grid(a, b)
    cdf = np.vstack([beta_cdf(x, a[i], b[i]) for i in range(len(a))])
    out = np.empty(len(a))
    for i in range(len(a)):
        others = np.prod(np.delete(cdf, i, axis=0), axis=0)
        mass = np.diff(cdf[i])
        out[i] = np.sum(mass * 0.5 * (others[1:] + others[:-1]))
    return out


def expected_max(a, b) -> float:
    """E[max_k X_k] = integral over [0, 1] of 1 - prod_k F_k(x)."""
    a = np.asarray(a, float)
    b = np.asarray(b, float)
    x = _grid(a, b)
    cdf = np.vstack([beta_cdf(x, a[i], b[i]) for i in range(len(a))])
    tail = 1.0 - np.prod(cdf, axis=0)
    return float(np.sum(np.diff(x) * 0.5 * (tail[1:] + tail[:-1])))
