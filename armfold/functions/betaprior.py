"""The Beta prior under which the weights of many arms are likeliest.

With a prior of mean m and size s (a = m s, b = (1 - m) s) the likelihood of all arms' weights is

    sum over arms of  ln B(a + alpha, b + beta) - ln B(a, b)

which splits into a sum over the alphas, one over the betas and one over their sums.  For a given
size it is concave in m, so the best m is where its slope is zero.  Over sizes it is searched on a
grid first and then, around the best point, for the zero of the slope again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

LARGEST_SIZE = 10_000.0
SMALLEST_SIZE = 0.01
_SHIFT = 10


def _vlgamma(x: np.ndarray) -> np.ndarray:
    # Made anew for each call: once used, a vectorized function can't be sent to Python workers.
    return np.vectorize(math.lgamma, otypes=[float])(x)


Counts = tuple[np.ndarray, np.ndarray]


def digamma(x: np.ndarray) -> np.ndarray:
    """The slope of ln gamma for x > 0: its asymptotic series at x + 10, led back by recurrence."""
    x = np.asarray(x, float)
    y = x + _SHIFT
    z = 1.0 / (y * y)
    series = z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * (1 / 240 - z / 132))))
    return np.log(y) - 0.5 / y - series - sum(1.0 / (x + k) for k in range(_SHIFT))


def _root(slope: Callable[[float], float], low: float, high: float, tolerance: float = 1e-12) -> float:
    """Where a falling function is zero; the nearer end if it is zero nowhere between.

    False position, with the value at an end that stays put halved each time, so that both ends close in.
    """
    at_low, at_high = slope(low), slope(high)
    if at_low <= 0:
        return low
    if at_high >= 0:
        return high
    kept = 0
    for _ in range(200):
        middle = (low * at_high - high * at_low) / (at_high - at_low)
        value = slope(middle)
        if value == 0 or high - low < tolerance:
            return middle
        if value > 0:
            low, at_low = middle, value
            at_high /= 2 if kept == 1 else 1
            kept = 1
        else:
            high, at_high = middle, value
            at_low /= 2 if kept == -1 else 1
            kept = -1
    return (low + high) / 2


def fit_beta_prior(alphas: Counts, betas: Counts, sums: Counts) -> tuple[float, float]:
    """The likeliest ``a, b`` with a + b between 0.01 and 10000.

    Each argument holds the different values (1 or more; sums 2 or more) and how many arms have each.
    """

    def rise(start: float, counts: Counts) -> float:
        values, arms = counts
        return float(np.dot(arms, digamma(start + values) - digamma(start)))

    def log_rise(start: float, counts: Counts) -> float:
        values, arms = counts
        return float(np.dot(arms, _vlgamma(start + values) - math.lgamma(start)))

    def best_mean(size: float) -> float:
        # Times m (1 - m), the slope stays finite towards both ends.
        return _root(lambda m: m * (1 - m) * (rise(m * size, alphas) - rise((1 - m) * size, betas)), 1e-9, 1 - 1e-9)

    def likelihood(size: float) -> float:
        m = best_mean(size)
        return log_rise(m * size, alphas) + log_rise((1 - m) * size, betas) - log_rise(size, sums)

    def slope(log_size: float) -> float:
        size = math.exp(log_size)
        m = best_mean(size)
        return size * (m * rise(m * size, alphas) + (1 - m) * rise((1 - m) * size, betas) - rise(size, sums))

    grid = np.linspace(math.log(SMALLEST_SIZE), math.log(LARGEST_SIZE), 25)
    best = int(np.argmax([likelihood(math.exp(x)) for x in grid]))
    size = math.exp(_root(slope, grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)], 1e-10))
    size = min(size, LARGEST_SIZE)
    m = best_mean(size)
    return m * size, (1 - m) * size
