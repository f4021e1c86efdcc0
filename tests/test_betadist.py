import math
import random

import numpy as np

from armfold.functions import betadist


def exact_cdf(x, a, b):
    """I_x(a, b) for integer shapes: P(Binomial(a + b - 1, x) >= a)."""
    n = a + b - 1
    return sum(math.comb(n, j) * x ** j * (1 - x) ** (n - j) for j in range(a, n + 1))


def test_cdf_matches_binomial_identity():
    rng = random.Random(3)
    for _ in range(200):
        a, b = rng.randint(1, 60), rng.randint(1, 60)
        x = rng.random()
        assert abs(betadist.beta_cdf(x, a, b) - exact_cdf(x, a, b)) < 1e-10


def test_quantile_inverts_cdf_for_large_shapes():
    for a, b in [(1, 1), (6, 25), (61, 40), (11, 1), (1, 4000), (20000, 35000), (3, 250000)]:
        for p in (0.025, 0.5, 0.975):
            q = betadist.beta_ppf(p, a, b)
            assert abs(float(betadist.beta_cdf(q, a, b)) - p) < 1e-9


def test_prob_best_two_arms_matches_dense_integration():
    a, b = np.array([6.0, 11.0]), np.array([25.0, 30.0])
    probs = betadist.prob_best(a, b)
    x = np.linspace(0, 1, 200001)
    f0 = np.exp((a[0] - 1) * np.log(np.clip(x, 1e-300, 1)) + (b[0] - 1) * np.log(np.clip(1 - x, 1e-300, 1))
                - betadist.log_beta(a[:1], b[:1])[0])
    p0 = np.trapezoid(f0 * betadist.beta_cdf(x, a[1], b[1]), x)
    assert abs(probs[0] - p0) < 1e-4
    assert abs(probs.sum() - 1.0) < 1e-6


def test_expected_max_of_identical_uniforms():
    # E[max of two independent U(0, 1)] = 2/3
    assert abs(betadist.expected_max([1.0, 1.0], [1.0, 1.0]) - 2.0 / 3.0) < 1e-4
